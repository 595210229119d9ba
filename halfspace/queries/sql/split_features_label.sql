SELECT row_id, CASE WHEN len(cells) > 0 THEN cells[1:len(cells) - 1] END AS features, cells[-1] AS label
FROM feature_rows
