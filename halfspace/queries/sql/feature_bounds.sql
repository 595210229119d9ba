SELECT pos::INT AS pos, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       min_value - 1 AS padded_min, max_value + 1 AS padded_max
FROM (SELECT pos, CASE WHEN len(cells) = 41 AND isfinite(cells[pos + 1]) THEN cells[pos + 1] END AS value
      FROM feature_rows, range(40) AS positions(pos))
GROUP BY pos
