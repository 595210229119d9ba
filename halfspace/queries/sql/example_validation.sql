SELECT CASE WHEN cells IS NULL THEN 'missing'
            WHEN len(cells) <> 41 THEN 'ragged'
            WHEN list_count(cells[1:40]) < 40 THEN 'null_feature'
            WHEN len([c FOR c IN cells[1:40] IF isfinite(c)]) < 40 THEN 'non_finite_feature'
            WHEN cells[41] IS NULL THEN 'unlabelled'
            WHEN cells[41] NOT IN (0, 1) THEN 'bad_label'
            ELSE 'ok' END AS status,
       count(*) AS n_rows, min(row_id) AS first_row_id
FROM feature_rows
GROUP BY status
