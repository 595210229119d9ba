WITH examples AS (
    SELECT row_id, [1::DOUBLE] || cells[1:40] AS x, cells[41] AS label
    FROM feature_rows
    WHERE len(cells) = 41 AND len([c FOR c IN cells IF isfinite(c)]) = 41 AND cells[41] IN (0, 1)
)
SELECT row_id, x AS features, label::INT AS label FROM examples
