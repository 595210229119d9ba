WITH examples AS (
    SELECT row_id, [1::DOUBLE] || cells[1:40] AS x, cells[41] AS label
    FROM feature_rows
    WHERE len(cells) = 41 AND len([c FOR c IN cells IF isfinite(c)]) = 41 AND cells[41] IN (0, 1)
),
residuals AS (
    SELECT model_name, x, 1 / (1 + exp(-list_sum([weights[i] * x[i] FOR i IN range(1, 42)]))) - label AS r
    FROM examples, linear_models
    WHERE family = 'wide'
)
SELECT model_name, pos::INT AS pos, avg(r * x[pos + 1]) AS gradient
FROM residuals, range(41) AS positions(pos)
GROUP BY model_name, pos
