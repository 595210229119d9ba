WITH models AS (
    SELECT model_name, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2
    FROM linear_models
    WHERE family = 'pets'
),
bounds AS (
    SELECT min(whisker_length) - 1 AS low, max(whisker_length) + 1 AS high
    FROM animal_readings
    WHERE isfinite(whisker_length)
)
SELECT model_name, n::INT AS point_no, 'line' AS kind, low + (high - low) * n / 99 AS x1, -(w0 + w1 * x1) / w2 AS x2
FROM models, bounds, range(100) AS numbers(n)
WHERE w2 <> 0
UNION ALL
SELECT model_name, 0, CASE WHEN w1 <> 0 THEN 'vertical' ELSE 'none' END, -w0 / nullif(w1, 0), NULL
FROM models
WHERE w2 = 0
