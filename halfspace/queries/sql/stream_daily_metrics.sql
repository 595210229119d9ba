WITH examples AS (
    SELECT DISTINCT reading_id, measured_at, whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
models AS (
    SELECT model_name, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2
    FROM linear_models
    WHERE model_name = 'pets_main'
)
SELECT measured_at::DATE AS measured_on, count(*) AS n_rows, count(*) FILTER (label = 1) AS cats,
       100 * avg(((1 / (1 + exp(-s)) >= 0.5) = (label = 1))::INT) AS accuracy,
       avg(greatest(s, 0) - label * s + ln(1 + exp(-abs(s)))) AS loss
FROM (SELECT *, w0 + w1 * x1 + w2 * x2 AS s FROM examples, models)
WHERE measured_at IS NOT NULL
GROUP BY measured_on
