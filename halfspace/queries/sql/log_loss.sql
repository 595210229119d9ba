WITH examples AS (
    SELECT whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
models AS (
    SELECT model_name, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2
    FROM linear_models
    WHERE family = 'pets'
)
SELECT model_name, count(*) AS n_rows, avg(greatest(s, 0) - label * s + ln(1 + exp(-abs(s)))) AS loss
FROM (SELECT model_name, label, w0 + w1 * x1 + w2 * x2 AS s FROM examples, models)
GROUP BY model_name
