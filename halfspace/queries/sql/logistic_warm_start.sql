WITH RECURSIVE examples AS (
    SELECT whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
models AS (
    SELECT model_name, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2
    FROM linear_models
    WHERE family = 'pets'
),
descent(model_name, step, w0, w1, w2) AS (
    SELECT model_name, 0, w0, w1, w2 FROM models
    UNION ALL
    SELECT model_name, step + 1, w0 - 0.01 * avg(r), w1 - 0.01 * avg(r * x1), w2 - 0.01 * avg(r * x2)
    FROM (SELECT descent.*, x1, x2, 1 / (1 + exp(-(w0 + w1 * x1 + w2 * x2))) - label AS r
          FROM descent, examples
          WHERE step < 100)
    GROUP BY model_name, step, w0, w1, w2
),
losses AS (
    SELECT model_name, step, w0, w1, w2, avg(greatest(s, 0) - label * s + ln(1 + exp(-abs(s)))) AS loss
    FROM (SELECT *, w0 + w1 * x1 + w2 * x2 AS s FROM descent, examples WHERE step IN (0, 100))
    GROUP BY ALL
)
SELECT model_name, last.w0, last.w1, last.w2, first.loss AS loss_start, last.loss AS loss_end
FROM losses first JOIN losses last USING (model_name)
WHERE first.step = 0 AND last.step = 100
