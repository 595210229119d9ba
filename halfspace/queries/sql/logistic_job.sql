WITH RECURSIVE examples AS (
    SELECT whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
descent(step, w0, w1, w2) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, w0 - 0.01 * avg(r), w1 - 0.01 * avg(r * x1), w2 - 0.01 * avg(r * x2)
    FROM (SELECT descent.*, x1, x2, 1 / (1 + exp(-(w0 + w1 * x1 + w2 * x2))) - label AS r
          FROM descent, examples
          WHERE step < 100)
    GROUP BY step, w0, w1, w2
),
losses AS (
    SELECT step AS iteration, avg(greatest(s, 0) - label * s + ln(1 + exp(-abs(s)))) AS loss,
           min(x1) - 1 AS x1_left, max(x1) + 1 AS x1_right
    FROM (SELECT *, w0 + w1 * x1 + w2 * x2 AS s FROM descent, examples WHERE step % 10 = 0 OR step = 99)
    GROUP BY step
)
SELECT iteration, w0, w1, w2, loss, x1_left, x1_right,
       -(w0 + w1 * x1_left) / nullif(w2, 0) AS x2_left, -(w0 + w1 * x1_right) / nullif(w2, 0) AS x2_right
FROM losses JOIN descent ON step = iteration + 1
