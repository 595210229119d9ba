WITH RECURSIVE examples AS (
    SELECT DISTINCT reading_id, received_at::DATE AS received_on,
           whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY received_on) AS day_no FROM examples
),
days(done, day, n_rows, loss_before, w0, w1, w2) AS (
    SELECT 0::BIGINT, NULL::DATE, 0::BIGINT, NULL::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT day_no, received_on, count(*), avg(greatest(s, 0) - label * s + ln(1 + exp(-abs(s)))),
           w0 - 0.01 * avg(r), w1 - 0.01 * avg(r * x1), w2 - 0.01 * avg(r * x2)
    FROM (SELECT *, w0 + w1 * x1 + w2 * x2 AS s, 1 / (1 + exp(-s)) - label AS r
          FROM days JOIN numbered ON day_no = done + 1)
    GROUP BY day_no, received_on, w0, w1, w2
)
SELECT day AS received_on, n_rows, loss_before, w0, w1, w2 FROM days WHERE done > 0
