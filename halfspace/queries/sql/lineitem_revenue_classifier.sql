WITH RECURSIVE examples AS (
    SELECT l_extendedprice / 52500 - 1 AS x1, l_discount * 20 - 1 AS x2,
           (l_extendedprice * (1 - l_discount) > 50000)::INT AS label
    FROM lineitem
    WHERE isfinite(l_extendedprice) AND isfinite(l_discount)
),
descent(step, w0, w1, w2) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, w0 - 0.6 * avg(r), w1 - 0.6 * avg(r * x1), w2 - 0.6 * avg(r * x2)
    FROM (SELECT descent.*, x1, x2, 1 / (1 + exp(-(w0 + w1 * x1 + w2 * x2))) - label AS r
          FROM descent, examples
          WHERE step < 10)
    GROUP BY step, w0, w1, w2
)
SELECT w0, w1, w2, count(*) AS n_rows,
       100 * avg(((1 / (1 + exp(-(w0 + w1 * x1 + w2 * x2))) >= 0.5) = (label = 1))::INT) AS accuracy
FROM descent, examples
WHERE step = 10
GROUP BY ALL
