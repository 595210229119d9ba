WITH points AS (
    SELECT point_id, feature1 AS a, feature2 AS b, label
    FROM ring_points
    WHERE label IN (0, 1) AND isfinite(feature1) AND isfinite(feature2)
),
terms AS (
    SELECT model_name, d * (d + 1) // 2 + j AS term, d - j AS power_a, j AS power_b, weights[term + 1] AS weight
    FROM linear_models, range(degree + 1) AS degrees(d), range(d + 1) AS powers(j)
    WHERE family = 'ring'
),
scored AS (
    SELECT model_name, point_id, a, b, label, sum(weight * pow(a, power_a) * pow(b, power_b)) AS s
    FROM points, terms
    GROUP BY ALL
)
SELECT model_name, count(*) AS n_rows, count(*) FILTER ((1 / (1 + exp(-s)) >= 0.5) = (label = 1)) AS correct,
       100 * correct / n_rows AS accuracy
FROM scored
GROUP BY model_name
