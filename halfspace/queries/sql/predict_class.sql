WITH terms AS (
    SELECT model_name, d * (d + 1) // 2 + j AS term, d - j AS power_a, j AS power_b, weights[term + 1] AS weight
    FROM linear_models, range(degree + 1) AS degrees(d), range(d + 1) AS powers(j)
    WHERE family = 'ring'
),
scored AS (
    SELECT point_id, model_name,
           sum(weight * pow(a, power_a) * pow(b, power_b)) FILTER (isfinite(a) AND isfinite(b)) AS s
    FROM (SELECT point_id, feature1 AS a, feature2 AS b FROM ring_points), terms
    GROUP BY point_id, model_name
)
SELECT point_id, model_name, 1 / (1 + exp(-s)) >= 0.5 AS prediction FROM scored
