WITH stacked AS (
    SELECT 1 AS label, * FROM positive_points
    UNION ALL
    SELECT -1 AS label, * FROM negative_points
),
points AS (
    SELECT * FROM stacked WHERE x1 IS NOT NULL AND x2 IS NOT NULL
),
models AS (
    SELECT model_name, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2
    FROM linear_models
    WHERE family = 'points'
)
SELECT model_name, set_id, p.label, p.point_id, p.x1, p.x2
FROM (SELECT model_name, set_id, arg_min(points, (-label, point_id)) FILTER (label * (w0 + w1 * x1 + w2 * x2) <= 0) AS p
      FROM points, models
      GROUP BY model_name, set_id)
