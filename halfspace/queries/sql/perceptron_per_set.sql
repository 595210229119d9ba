WITH RECURSIVE stacked AS (
    SELECT 1 AS label, * FROM positive_points
    UNION ALL
    SELECT -1 AS label, * FROM negative_points
),
points AS (
    SELECT * FROM stacked WHERE x1 IS NOT NULL AND x2 IS NOT NULL
),
trace(set_id, updates, theta0, theta1, theta2) AS (
    SELECT DISTINCT set_id, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM points
    UNION ALL
    SELECT set_id, updates + 1, theta0 + p.label, theta1 + p.label * p.x1, theta2 + p.label * p.x2
    FROM (SELECT set_id, updates, theta0, theta1, theta2, arg_min(points, (-label, point_id)) AS p
          FROM trace JOIN points USING (set_id)
          WHERE updates < 100 AND label * (theta0 + theta1 * x1 + theta2 * x2) <= 0
          GROUP BY ALL)
)
SELECT set_id, count(*) AS n_rows, updates, theta0, theta1, theta2,
       bool_and(label * (theta0 + theta1 * x1 + theta2 * x2) > 0) AS separated
FROM (SELECT * FROM trace QUALIFY updates = max(updates) OVER (PARTITION BY set_id)) JOIN points USING (set_id)
GROUP BY ALL
