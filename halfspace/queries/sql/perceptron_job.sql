WITH RECURSIVE stacked AS (
    SELECT 1 AS label, * FROM positive_points
    UNION ALL
    SELECT -1 AS label, * FROM negative_points
),
points AS (
    SELECT * FROM stacked WHERE x1 IS NOT NULL AND x2 IS NOT NULL
),
trace(step, found_label, found_id, theta0, theta1, theta2) AS (
    SELECT 0, NULL::INT, NULL::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, p.label, p.point_id, theta0 + coalesce(p.label, 0),
           theta1 + coalesce(p.label * p.x1, 0), theta2 + coalesce(p.label * p.x2, 0)
    FROM (SELECT step, theta0, theta1, theta2,
                 arg_min(points, (-label, point_id)) FILTER (label * (theta0 + theta1 * x1 + theta2 * x2) <= 0) AS p
          FROM trace, points
          WHERE step < 10
          GROUP BY ALL)
)
SELECT step, found_label AS label, found_id AS point_id, theta0, theta1, theta2,
       CASE WHEN theta2 <> 0 THEN 'line' WHEN theta1 <> 0 THEN 'vertical' ELSE 'none' END AS kind,
       -(theta0 - 3 * theta1) / nullif(theta2, 0) AS x2_left,
       -(theta0 + 3 * theta1) / nullif(theta2, 0) AS x2_right,
       CASE WHEN kind = 'vertical' THEN -theta0 / theta1 END AS x1_cut
FROM trace
WHERE step > 0
