WITH points AS (
    SELECT point_id, feature1 AS a, feature2 AS b, label
    FROM ring_points
    WHERE label IN (0, 1) AND isfinite(feature1) AND isfinite(feature2)
)
SELECT count(*) AS total_rows, count(*) FILTER (label = 1) AS label_1_rows, count(*) FILTER (label = 0) AS label_0_rows,
       min(a) AS min_feature1, max(a) AS max_feature1, min(b) AS min_feature2, max(b) AS max_feature2
FROM (SELECT least(greatest(a, -0.9), 0.999) AS a, least(greatest(b, -0.9), 0.999) AS b, label FROM points)
