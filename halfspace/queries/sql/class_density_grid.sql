WITH points AS (
    SELECT point_id, feature1 AS a, feature2 AS b, label
    FROM ring_points
    WHERE label IN (0, 1) AND isfinite(feature1) AND isfinite(feature2)
),
cells AS (
    SELECT label,
           floor(50 * (a - min(a) OVER ()) / nullif(max(a) OVER () - min(a) OVER (), 0)) AS across,
           floor(50 * (b - min(b) OVER ()) / nullif(max(b) OVER () - min(b) OVER (), 0)) AS up
    FROM points
)
SELECT least(coalesce(across, 0), 49)::INT AS i, least(coalesce(up, 0), 49)::INT AS j,
       count(*) FILTER (label = 0) AS label_0_rows, count(*) FILTER (label = 1) AS label_1_rows
FROM cells
GROUP BY i, j
