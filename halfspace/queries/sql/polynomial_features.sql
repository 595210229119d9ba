SELECT point_id,
       CASE WHEN isfinite(feature1) AND isfinite(feature2)
            THEN flatten([[pow(feature1, d - j) * pow(feature2, j) FOR j IN range(d + 1)] FOR d IN range(16)])
       END AS terms
FROM ring_points
