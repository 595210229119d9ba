SELECT point_id,
       CASE WHEN NOT isnan(feature1) THEN least(greatest(feature1, -0.9), 0.999) ELSE feature1 END AS feature1,
       CASE WHEN NOT isnan(feature2) THEN least(greatest(feature2, -0.9), 0.999) ELSE feature2 END AS feature2,
       label
FROM ring_points
