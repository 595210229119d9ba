SELECT point_id, feature1, feature2, label FROM ring_points
