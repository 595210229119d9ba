WITH stacked AS (
    SELECT 1 AS label, * FROM positive_points
    UNION ALL
    SELECT -1 AS label, * FROM negative_points
)
SELECT row_number() OVER (ORDER BY label DESC, point_id) - 1 AS row_no, label, point_id, set_id, x1, x2
FROM stacked
