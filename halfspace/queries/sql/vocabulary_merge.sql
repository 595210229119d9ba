WITH everyone AS (
    SELECT gender, remarks, department FROM employees
    UNION ALL
    SELECT gender, remarks, department FROM new_hires
),
earlier AS (
    SELECT (row_number() OVER (ORDER BY column_no, category NULLS LAST) - 1)::INT AS pos, column_name, category
    FROM (SELECT 0 AS column_no, 'gender' AS column_name, gender AS category FROM employees
          UNION SELECT 1, 'remarks', remarks FROM employees
          UNION SELECT 2, 'department', department FROM employees)
),
merged AS (
    SELECT (row_number() OVER (ORDER BY column_no, category NULLS LAST) - 1)::INT AS pos, column_name, category
    FROM (SELECT 0 AS column_no, 'gender' AS column_name, gender AS category FROM everyone
          UNION SELECT 1, 'remarks', remarks FROM everyone
          UNION SELECT 2, 'department', department FROM everyone)
)
SELECT merged.*, earlier.pos AS old_pos
FROM merged
LEFT JOIN earlier ON earlier.column_name = merged.column_name AND earlier.category IS NOT DISTINCT FROM merged.category
