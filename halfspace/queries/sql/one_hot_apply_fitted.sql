WITH vocabulary AS (
    SELECT (row_number() OVER (ORDER BY column_no, category NULLS LAST) - 1)::INT AS pos, column_name, category
    FROM (SELECT 0 AS column_no, 'gender' AS column_name, gender AS category FROM employees
          UNION SELECT 1, 'remarks', remarks FROM employees
          UNION SELECT 2, 'department', department FROM employees)
),
placed AS (
    SELECT new_hires.*, g.pos AS gender_pos, r.pos AS remarks_pos, d.pos AS department_pos,
           (SELECT count(*) FROM vocabulary) AS width
    FROM new_hires
    LEFT JOIN vocabulary g ON g.column_name = 'gender' AND g.category IS NOT DISTINCT FROM gender
    LEFT JOIN vocabulary r ON r.column_name = 'remarks' AND r.category IS NOT DISTINCT FROM remarks
    LEFT JOIN vocabulary d ON d.column_name = 'department' AND d.category IS NOT DISTINCT FROM department
)
SELECT employee_id,
       CASE WHEN gender_pos IS NULL THEN 'gender'
            WHEN remarks_pos IS NULL THEN 'remarks'
            WHEN department_pos IS NULL THEN 'department' END AS unseen_column,
       CASE WHEN unseen_column IS NULL
            THEN [(p IN (gender_pos, remarks_pos, department_pos))::DOUBLE FOR p IN range(width)] END AS indicators
FROM placed
