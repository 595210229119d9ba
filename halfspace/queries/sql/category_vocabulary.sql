WITH vocabulary AS (
    SELECT (row_number() OVER (ORDER BY column_no, category NULLS LAST) - 1)::INT AS pos, column_name, category
    FROM (SELECT 0 AS column_no, 'gender' AS column_name, gender AS category FROM employees
          UNION SELECT 1, 'remarks', remarks FROM employees
          UNION SELECT 2, 'department', department FROM employees)
)
SELECT *, column_name || '_' || coalesce(category, 'nan') AS output_name FROM vocabulary
