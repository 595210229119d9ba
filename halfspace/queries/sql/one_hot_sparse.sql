WITH vocabulary AS (
    SELECT (row_number() OVER (ORDER BY column_no, category NULLS LAST) - 1)::INT AS pos, column_name, category
    FROM (SELECT 0 AS column_no, 'gender' AS column_name, gender AS category FROM employees
          UNION SELECT 1, 'remarks', remarks FROM employees
          UNION SELECT 2, 'department', department FROM employees)
),
placed AS (
    SELECT employees.*, g.pos AS gender_pos, r.pos AS remarks_pos, d.pos AS department_pos,
           (SELECT count(*) FROM vocabulary) AS width
    FROM employees
    LEFT JOIN vocabulary g ON g.column_name = 'gender' AND g.category IS NOT DISTINCT FROM gender
    LEFT JOIN vocabulary r ON r.column_name = 'remarks' AND r.category IS NOT DISTINCT FROM remarks
    LEFT JOIN vocabulary d ON d.column_name = 'department' AND d.category IS NOT DISTINCT FROM department
)
SELECT employee_id, placed.width + max(team_no) OVER () AS width, gender_pos::BIGINT AS gender_pos,
       remarks_pos::BIGINT AS remarks_pos, department_pos::BIGINT AS department_pos,
       placed.width + team_no - 1 AS team_pos
FROM (SELECT *, dense_rank() OVER (ORDER BY team_id NULLS LAST) AS team_no FROM placed) AS placed
