WITH examples AS (
    SELECT whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
counts AS (
    SELECT candidate_id, count(*) AS n_rows,
           count(*) FILTER ((theta0 + theta1 * x1 + theta2 * x2 > 0) = (label = 1)) AS errors
    FROM examples, candidate_lines
    GROUP BY candidate_id
),
entrants AS (
    SELECT k, candidate_lines.*
    FROM candidate_lines, (VALUES (1), (10), (50), (100), (200), (250)) AS budgets(k)
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY candidate_id) <= k
)
SELECT k, candidate_id, theta0, theta1, theta2, errors
FROM entrants JOIN counts USING (candidate_id)
QUALIFY row_number() OVER (PARTITION BY k ORDER BY errors, candidate_id) = 1
