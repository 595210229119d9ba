WITH examples AS (
    SELECT shelter_id, whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
counts AS (
    SELECT shelter_id, candidate_id, count(*) AS n_rows,
           count(*) FILTER ((theta0 + theta1 * x1 + theta2 * x2 > 0) = (label = 1)) AS errors
    FROM examples, candidate_lines
    GROUP BY shelter_id, candidate_id
)
SELECT shelter_id, n_rows, candidate_id, errors
FROM counts
QUALIFY row_number() OVER (PARTITION BY shelter_id ORDER BY errors, candidate_id) = 1
