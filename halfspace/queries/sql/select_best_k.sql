WITH examples AS (
    SELECT shelter_id, whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
counts AS (
    SELECT district, candidate_id, count(*) AS n_rows,
           count(*) FILTER ((theta0 + theta1 * x1 + theta2 * x2 > 0) = (label = 1)) AS errors
    FROM examples LEFT JOIN shelters USING (shelter_id), candidate_lines
    GROUP BY district, candidate_id
),
entrants AS (
    SELECT k, candidate_lines.*
    FROM candidate_lines, (VALUES (1), (10), (50), (100), (200), (250)) AS budgets(k)
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY candidate_id) <= k
),
winners AS (
    SELECT k, district, errors
    FROM entrants
    JOIN (SELECT *, sum(errors) OVER (PARTITION BY candidate_id) - errors AS outside FROM counts) USING (candidate_id)
    WHERE district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY k, district ORDER BY outside, candidate_id) = 1
)
SELECT k, avg(errors) AS mean_errors, row_number() OVER (ORDER BY avg(errors), k) = 1 AS is_best
FROM winners
GROUP BY k
