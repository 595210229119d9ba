WITH examples AS (
    SELECT whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
)
SELECT candidate_id, count(*) FILTER (label = 0 AND s <= 0) AS dog_errors,
       count(*) FILTER (label = 1 AND s > 0) AS cat_errors, dog_errors + cat_errors AS errors
FROM (SELECT candidate_id, label, theta0 + theta1 * x1 + theta2 * x2 AS s FROM examples, candidate_lines)
GROUP BY candidate_id
