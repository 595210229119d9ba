WITH examples AS (
    SELECT DISTINCT reading_id, received_at::DATE AS received_on,
           whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
counts AS (
    SELECT received_on, candidate_id, count(*) AS n_rows,
           count(*) FILTER ((theta0 + theta1 * x1 + theta2 * x2 > 0) = (label = 1)) AS errors
    FROM examples, candidate_lines
    GROUP BY received_on, candidate_id
),
running AS (
    SELECT received_on, (sum(n_rows) OVER so_far)::BIGINT AS n_rows, candidate_id,
           (sum(errors) OVER so_far)::BIGINT AS errors
    FROM counts
    WINDOW so_far AS (PARTITION BY candidate_id ORDER BY received_on)
)
SELECT * FROM running
QUALIFY row_number() OVER (PARTITION BY received_on ORDER BY errors, candidate_id) = 1
