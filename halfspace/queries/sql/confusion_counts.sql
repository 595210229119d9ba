WITH examples AS (
    SELECT shelter_id, whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
models AS (
    SELECT model_name, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2
    FROM linear_models
    WHERE family = 'pets'
)
SELECT models.model_name, district, label, (w0 + w1 * x1 + w2 * x2 > 0)::INT AS prediction, count(*) AS n_rows
FROM examples LEFT JOIN shelters USING (shelter_id), models
GROUP BY ALL
