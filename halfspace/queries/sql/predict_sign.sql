WITH models AS (
    SELECT model_name, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2
    FROM linear_models
    WHERE family = 'pets'
)
SELECT reading_id, models.model_name,
       CASE WHEN isfinite(whisker_length) AND isfinite(ear_flappiness_index)
            THEN (w0 + w1 * whisker_length + w2 * ear_flappiness_index > 0)::INT END AS prediction
FROM animal_readings
LEFT JOIN shelters USING (shelter_id)
LEFT JOIN models ON models.model_name = shelters.model_name
