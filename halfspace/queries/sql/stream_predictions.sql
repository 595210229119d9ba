WITH models AS (
    SELECT model_name, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2
    FROM linear_models
    WHERE model_name = 'pets_main'
)
SELECT DISTINCT reading_id, animal_id,
       CASE WHEN isfinite(whisker_length) AND isfinite(ear_flappiness_index)
            THEN 1 / (1 + exp(-(w0 + w1 * whisker_length + w2 * ear_flappiness_index))) END AS probability,
       probability >= 0.5 AS prediction
FROM animal_readings, models
