WITH models AS (
    SELECT model_name, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2
    FROM linear_models
    WHERE model_name = 'pets_main'
)
SELECT animal_id, reading_id, w0 + w1 * whisker_length + w2 * ear_flappiness_index AS score,
       (score > 0)::INT AS prediction
FROM animal_readings, models
WHERE isfinite(whisker_length) AND isfinite(ear_flappiness_index)
QUALIFY row_number() OVER (PARTITION BY animal_id ORDER BY measured_at DESC NULLS LAST, reading_id DESC) = 1
