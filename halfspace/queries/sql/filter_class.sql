WITH models AS (
    SELECT model_name, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2
    FROM linear_models
    WHERE model_name = 'pets_main'
)
SELECT 'actual' AS basis, reading_id, whisker_length FROM animal_readings WHERE label = 1
UNION ALL
SELECT 'predicted', reading_id, whisker_length
FROM animal_readings, models
WHERE isfinite(whisker_length) AND isfinite(ear_flappiness_index)
  AND w0 + w1 * whisker_length + w2 * ear_flappiness_index > 0
