SELECT reading_id, label, [whisker_length, ear_flappiness_index] AS features,
       [1::DOUBLE, whisker_length, ear_flappiness_index] AS with_intercept
FROM animal_readings
