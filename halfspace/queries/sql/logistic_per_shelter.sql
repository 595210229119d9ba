WITH RECURSIVE examples AS (
    SELECT shelter_id, whisker_length AS x1, ear_flappiness_index AS x2, label
    FROM animal_readings
    WHERE label IN (0, 1) AND isfinite(whisker_length) AND isfinite(ear_flappiness_index)
),
descent(shelter_id, step, w0, w1, w2) AS (
    SELECT DISTINCT shelter_id, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM examples
    UNION ALL
    SELECT shelter_id, step + 1, w0 - 0.01 * avg(r), w1 - 0.01 * avg(r * x1), w2 - 0.01 * avg(r * x2)
    FROM (SELECT descent.*, x1, x2, 1 / (1 + exp(-(w0 + w1 * x1 + w2 * x2))) - label AS r
          FROM descent JOIN examples ON descent.shelter_id IS NOT DISTINCT FROM examples.shelter_id
          WHERE step < 100)
    GROUP BY shelter_id, step, w0, w1, w2
)
SELECT shelter_id, count(*) AS n_rows, w0, w1, w2, avg(greatest(s, 0) - label * s + ln(1 + exp(-abs(s)))) AS loss
FROM (SELECT descent.*, label, w0 + w1 * x1 + w2 * x2 AS s
      FROM descent JOIN examples ON descent.shelter_id IS NOT DISTINCT FROM examples.shelter_id
      WHERE step = 100)
GROUP BY ALL
