SELECT grouping(label) = 1 AS is_total, label, count(*) AS n_rows
FROM animal_readings
GROUP BY ROLLUP (label)
