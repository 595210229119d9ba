WITH terms AS (
    SELECT model_name, d * (d + 1) // 2 + j AS term, d - j AS power_a, j AS power_b, weights[term + 1] AS weight
    FROM linear_models, range(degree + 1) AS degrees(d), range(d + 1) AS powers(j)
    WHERE family = 'ring'
),
bounds AS (
    SELECT min(feature1) AS low_a, max(feature1) AS high_a, min(feature2) AS low_b, max(feature2) AS high_b
    FROM ring_points
    WHERE isfinite(feature1) AND isfinite(feature2)
),
grid AS (
    SELECT i::INT AS i, j::INT AS j, low_a + (high_a - low_a) * i / 49 AS a, low_b + (high_b - low_b) * j / 49 AS b
    FROM bounds, range(50) AS across(i), range(50) AS up(j)
),
surface AS (
    SELECT model_name, i, j, a AS grid_a, b AS grid_b, sum(weight * pow(a, power_a) * pow(b, power_b)) AS score
    FROM grid, terms
    GROUP BY ALL
)
SELECT p.model_name, p.i, p.j, along,
       (p.grid_a * q.score - q.grid_a * p.score) / (q.score - p.score) AS a,
       (p.grid_b * q.score - q.grid_b * p.score) / (q.score - p.score) AS b
FROM surface p, surface q, (VALUES ('a', 1, 0), ('b', 0, 1)) AS axes(along, di, dj)
WHERE q.model_name = p.model_name AND q.i = p.i + di AND q.j = p.j + dj AND (p.score >= 0) <> (q.score >= 0)
