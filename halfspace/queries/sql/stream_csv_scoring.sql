WITH split AS (
    SELECT file_name, line_no,
           [trim(f, ' ' || chr(9) || chr(13)) FOR f IN string_split(split_part(line_text, '#', 1), ',')] AS fields,
           [try_cast(f AS DOUBLE) FOR f IN fields
            IF regexp_full_match(f, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(f AS DOUBLE))] AS numbers
    FROM csv_lines
),
parsed AS (
    SELECT file_name, line_no, numbers,
           CASE WHEN fields = [''] THEN 'blank'
                WHEN line_no = 1 AND fields = ['feature1', 'feature2', 'label'] THEN 'header'
                WHEN len(fields) <> 3 THEN 'field_count'
                WHEN len(numbers) <> 3 THEN 'not_number'
                WHEN numbers[3] NOT IN (0, 1) THEN 'bad_label'
                ELSE 'ok' END AS status
    FROM split
),
terms AS (
    SELECT model_name, d * (d + 1) // 2 + j AS term, d - j AS power_a, j AS power_b, weights[term + 1] AS weight
    FROM linear_models, range(degree + 1) AS degrees(d), range(d + 1) AS powers(j)
    WHERE model_name = 'ring_main'
),
scored AS (
    SELECT file_name, line_no, label, sum(weight * pow(a, power_a) * pow(b, power_b)) AS s
    FROM (SELECT *, numbers[1] AS a, numbers[2] AS b, numbers[3] AS label FROM parsed WHERE status = 'ok'), terms
    GROUP BY ALL
)
SELECT file_name, count(*) AS n_lines, count(s) AS n_used,
       count(*) FILTER ((1 / (1 + exp(-s)) >= 0.5) = (label = 1)) AS correct,
       100 * correct / nullif(n_used, 0) AS accuracy
FROM csv_lines LEFT JOIN scored USING (file_name, line_no)
GROUP BY file_name
