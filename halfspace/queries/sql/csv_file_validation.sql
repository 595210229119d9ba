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
)
SELECT file_name, bool_or(status = 'header') AS has_header, count(*) FILTER (status = 'ok') AS good_lines,
       count(*) FILTER (status NOT IN ('ok', 'blank', 'header')) AS bad_lines,
       min(line_no) FILTER (status NOT IN ('ok', 'blank', 'header')) AS first_bad_line,
       good_lines > 0 AND bad_lines = 0 AND NOT has_header AS loadable
FROM parsed
GROUP BY file_name
