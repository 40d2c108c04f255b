-- Every non-empty line of the landing files, numbered from 1 and split into fields.
WITH numbered AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_name, list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '\r?\n'),
            lambda line: line <> ''
        ) AS lines
        FROM landing_files
    )
)
SELECT *, list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: if(
        regexp_full_match(field, '"(?:[^"]|"")*"'), replace(field[2:-2], '""', '"'), field
    )
) AS fields
FROM numbered
