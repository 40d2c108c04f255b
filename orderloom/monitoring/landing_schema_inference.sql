-- uses: landed_lines, landed_fields
WITH names AS (
    SELECT name, count(DISTINCT file_name) AS file_count
    FROM (SELECT file_name, unnest(fields) AS name FROM landed_lines WHERE line_no = 1)
    GROUP BY name
),
counted AS (
    SELECT
        name AS column_name,
        file_count,
        count(text) AS value_count,
        count(TRY_CAST(text AS BIGINT)) FILTER (regexp_full_match(text, '[+-]?\d+'))
            AS bigint_count,
        count(*) FILTER (regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            AS double_count,
        count(TRY_CAST(text AS TIMESTAMP)) FILTER (
            regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        ) AS timestamp_count,
        count(*) FILTER (lower(text) IN ('true', 'false')) AS boolean_count
    FROM names
    LEFT JOIN landed_fields USING (name)
    GROUP BY name, file_count
)
SELECT *, CASE value_count
    WHEN 0 THEN 'string'
    WHEN bigint_count THEN 'bigint'
    WHEN double_count THEN 'double'
    WHEN timestamp_count THEN 'timestamp'
    WHEN boolean_count THEN 'boolean'
    ELSE 'string'
END AS inferred_type
FROM counted
