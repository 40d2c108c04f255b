WITH objects AS (
    SELECT ingest_ts, CASE
        WHEN json_type(TRY_CAST(_rescued_data AS JSON)) = 'OBJECT' THEN _rescued_data::JSON
        ELSE json_object('_unparsed', _rescued_data)
    END AS members
    FROM order_events
    WHERE _rescued_data IS NOT NULL
),
findings AS (
    SELECT *, count(*) OVER (PARTITION BY field_name, text) AS frequency
    FROM (
        SELECT ingest_ts, unnest(json_keys(members)) AS field_name,
            unnest(json_extract_string(members, '$.*')) AS text
        FROM objects
    )
)
SELECT
    field_name,
    count(*) AS finding_count,
    count(DISTINCT text) AS distinct_values,
    any_value(text ORDER BY frequency DESC, text) AS top_value,
    min(ingest_ts) AS first_ingest_ts,
    max(ingest_ts) AS last_ingest_ts
FROM findings
GROUP BY field_name
