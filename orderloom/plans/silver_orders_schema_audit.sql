-- uses: layer_columns
SELECT
    source_layer,
    (SELECT count(*) FROM order_events) AS row_count,
    (SELECT sum((_rescued_data IS NOT NULL)::INT)::BIGINT FROM order_events) AS rescued_row_count,
    column_name
FROM layer_columns
