-- uses: lines, build_dim_date, upsert_marketplace_lines
WITH wanted AS (
    SELECT event_id, unnest(['date', 'product', 'customer', 'geography']) AS dimension,
           unnest([invoice_date::DATE::VARCHAR, stock_code,
                   coalesce(nullif(nullif(customer_id, ''), '0'), 'UNKNOWN'), country]) AS missing_value
    FROM upsert_marketplace_lines
), held(dimension, missing_value) AS (
    SELECT 'date', full_date::VARCHAR FROM build_dim_date
    UNION SELECT 'product', stock_code FROM lines
    UNION SELECT 'customer', customer_id FROM lines
    UNION SELECT 'geography', country FROM lines
)
SELECT dimension, missing_value, count(*) AS orphan_rows, min(event_id) AS first_event_id
FROM wanted ANTI JOIN held USING (dimension, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
