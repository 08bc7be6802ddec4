-- uses: raw_rows, lines, build_dim_date
WITH lookups AS (
    SELECT row_id,
           invoicedate::DATE IN (SELECT full_date FROM build_dim_date) AS date_key,
           stockcode IN (SELECT stock_code FROM lines) AS product_key,
           customer_id IN (SELECT customer_id FROM lines) AS customer_key,
           country IN (SELECT country FROM lines) AS geography_key
    FROM raw_rows
    WHERE NOT removed
), results AS (
    FROM lookups UNPIVOT INCLUDE NULLS (found FOR key_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT key_name, count(row_id) AS checked_rows,
       count(row_id) FILTER (found IS NOT TRUE) AS failed_rows,
       min(row_id) FILTER (found IS NOT TRUE) AS first_row_id
FROM (SELECT unnest(['date_key', 'product_key', 'customer_key', 'geography_key']) AS key_name)
LEFT JOIN results USING (key_name)
GROUP BY key_name
