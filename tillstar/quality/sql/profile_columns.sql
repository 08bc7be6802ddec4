-- uses: raw_rows, clean_invoice_lines
WITH stages AS (
    SELECT 'raw' AS stage, invoiceno, stockcode, description, quantity::VARCHAR AS quantity,
           invoicedate::VARCHAR AS invoicedate, (unitprice + 0.0)::VARCHAR AS unitprice,
           (customerid + 0.0)::VARCHAR AS customerid, country
    FROM raw_rows
    UNION ALL
    SELECT 'clean', invoiceno, stockcode, description, quantity::VARCHAR, invoicedate::VARCHAR,
           (unitprice + 0.0)::VARCHAR, customerid, country
    FROM clean_invoice_lines
), cells AS (
    SELECT *, true AS present
    FROM stages UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
), layout AS (
    SELECT unnest(['raw', 'clean']) AS stage, column_name, raw_type
    FROM (VALUES ('invoiceno', 'string'), ('stockcode', 'string'), ('description', 'string'),
                 ('quantity', 'int'), ('invoicedate', 'timestamp_ntz'), ('unitprice', 'double'),
                 ('customerid', 'double'), ('country', 'string')) AS types(column_name, raw_type)
)
SELECT stage, column_name,
       if(stage = 'clean' AND column_name = 'customerid', 'string', raw_type) AS data_type,
       count(present) AS row_count, count(present) - count(cell) AS null_count,
       100 * null_count / nullif(row_count, 0) AS null_pct, count(DISTINCT cell) AS distinct_count
FROM layout LEFT JOIN cells USING (stage, column_name)
GROUP BY stage, column_name, raw_type
