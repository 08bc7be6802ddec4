-- The shop's sales and returns that the warehouse can hold.
-- uses: raw_rows
SELECT row_id, invoiceno AS invoice_no, stockcode AS stock_code, description, quantity,
       invoicedate, invoicedate::DATE AS full_date, year(invoicedate)::INT AS year,
       month(invoicedate)::INT AS month, unitprice, price4, revenue, customer_id, country,
       cancelled::INT AS is_return,
       regexp_matches(stockcode, '^[^0-9]') AND stockcode NOT LIKE 'DCGS%'
           AND stockcode NOT LIKE 'gift%' AS internal
FROM raw_rows
WHERE NOT removed AND revenue IS NOT NULL AND invoiceno IS NOT NULL AND stockcode IS NOT NULL
  AND invoicedate IS NOT NULL AND country IS NOT NULL
