-- uses: raw_rows
SELECT row_id, invoiceno, stockcode, coalesce(description, 'No description') AS description,
       quantity, invoicedate, unitprice, customer_id AS customerid, country,
       cancelled::INT AS is_return, revenue AS total_revenue
FROM raw_rows
WHERE NOT removed
