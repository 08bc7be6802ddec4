-- uses: raw_rows
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, invoiceno, stockcode,
       count(*) AS copies, quantity * (count(*) - 1) AS surplus_units
FROM raw_rows
GROUP BY invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
HAVING count(*) > 1
