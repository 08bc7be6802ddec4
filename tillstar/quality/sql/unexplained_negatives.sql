-- uses: raw_rows
SELECT row_id, invoiceno, stockcode, description, quantity, unitprice, customerid,
       coalesce(unitprice = 0, false) AS is_adjustment
FROM raw_rows
WHERE quantity < 0 AND NOT cancelled
