-- uses: lines
WITH numbered AS (
    SELECT *, abs(quantity::BIGINT) AS units,
           row_number() OVER (PARTITION BY customer_id, stock_code, unitprice, units, is_return
                              ORDER BY invoicedate, row_id) AS k
    FROM lines
    WHERE customer_id <> 'UNKNOWN'
)
SELECT s.row_id AS sale_row_id, r.row_id AS return_row_id, customer_id, stock_code, units,
       s.revenue AS amount,
       (epoch_us(r.invoicedate) - epoch_us(s.invoicedate)) // 1000000 AS seconds_between
FROM numbered s JOIN numbered r USING (customer_id, stock_code, unitprice, units, k)
WHERE s.is_return = 0 AND r.is_return = 1 AND r.invoicedate >= s.invoicedate
