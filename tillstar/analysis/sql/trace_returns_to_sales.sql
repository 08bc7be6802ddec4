-- uses: lines, sales
SELECT r.row_id AS return_row_id, r.customer_id, r.stock_code,
       abs(r.quantity::BIGINT) AS units_returned, s.row_id AS sale_row_id, s.quantity AS units_sold,
       (r.full_date - s.full_date)::INT AS days_to_return
FROM (FROM lines WHERE is_return = 1) r
ASOF LEFT JOIN (
    FROM sales
    WHERE customer_id <> 'UNKNOWN'
    QUALIFY row_number() OVER (PARTITION BY customer_id, stock_code, invoicedate ORDER BY row_id DESC) = 1
) s ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND r.invoicedate >= s.invoicedate
