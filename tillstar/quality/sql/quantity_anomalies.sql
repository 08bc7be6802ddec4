-- uses: sales
SELECT row_id, invoice_no, stock_code, customer_id, quantity, median_quantity,
       revenue AS total_revenue
FROM sales
JOIN (SELECT stock_code, median(quantity::DOUBLE) AS median_quantity FROM sales GROUP BY stock_code)
     USING (stock_code)
WHERE revenue >= 1000 AND median_quantity > 0 AND quantity > 50 * median_quantity
