-- uses: operational_lines
SELECT s.id AS sale_id, r.id AS return_id, customer_id, stock_code,
       s.revenue::DECIMAL(12, 2) AS amount,
       (epoch_us(r.invoice_date) - epoch_us(s.invoice_date)) // 1000000 AS seconds_between
FROM operational_lines s JOIN operational_lines r USING (customer_id, stock_code, unit_price)
WHERE s.is_return = 0 AND r.is_return = 1 AND s.revenue >= 1000 AND customer_id <> 'UNKNOWN'
  AND r.quantity = -s.quantity::BIGINT
  AND r.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 24 HOURS
