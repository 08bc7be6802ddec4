-- uses: operational_lines
SELECT id, invoice_no, full_date, stock_code, customer_id, country, quantity,
       revenue::DECIMAL(12, 2) AS total_revenue, is_return
FROM operational_lines
