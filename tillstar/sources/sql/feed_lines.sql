-- The marketplace's current lines that the warehouse can hold.
-- uses: upsert_marketplace_lines
SELECT *, invoice_date::DATE AS full_date, quantity * unit_price::DECIMAL(24, 2) AS revenue,
       starts_with(invoice_no, 'C')::INT AS is_return
FROM upsert_marketplace_lines
WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL
  AND abs(revenue) < 10000000000 AND (is_return = 1 OR unit_price > 0)
