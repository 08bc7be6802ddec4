SELECT invoice_no, line_no, revision, event_id, stock_code, description, category, quantity,
       invoice_date, unit_price, customer_id, country, ship_region
FROM marketplace_lines
QUALIFY row_number() OVER (PARTITION BY invoice_no, line_no ORDER BY revision DESC, event_id DESC) = 1
