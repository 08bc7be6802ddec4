-- The operational rows that the warehouse can hold, with the batch in which each arrived.
SELECT * REPLACE (coalesce(nullif(nullif(customer_id, ''), '0'), 'UNKNOWN') AS customer_id),
       invoice_date::DATE AS full_date, quantity * unit_price::DECIMAL(24, 2) AS revenue,
       starts_with(invoice_no, 'C')::INT AS is_return,
       1 + (ingested_at >= '2011-10-01')::INT + (ingested_at >= '2011-11-01')::INT AS batch
FROM oltp_transactions
WHERE country IS NOT NULL AND abs(revenue) < 10000000000 AND (is_return = 1 OR unit_price > 0)
