-- uses: raw_rows
SELECT count(*) AS total_rows, count(*) FILTER (cancelled) AS cancellation_rows,
       100 * cancellation_rows / nullif(total_rows, 0) AS cancellation_pct,
       min(quantity) FILTER (cancelled) AS min_quantity,
       count(*) FILTER (cancelled AND quantity < 0) = cancellation_rows AS all_negative,
       count(*) FILTER (quantity < 0) AS negative_rows,
       count(*) FILTER (quantity < 0 AND NOT cancelled) AS unexplained_rows
FROM raw_rows
