-- uses: raw_rows
WITH counts AS (
    SELECT count(*) AS total, count(*) FILTER (cancelled) AS returned,
           count(*) FILTER (removed AND quantity < 0 AND unitprice = 0) AS adjustments,
           count(*) FILTER (removed) AS dropped
    FROM raw_rows
), steps AS (
    SELECT unnest([1, 2, 3]) AS step_no,
           unnest(['raw', 'stock_adjustments', 'invalid_prices']) AS step_name,
           unnest([0, adjustments, dropped - adjustments]) AS removed_rows,
           unnest([total, total - adjustments, total - dropped]) AS remaining_rows, returned
    FROM counts
)
SELECT * EXCLUDE (returned), remaining_rows - returned AS sale_rows, returned AS return_rows
FROM steps
