-- The shop's rows with NaN as null, and the values that cleaning derives from them.
WITH numbers AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(unitprice) THEN unitprice END AS unitprice,
        CASE WHEN NOT isnan(customerid) THEN customerid END AS customerid)
    FROM invoice_lines
), priced AS (
    SELECT *,
           CASE WHEN abs(unitprice) < 1e8 THEN unitprice::VARCHAR::DECIMAL(24, 4) END AS price4,
           (price4 * quantity * 10000)::HUGEINT AS exact_amount,
           sign(exact_amount) * (abs(exact_amount) // 100
               + (abs(exact_amount) % 100 > 50 OR abs(exact_amount) % 200 = 150)::INT) AS cents
    FROM numbers
)
SELECT * EXCLUDE (exact_amount, cents),
       coalesce(starts_with(invoiceno, 'C'), false) AS cancelled,
       coalesce(unitprice <= 0, false) AND NOT cancelled AS removed,
       coalesce(nullif(TRY_CAST(trunc(customerid) AS BIGINT), 0)::VARCHAR, 'UNKNOWN') AS customer_id,
       CASE WHEN abs(cents) < 1000000000000
            THEN (cents::DECIMAL(14, 0) * 0.01)::DECIMAL(12, 2) END AS revenue
FROM priced
