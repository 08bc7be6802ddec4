-- uses: operational_lines
WITH mentions AS (
    SELECT id, batch, unnest(['customer', 'geography', 'product']) AS dimension,
           unnest([customer_id, country, stock_code]) AS member, unnest([0, 0, unit_price]) AS price
    FROM operational_lines
), introductions AS (
    SELECT *, count(*) OVER (PARTITION BY dimension, member) AS fact_rows
    FROM mentions
    QUALIFY row_number() OVER (PARTITION BY dimension, member ORDER BY batch, price DESC, id) = 1
)
SELECT dimension, member,
       row_number() OVER (PARTITION BY dimension ORDER BY batch, price DESC, id)::INT AS surrogate_key,
       batch AS first_batch, fact_rows
FROM introductions
