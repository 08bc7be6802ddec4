-- uses: operational_lines
SELECT row_number() OVER (ORDER BY min((batch > 1, id)))::INT AS customer_key, customer_id,
       CASE WHEN customer_id = 'UNKNOWN' THEN 'unknown'
            WHEN avg(quantity) FILTER (is_return = 0) > 100 THEN 'B2B' ELSE 'B2C' END AS segment,
       CASE WHEN customer_id <> 'UNKNOWN' THEN arg_min(country, id) END AS country,
       CASE WHEN customer_id <> 'UNKNOWN' THEN min(full_date) END AS first_order_date
FROM operational_lines
GROUP BY customer_id
