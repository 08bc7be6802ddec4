-- uses: sales
WITH markets AS (
    SELECT country, sum(if(full_date > '2010-12-10', revenue, 0)) AS latest,
           sum(revenue) - latest AS earlier,
           count(DISTINCT customer_id) FILTER (full_date > '2010-12-10' AND customer_id <> 'UNKNOWN')
               AS known_customers,
           sum(revenue) FILTER (full_date > '2010-12-10' AND customer_id <> 'UNKNOWN') AS of_known
    FROM sales
    WHERE country <> 'Aldermark' AND full_date BETWEEN '2009-12-12' AND '2011-12-09'
    GROUP BY country
)
SELECT country, latest::DECIMAL(22, 2) AS total_revenue,
       100 * (latest - earlier)::DOUBLE / nullif(earlier, 0) AS growth_pct, known_customers,
       round((of_known * 1000)::HUGEINT // known_customers * 0.001, 2)::DECIMAL(22, 2)
           AS revenue_per_known_customer
FROM markets
