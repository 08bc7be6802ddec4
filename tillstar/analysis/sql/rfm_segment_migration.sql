-- uses: sales, rfm_labels
WITH tiles AS (
    SELECT as_of, customer_id, sum(revenue) AS spent,
           6 - ntile(5) OVER (PARTITION BY as_of ORDER BY max(full_date) DESC, customer_id) AS r,
           6 - ntile(5) OVER (PARTITION BY as_of ORDER BY count(DISTINCT invoice_no) DESC, customer_id) AS f,
           6 - ntile(5) OVER (PARTITION BY as_of ORDER BY sum(revenue) DESC, customer_id) AS m
    FROM sales JOIN (VALUES (DATE '2011-06-09'), (DATE '2011-12-09')) AS days(as_of) ON full_date <= as_of
    WHERE customer_id <> 'UNKNOWN'
    GROUP BY as_of, customer_id
), labelled AS (
    FROM tiles JOIN rfm_labels USING (r, f, m)
)
SELECT coalesce(earlier.label, 'None') AS from_segment, later.label AS to_segment,
       count(*) AS customers,
       sum(later.spent - coalesce(earlier.spent, 0))::DECIMAL(22, 2) AS period_revenue
FROM labelled later
LEFT JOIN labelled earlier ON earlier.customer_id = later.customer_id AND earlier.as_of < later.as_of
WHERE later.as_of = DATE '2011-12-09'
GROUP BY ALL
