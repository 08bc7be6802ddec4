-- uses: rfm_metrics, rfm_scores, rfm_grid
WITH by_cell AS (
    SELECT customer_segment,
           round_even((sum(avg_monetary) * 100)::DOUBLE / count(*), 0)::BIGINT * 0.01 AS cell_mean
    FROM rfm_grid
    GROUP BY customer_segment
)
SELECT customer_segment, count(*) AS customers, cell_mean::DECIMAL(22, 2) AS avg_monetary,
       round((sum(monetary) * 1000)::HUGEINT // count(*) * 0.001, 2)::DECIMAL(22, 2)
           AS weighted_avg_monetary
FROM rfm_scores JOIN rfm_metrics USING (customer_id) JOIN by_cell USING (customer_segment)
GROUP BY customer_segment, cell_mean
ORDER BY customers DESC, customer_segment
