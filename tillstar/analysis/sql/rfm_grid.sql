-- uses: rfm_metrics, rfm_scores
SELECT r_score, f_score, m_score,
       round(sum(recency_days) * 10 // count(*) * 0.1, 0)::INT AS avg_recency,
       round(sum(frequency) * 100 // count(*) * 0.01, 1)::DECIMAL(20, 1) AS avg_frequency,
       round((sum(monetary) * 1000)::HUGEINT // count(*) * 0.001, 2)::DECIMAL(22, 2) AS avg_monetary,
       count(*) AS customer_count, customer_segment
FROM rfm_scores JOIN rfm_metrics USING (customer_id)
GROUP BY ALL
