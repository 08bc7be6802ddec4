-- uses: rfm_metrics, rfm_labels
SELECT tiles.*, plain.label AS customer_segment, turned.label AS standard_segment
FROM (SELECT customer_id,
             ntile(5) OVER (ORDER BY recency_days, customer_id)::INT AS r_score,
             ntile(5) OVER (ORDER BY frequency DESC, customer_id)::INT AS f_score,
             ntile(5) OVER (ORDER BY monetary DESC, customer_id)::INT AS m_score
      FROM rfm_metrics) tiles
JOIN rfm_labels plain ON (plain.r, plain.f, plain.m) = (r_score, f_score, m_score)
JOIN rfm_labels turned ON (turned.r, turned.f, turned.m) = (6 - r_score, 6 - f_score, 6 - m_score)
