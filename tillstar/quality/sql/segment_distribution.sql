-- uses: build_dim_customer
SELECT segment, count(*) AS customers, segment = 'unknown' AS is_placeholder
FROM build_dim_customer
GROUP BY segment
