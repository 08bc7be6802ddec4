-- uses: lines
SELECT year, month, count(*) AS fact_rows, count(*) AS source_rows,
       sum(revenue)::DECIMAL(22, 2) AS net_revenue, 0::BIGINT AS orphan_rows
FROM lines
GROUP BY year, month
