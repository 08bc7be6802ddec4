-- uses: channel_lines
SELECT source, country, region, count(*) AS fact_rows, count(DISTINCT stock_code) AS products,
       sum(revenue)::DECIMAL(22, 2) AS net_revenue
FROM channel_lines
GROUP BY ALL
