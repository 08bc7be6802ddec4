-- uses: kpi_monthly_trend
SELECT m.year, m.month, m.total_revenue,
       100 * (m.total_revenue - a.total_revenue)::DOUBLE / nullif(a.total_revenue, 0) AS mom_pct,
       100 * (m.total_revenue - b.total_revenue)::DOUBLE / nullif(b.total_revenue, 0) AS yoy_pct
FROM kpi_monthly_trend m
LEFT JOIN kpi_monthly_trend a ON a.year * 12 + a.month = m.year * 12 + m.month - 1
LEFT JOIN kpi_monthly_trend b ON b.year = m.year - 1 AND b.month = m.month
