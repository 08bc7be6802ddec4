-- uses: sales
WITH month_ends AS (
    FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
                     AS month_end
          FROM sales)
    WHERE month_end = last_day(month_end)
), standings AS (
    SELECT month_end, customer_id, sum(revenue) AS spent,
           spent > 1000 AND month_end - max(full_date) >= 60 AS risky
    FROM month_ends JOIN sales ON full_date <= month_end AND customer_id <> 'UNKNOWN'
    GROUP BY month_end, customer_id
), compared AS (
    SELECT *, lag(risky, 1, false) OVER (PARTITION BY customer_id ORDER BY month_end) AS was_risky
    FROM standings
)
SELECT month_end, count(customer_id) AS customers, count(*) FILTER (risky) AS at_risk,
       coalesce(sum(spent) FILTER (risky), 0)::DECIMAL(22, 2) AS revenue_at_risk,
       count(*) FILTER (risky AND NOT was_risky) AS newly_at_risk,
       count(*) FILTER (was_risky AND NOT risky) AS no_longer_at_risk
FROM month_ends LEFT JOIN compared USING (month_end)
GROUP BY month_end
