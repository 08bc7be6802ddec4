-- uses: lines
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, month(full_date)::INT AS month,
       monthname(full_date) AS month_name, week(full_date)::INT AS week,
       day(full_date)::INT AS day_of_month, isodow(full_date)::INT AS day_of_week,
       dayname(full_date) AS day_name, (isodow(full_date) >= 6)::INT AS is_weekend, 0 AS is_holiday
FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
      FROM lines)
