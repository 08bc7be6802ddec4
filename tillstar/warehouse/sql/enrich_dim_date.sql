-- uses: build_dim_date
SELECT date_key, full_date, (count(*) FILTER (country = 'Aldermark') > 0)::INT AS is_holiday,
       min(holiday_name) FILTER (country = 'Aldermark') AS holiday_name,
       count(DISTINCT country) AS countries_on_holiday
FROM build_dim_date LEFT JOIN holiday_calendar ON holiday_date = full_date
GROUP BY date_key, full_date
