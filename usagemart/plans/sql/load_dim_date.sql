SELECT strftime(d, '%Y%m%d') AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || quarter(d) AS quarter_name, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE), INTERVAL 1 DAY)) AS d FROM messages)
