WITH dd AS (
  SELECT strftime(d, '%Y%m%d') AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month
  FROM (SELECT unnest(generate_series(CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE), INTERVAL 1 DAY)) AS d FROM messages)),
j AS (SELECT f.id, coalesce(f.prompt_token_prices, 0) + coalesce(f.completion_token_prices, 0) AS cost, dd.*
      FROM fact f JOIN dd ON dd.date_key = f.date_key)
SELECT CASE WHEN grouping(year) = 1 THEN 'total' WHEN grouping(quarter) = 1 THEN 'year'
            WHEN grouping(month) = 1 THEN 'quarter' WHEN grouping(full_date) = 1 THEN 'month' ELSE 'day' END AS level,
       year, quarter, month, full_date, count(DISTINCT id) AS messages, CAST(sum(cost) AS DECIMAL(38,11)) AS total_cost
FROM j GROUP BY ROLLUP (year, quarter, month, full_date)
