SELECT * FROM fact_day
