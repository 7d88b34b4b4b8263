SELECT model_id, last_category, count(*) AS errors,
       count(*) / sum(count(*)) OVER () AS share
FROM fact WHERE is_error GROUP BY model_id, last_category
