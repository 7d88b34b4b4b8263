SELECT plan_type, count(*) AS users,
       count(*) FILTER (WHERE lower(trim(active_status)) = 'expired') AS expired,
       count(*) FILTER (WHERE lower(trim(active_status)) = 'expired') / count(*) AS churn_rate
FROM dim_users GROUP BY plan_type
