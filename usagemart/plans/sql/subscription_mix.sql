SELECT plan_type, active_status, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM dim_users GROUP BY plan_type, active_status
