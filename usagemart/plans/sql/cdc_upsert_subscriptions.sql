SELECT coalesce(payload->>'id', row_id) AS id, payload->>'user_id' AS user_id, payload->>'plan_id' AS plan_id,
       CAST(payload->>'start_time' AS TIMESTAMP) AS start_time, CAST(payload->>'end_time' AS TIMESTAMP) AS end_time,
       payload->>'active_status' AS active_status, lsn AS last_lsn
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY lsn DESC) AS rn FROM cdc WHERE source_table = 'user_subscriptions')
WHERE rn = 1 AND op <> 'd'
