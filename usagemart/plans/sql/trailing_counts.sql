SELECT t.tick, count(m.created_at) AS messages, count(m.created_at) FILTER (WHERE m.is_error) AS errors
FROM (SELECT unnest(generate_series(TIMESTAMP '2025-12-01 00:00:00', TIMESTAMP '2026-01-01 00:00:00', INTERVAL 1 MINUTE)) AS tick) t
LEFT JOIN counting_msgs m ON m.created_at >= t.tick - INTERVAL 5 MINUTE AND m.created_at < t.tick
GROUP BY t.tick
