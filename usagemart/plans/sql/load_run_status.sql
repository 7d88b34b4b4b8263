SELECT proc_name, start_time, status,
       CASE WHEN status = 'RUNNING' THEN NULL ELSE end_time END AS end_time,
       CASE WHEN status = 'RUNNING' THEN NULL ELSE (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END AS duration_seconds,
       CASE WHEN status = 'RUNNING' THEN NULL ELSE rows_affected END AS rows_affected,
       CASE WHEN status = 'RUNNING' THEN NULL ELSE error_message END AS error_message
FROM (
  SELECT *, row_number() OVER (PARTITION BY proc_name, start_time
      ORDER BY CASE status WHEN 'FAILED' THEN 3 WHEN 'SUCCESS' THEN 2 ELSE 1 END DESC,
               end_time DESC NULLS LAST, rows_affected DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
  FROM load_logs) WHERE rn = 1
