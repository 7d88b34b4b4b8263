SELECT proc_name, start_time, CASE WHEN status = 'FAILED' THEN 'failed' ELSE 'unfinished' END AS kind,
       CASE WHEN status = 'FAILED' THEN end_time END AS end_time,
       CASE WHEN status = 'FAILED' THEN error_message END AS error_message
FROM (
  SELECT *, row_number() OVER (PARTITION BY proc_name, start_time
      ORDER BY CASE status WHEN 'FAILED' THEN 3 WHEN 'SUCCESS' THEN 2 ELSE 1 END DESC,
               end_time DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
  FROM load_logs) WHERE rn = 1 AND status <> 'SUCCESS'
