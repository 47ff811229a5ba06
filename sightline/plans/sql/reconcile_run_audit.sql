WITH loaded AS (
  SELECT watchdog_id AS run_id, count(*) AS target_rows FROM enriched_detections GROUP BY 1
), both_ AS (
  SELECT coalesce(a.id, l.run_id) AS run_id, a.rows AS audit_rows, coalesce(l.target_rows, 0) AS target_rows
  FROM run_audit a FULL OUTER JOIN loaded l ON a.id = l.run_id
)
SELECT run_id, CAST(audit_rows AS BIGINT) AS audit_rows, CAST(target_rows AS BIGINT) AS target_rows,
       CASE WHEN audit_rows IS NULL THEN 'orphan'
            WHEN target_rows = audit_rows THEN 'ok'
            WHEN target_rows = 0 AND audit_rows > 0 THEN 'missing'
            WHEN target_rows < audit_rows THEN 'partial'
            ELSE 'excess' END AS status
FROM both_
