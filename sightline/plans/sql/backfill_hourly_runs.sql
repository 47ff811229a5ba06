WITH tagged AS (
  SELECT *, CAST((SELECT coalesce(max(id), 0) + 1 FROM run_audit) + date_diff('hour', TIMESTAMP '2025-03-01 00:00:00', date_trunc('hour', "timestamp")) AS BIGINT) AS watchdog_id
  FROM detections
  WHERE "timestamp" >= TIMESTAMP '2025-03-01 00:00:00' AND "timestamp" < TIMESTAMP '2025-03-31 00:00:00'
), blocked AS (
  SELECT DISTINCT watchdog_id FROM tagged WHERE rssi IS NULL
), win AS (
  SELECT * FROM tagged WHERE watchdog_id NOT IN (SELECT watchdog_id FROM blocked)
), enriched AS (
  SELECT transmitterid, numberofdecodings, receiverid, CAST(rssi AS BIGINT) AS rssi, "timestamp",
         date_diff('microsecond', min("timestamp") OVER w, max("timestamp") OVER w) / 1e6 AS time_window,
         CAST(max(rssi) OVER w AS BIGINT) AS max_rssi,
         CAST(coalesce(sum(numberofdecodings) OVER w, 0) AS BIGINT) AS nb_counts,
         nullif(substr(transmitterid, 2, 1), '') AS digit_2, watchdog_id
  FROM win
  WINDOW w AS (PARTITION BY watchdog_id, transmitterid)
)
SELECT * FROM enriched WHERE nb_counts >= 2 AND max_rssi >= -60 AND digit_2 IN ('2', '6', 'a', 'e')
