WITH runs AS (
  SELECT k, TIMESTAMP '2025-03-09 00:00:00' + k * INTERVAL '60 minutes' AS lo,
         TIMESTAMP '2025-03-09 00:00:00' + (k + 1) * INTERVAL '60 minutes' AS hi
  FROM range(24) r(k)
), tagged AS (
  SELECT d.*, r.k FROM detections d JOIN runs r ON d."timestamp" BETWEEN r.lo AND r.hi
), first_fail AS (
  SELECT coalesce(min(k), 24) AS k FROM tagged WHERE rssi IS NULL
), win AS (
  SELECT * FROM tagged WHERE k < (SELECT k FROM first_fail)
), enriched AS (
  SELECT transmitterid, numberofdecodings, receiverid, CAST(rssi AS BIGINT) AS rssi, "timestamp",
         date_diff('microsecond', min("timestamp") OVER w, max("timestamp") OVER w) / 1e6 AS time_window,
         CAST(max(rssi) OVER w AS BIGINT) AS max_rssi,
         CAST(coalesce(sum(numberofdecodings) OVER w, 0) AS BIGINT) AS nb_counts,
         nullif(substr(transmitterid, 2, 1), '') AS digit_2,
         CAST((SELECT coalesce(max(id), 0) + 1 FROM run_audit) + k AS BIGINT) AS watchdog_id
  FROM win
  WINDOW w AS (PARTITION BY k, transmitterid)
)
SELECT * FROM enriched WHERE nb_counts >= 2 AND max_rssi >= -60 AND digit_2 IN ('2', '6', 'a', 'e')
