WITH win AS (
  SELECT * FROM detections WHERE "timestamp" BETWEEN TIMESTAMP '2025-03-10 00:00:00' AND TIMESTAMP '2025-03-11 00:00:00'
), enriched AS (
  SELECT transmitterid, numberofdecodings, receiverid, CAST(rssi AS BIGINT) AS rssi, "timestamp",
         date_diff('microsecond', min("timestamp") OVER w, max("timestamp") OVER w) / 1e6 AS time_window,
         CAST(max(rssi) OVER w AS BIGINT) AS max_rssi,
         CAST(coalesce(sum(numberofdecodings) OVER w, 0) AS BIGINT) AS nb_counts,
         nullif(substr(transmitterid, 2, 1), '') AS digit_2
  FROM win
  WINDOW w AS (PARTITION BY transmitterid)
)
SELECT * FROM enriched_detections
UNION ALL
SELECT transmitterid, numberofdecodings, receiverid, rssi, "timestamp", time_window, max_rssi, nb_counts, digit_2, CAST((SELECT coalesce(max(id), 0) + 1 FROM run_audit) AS BIGINT) AS watchdog_id
FROM enriched
WHERE nb_counts >= 2 AND max_rssi >= -60 AND digit_2 IN ('2', '6', 'a', 'e')
