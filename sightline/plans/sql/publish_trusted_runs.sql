WITH counted AS (
  SELECT watchdog_id, transmitterid, numberofdecodings, receiverid, rssi, "timestamp", time_window, max_rssi, nb_counts,
         digit_2, count(*) AS copies
  FROM enriched_detections GROUP BY ALL
), runs AS (
  SELECT watchdog_id, sum(copies) AS n, list(row(transmitterid, numberofdecodings, receiverid, rssi, "timestamp", time_window,
         max_rssi, nb_counts, digit_2, copies)::VARCHAR ORDER BY row(transmitterid, numberofdecodings, receiverid, rssi,
         "timestamp", time_window, max_rssi, nb_counts, digit_2, copies)::VARCHAR) AS content
  FROM counted GROUP BY watchdog_id
), complete AS (
  SELECT * FROM runs WHERE EXISTS (SELECT 1 FROM run_audit WHERE id = watchdog_id AND "rows" = n)
)
SELECT * FROM enriched_detections WHERE watchdog_id IN (SELECT min(watchdog_id) FROM complete GROUP BY content)
