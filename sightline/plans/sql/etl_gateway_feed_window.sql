WITH win AS (
  SELECT * REPLACE (CAST(receiverid AS VARCHAR) AS receiverid, CAST(trunc(rssi) AS BIGINT) AS rssi)
  FROM gateway_feed WHERE "timestamp" BETWEEN TIMESTAMP '2025-03-10 00:00:00' AND TIMESTAMP '2025-03-11 00:00:00'
), enriched AS (
  SELECT *, date_diff('microsecond', min("timestamp") OVER w, max("timestamp") OVER w) / 1e6 AS time_window,
         max(rssi) OVER w AS max_rssi, CAST(coalesce(sum(numberofdecodings) OVER w, 0) AS BIGINT) AS nb_counts,
         nullif(substr(transmitterid, 2, 1), '') AS digit_2, (SELECT max(id) + 1 FROM run_audit) AS watchdog_id
  FROM win WINDOW w AS (PARTITION BY transmitterid)
)
SELECT * FROM enriched
WHERE nb_counts >= 2 AND max_rssi >= -60 AND digit_2 IN ('2', '6', 'a', 'e') AND snr > 10 AND NOT isnan(snr)
