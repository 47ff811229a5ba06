WITH tagged AS (
  SELECT *, time_bucket(INTERVAL '60 minutes', "timestamp", TIMESTAMP '1970-01-01 00:00:00') AS period_start FROM detections WHERE "timestamp" IS NOT NULL
), blocked AS (
  SELECT DISTINCT period_start FROM tagged WHERE rssi IS NULL
), win AS (
  SELECT * FROM tagged WHERE period_start NOT IN (SELECT period_start FROM blocked)
), enriched AS (
  SELECT transmitterid, numberofdecodings, receiverid, CAST(rssi AS BIGINT) AS rssi, "timestamp",
         date_diff('microsecond', min("timestamp") OVER w, max("timestamp") OVER w) / 1e6 AS time_window,
         CAST(max(rssi) OVER w AS BIGINT) AS max_rssi,
         CAST(coalesce(sum(numberofdecodings) OVER w, 0) AS BIGINT) AS nb_counts,
         nullif(substr(transmitterid, 2, 1), '') AS digit_2, period_start
  FROM win
  WINDOW w AS (PARTITION BY period_start, transmitterid)
)
SELECT * FROM enriched WHERE nb_counts >= 2 AND max_rssi >= -60 AND digit_2 IN ('2', '6', 'a', 'e')
