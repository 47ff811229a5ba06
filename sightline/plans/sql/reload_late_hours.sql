WITH known AS (
  SELECT *, time_bucket(INTERVAL '60 minutes', "timestamp", TIMESTAMP '1970-01-01 00:00:00') AS period_start
  FROM gateway_feed WHERE "timestamp" IS NOT NULL AND delivered_at <= TIMESTAMP '2025-03-16 00:00:00'
), hours AS (
  SELECT * FROM known
  WHERE period_start IN (SELECT period_start FROM known WHERE delivered_at > TIMESTAMP '2025-03-15 00:00:00')
    AND period_start NOT IN (SELECT period_start FROM known WHERE rssi IS NULL OR isnan(rssi))
), enriched AS (
  SELECT * EXCLUDE (period_start) REPLACE (CAST(receiverid AS VARCHAR) AS receiverid, CAST(trunc(rssi) AS BIGINT) AS rssi),
         date_diff('microsecond', min("timestamp") OVER w, max("timestamp") OVER w) / 1e6 AS time_window,
         CAST(trunc(max(rssi) OVER w) AS BIGINT) AS max_rssi,
         CAST(coalesce(sum(numberofdecodings) OVER w, 0) AS BIGINT) AS nb_counts,
         nullif(substr(transmitterid, 2, 1), '') AS digit_2, period_start
  FROM hours WINDOW w AS (PARTITION BY period_start, transmitterid)
)
SELECT * FROM enriched WHERE nb_counts >= 2 AND max_rssi >= -60 AND digit_2 IN ('2', '6', 'a', 'e')
