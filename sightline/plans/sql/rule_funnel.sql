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
), counts AS (
  SELECT count(*) AS n0,
         count(*) FILTER (WHERE nb_counts >= 2) AS n1,
         count(*) FILTER (WHERE nb_counts >= 2 AND max_rssi >= -60) AS n2,
         count(*) FILTER (WHERE nb_counts >= 2 AND max_rssi >= -60 AND digit_2 IN ('2', '6', 'a', 'e')) AS n3
  FROM enriched
), names AS (
  SELECT step, coalesce(lower(name), '') AS name FROM rule_sets WHERE rule_set_id = 1
), steps AS (
  SELECT 1 AS step, n0 AS rows_before, n1 AS rows_after FROM counts
  UNION ALL SELECT 2, n1, n2 FROM counts
  UNION ALL SELECT 3, n2, n3 FROM counts
)
SELECT CAST(s.step AS INTEGER) AS step, n.name, s.rows_before, s.rows_after,
       CASE WHEN s.rows_before = 0 THEN NULL
            ELSE CAST(s.rows_after - s.rows_before AS DOUBLE) / s.rows_before END AS change
FROM steps s JOIN names n USING (step)
