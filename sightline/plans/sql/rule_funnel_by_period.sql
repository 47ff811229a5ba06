WITH tagged AS (
  SELECT *, date_trunc('day', "timestamp") AS period_start FROM detections WHERE "timestamp" IS NOT NULL
), blocked AS (
  SELECT DISTINCT period_start FROM tagged WHERE rssi IS NULL
), win AS (
  SELECT * FROM tagged WHERE period_start NOT IN (SELECT period_start FROM blocked)
), enriched AS (
  SELECT period_start,
         CAST(max(rssi) OVER w AS BIGINT) AS max_rssi,
         CAST(coalesce(sum(numberofdecodings) OVER w, 0) AS BIGINT) AS nb_counts,
         nullif(substr(transmitterid, 2, 1), '') AS digit_2
  FROM win
  WINDOW w AS (PARTITION BY period_start, transmitterid)
), counts AS (
  SELECT period_start, count(*) AS n0,
         count(*) FILTER (WHERE nb_counts >= 2) AS n1,
         count(*) FILTER (WHERE nb_counts >= 2 AND max_rssi >= -60) AS n2,
         count(*) FILTER (WHERE nb_counts >= 2 AND max_rssi >= -60 AND digit_2 IN ('2', '6', 'a', 'e')) AS n3
  FROM enriched GROUP BY period_start
)
SELECT period_start, 1 AS step, n0 AS rows_before, n1 AS rows_after FROM counts
UNION ALL SELECT period_start, 2, n1, n2 FROM counts
UNION ALL SELECT period_start, 3, n2, n3 FROM counts
