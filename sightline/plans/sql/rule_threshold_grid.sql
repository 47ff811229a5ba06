WITH tagged AS (
  SELECT *, time_bucket(INTERVAL '60 minutes', "timestamp", TIMESTAMP '1970-01-01 00:00:00') AS period_start
  FROM detections WHERE "timestamp" IS NOT NULL
), metrics AS (
  SELECT transmitterid, count(*) AS n, coalesce(sum(numberofdecodings), 0) AS nb_counts, max(rssi) AS max_rssi
  FROM tagged WHERE period_start NOT IN (SELECT period_start FROM tagged WHERE rssi IS NULL)
  GROUP BY period_start, transmitterid
), passing AS (
  SELECT * FROM metrics WHERE substr(transmitterid, 2, 1) IN ('2', '6', 'a', 'e')
)
SELECT CAST(c AS INTEGER) AS min_counts, CAST(p AS INTEGER) AS min_peak,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS "rows", count(DISTINCT transmitterid) AS transmitters
FROM range(1, 11) counts(c) CROSS JOIN range(-90, -39, 5) peaks(p)
LEFT JOIN passing ON nb_counts >= c AND max_rssi >= p
GROUP BY c, p
