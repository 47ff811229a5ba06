WITH steps AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY transmitterid ORDER BY "timestamp") AS before
  FROM detections WHERE transmitterid IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR "timestamp" - before > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
            OVER (PARTITION BY transmitterid ORDER BY "timestamp") AS visit
  FROM steps
), visits AS (
  SELECT transmitterid, min("timestamp") AS visit_start, max("timestamp") AS visit_end
  FROM numbered GROUP BY transmitterid, visit
  HAVING sum(numberofdecodings) >= 2 AND max(rssi) >= -60 AND substr(transmitterid, 2, 1) IN ('2', '6', 'a', 'e')
), days AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('day', visit_start), date_trunc('day', visit_end), INTERVAL 1 DAY)) AS TIMESTAMP) AS midnight
  FROM visits
), present AS (
  SELECT *, greatest(visit_start, midnight) AS arrives, least(visit_end, midnight + INTERVAL 1 DAY) AS leaves FROM days
), levels AS (
  SELECT m.midnight, m.arrives, count(*) AS level
  FROM (SELECT DISTINCT midnight, arrives FROM present) m
  JOIN present p ON p.midnight = m.midnight AND p.arrives <= m.arrives AND p.leaves >= m.arrives
  GROUP BY m.midnight, m.arrives
), peaks AS (
  SELECT midnight, level, arrives, row_number() OVER (PARTITION BY midnight ORDER BY level DESC, arrives) AS place FROM levels
), totals AS (
  SELECT midnight, count(DISTINCT transmitterid) AS transmitters, sum(date_diff('microsecond', arrives, leaves)) / 1e6 / 86400 AS mean_present
  FROM present GROUP BY midnight
)
SELECT CAST(midnight AS DATE) AS "day", transmitters, level AS peak, arrives AS peak_at, mean_present
FROM totals JOIN peaks USING (midnight) WHERE place = 1
