WITH steps AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY transmitterid ORDER BY "timestamp") AS before
  FROM detections WHERE transmitterid IS NOT NULL AND "timestamp" IS NOT NULL
), visits AS (
  SELECT *, sum(CASE WHEN before IS NULL OR "timestamp" - before > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
            OVER (PARTITION BY transmitterid ORDER BY "timestamp") AS visit
  FROM steps
)
SELECT transmitterid, min("timestamp") AS visit_start, max("timestamp") AS visit_end,
       date_diff('microsecond', min("timestamp"), max("timestamp")) / 1e6 AS seconds, count(*) AS "rows",
       CAST(coalesce(sum(numberofdecodings), 0) AS BIGINT) AS nb_counts, CAST(max(rssi) AS BIGINT) AS max_rssi,
       count(DISTINCT receiverid) AS receivers
FROM visits GROUP BY transmitterid, visit
