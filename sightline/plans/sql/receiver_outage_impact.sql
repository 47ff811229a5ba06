WITH source AS (
  SELECT *, row_number() OVER () AS n, time_bucket(INTERVAL '60 minutes', "timestamp", TIMESTAMP '1970-01-01 00:00:00') AS period_start
  FROM detections
), receivers AS (
  SELECT DISTINCT receiverid AS missing FROM detections WHERE receiverid IS NOT NULL
), tries AS (
  -- Every receiver's outage, and one try ('' with no_outage) in which none is missing.
  SELECT missing, FALSE AS no_outage, s.* FROM receivers JOIN source s ON s.receiverid IS DISTINCT FROM missing
  UNION ALL
  SELECT '', TRUE, s.* FROM source s
), metrics AS (
  SELECT missing, no_outage, period_start, transmitterid FROM tries WHERE "timestamp" IS NOT NULL
  GROUP BY ALL
  HAVING sum(numberofdecodings) >= 2 AND max(rssi) >= -60 AND substr(transmitterid, 2, 1) IN ('2', '6', 'a', 'e')
), blocked AS (
  SELECT DISTINCT missing, no_outage, period_start FROM tries WHERE "timestamp" IS NOT NULL AND rssi IS NULL
), kept AS (
  SELECT t.missing, t.no_outage, t.n, t.transmitterid, t.receiverid
  FROM tries t JOIN (SELECT * FROM metrics ANTI JOIN blocked USING (missing, no_outage, period_start)) m
    USING (missing, no_outage, period_start, transmitterid)
), baseline AS (
  SELECT * FROM kept WHERE no_outage
), without AS (
  SELECT * FROM kept WHERE NOT no_outage
), own AS (
  SELECT receiverid AS missing, count(*) AS own_rows FROM baseline GROUP BY receiverid
), common AS (
  SELECT w.missing, count(*) AS common_rows FROM without w JOIN baseline b USING (n) GROUP BY w.missing
), found AS (
  SELECT missing, count(*) AS found_rows FROM without GROUP BY missing
), staying AS (
  SELECT missing, count(DISTINCT transmitterid) AS transmitters
  FROM without WHERE transmitterid IN (SELECT transmitterid FROM baseline) GROUP BY missing
)
SELECT missing AS receiverid, coalesce(own_rows, 0) AS own_rows,
       (SELECT count(*) FROM baseline) - coalesce(own_rows, 0) - coalesce(common_rows, 0) AS lost_rows,
       coalesce(found_rows, 0) - coalesce(common_rows, 0) AS gained_rows,
       (SELECT count(DISTINCT transmitterid) FROM baseline) - coalesce(transmitters, 0) AS lost_transmitters
FROM receivers LEFT JOIN own USING (missing) LEFT JOIN common USING (missing) LEFT JOIN found USING (missing)
  LEFT JOIN staying USING (missing)
