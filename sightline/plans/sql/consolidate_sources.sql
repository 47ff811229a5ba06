WITH typed AS (
  SELECT nullif(transmitterid, '') AS transmitterid,
         CASE WHEN regexp_matches(numberofdecodings, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(numberofdecodings) AS INTEGER) END AS numberofdecodings,
         nullif(receiverid, '') AS receiverid,
         CASE WHEN regexp_matches(rssi, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rssi) AS INTEGER) END AS rssi,
         CASE WHEN regexp_matches("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$') THEN TRY(make_timestamp(CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 3) AS BIGINT), CASE lower(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 1)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END, CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 2) AS BIGINT), CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 4) AS BIGINT), CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 5) AS BIGINT), 0) + to_microseconds(CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 6) AS BIGINT) * 1000000 + CAST(rpad(substr(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 7), 1, 6), 6, '0') AS BIGINT))) END AS "timestamp"
  FROM detection_export
  WHERE NOT coalesce(lower(transmitterid) = 'transmitterid' AND lower(numberofdecodings) = 'numberofdecodings' AND lower(receiverid) = 'receiverid' AND lower(rssi) = 'rssi' AND lower("timestamp") = 'timestamp', false)
    AND ((numberofdecodings IS NULL OR numberofdecodings = '') OR CASE WHEN regexp_matches(numberofdecodings, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(numberofdecodings) AS INTEGER) END IS NOT NULL)
    AND ((rssi IS NULL OR rssi = '') OR CASE WHEN regexp_matches(rssi, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rssi) AS INTEGER) END IS NOT NULL)
    AND (("timestamp" IS NULL OR "timestamp" = '') OR CASE WHEN regexp_matches("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$') THEN TRY(make_timestamp(CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 3) AS BIGINT), CASE lower(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 1)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END, CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 2) AS BIGINT), CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 4) AS BIGINT), CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 5) AS BIGINT), 0) + to_microseconds(CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 6) AS BIGINT) * 1000000 + CAST(rpad(substr(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 7), 1, 6), 6, '0') AS BIGINT))) END IS NOT NULL)
), every AS (
  SELECT transmitterid, numberofdecodings, receiverid, rssi, "timestamp", 'detections' AS source FROM detections
  UNION ALL
  SELECT *, 'detection_export' FROM typed
  UNION ALL
  SELECT transmitterid, numberofdecodings, CASE WHEN length(to_hex(receiverid)) < 12 THEN lpad(lower(to_hex(receiverid)), 12, '0') ELSE lower(to_hex(receiverid)) END,
         CAST(trunc(rssi) AS INTEGER), "timestamp", 'gateway_feed'
  FROM gateway_feed
  WHERE coalesce(receiverid >= 0, true) AND NOT coalesce(isnan(rssi), false) AND coalesce(trunc(rssi) BETWEEN -2147483648 AND 2147483647, true)
), plain AS (
  SELECT * REPLACE (translate(trim(transmitterid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS transmitterid,
                    translate(trim(receiverid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS receiverid)
  FROM every
)
SELECT transmitterid, numberofdecodings, receiverid, rssi, "timestamp", count(*) AS copies, list_sort(list(DISTINCT source)) AS sources
FROM plain
GROUP BY ALL
