WITH r AS (
  SELECT CASE WHEN coalesce(lower(transmitterid) = 'transmitterid' AND lower(numberofdecodings) = 'numberofdecodings'
                            AND lower(receiverid) = 'receiverid' AND lower(rssi) = 'rssi'
                            AND lower("timestamp") = 'timestamp', false) THEN 'header'
              WHEN NOT (numberofdecodings IS NULL OR numberofdecodings = ''
                        OR TRY_CAST(CASE WHEN regexp_matches(numberofdecodings, '^ *[+-]?[0-9]+ *$') THEN trim(numberofdecodings) END AS INTEGER) IS NOT NULL)
                   THEN 'bad_numberofdecodings'
              WHEN NOT (rssi IS NULL OR rssi = ''
                        OR TRY_CAST(CASE WHEN regexp_matches(rssi, '^ *[+-]?[0-9]+ *$') THEN trim(rssi) END AS INTEGER) IS NOT NULL)
                   THEN 'bad_rssi'
              WHEN NOT (("timestamp" IS NULL OR "timestamp" = '') OR CASE WHEN regexp_matches("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$') THEN TRY(make_timestamp(CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 3) AS BIGINT), CASE lower(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 1)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END, CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 2) AS BIGINT), CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 4) AS BIGINT), CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 5) AS BIGINT), 0) + to_microseconds(CAST(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 6) AS BIGINT) * 1000000 + CAST(rpad(substr(regexp_extract("timestamp", '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 7), 1, 6), 6, '0') AS BIGINT))) END IS NOT NULL) THEN 'bad_timestamp'
         END AS reason
  FROM detection_export
)
SELECT reason, count(*) AS rows, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM detection_export) AS share
FROM r
WHERE reason IS NOT NULL
GROUP BY reason
