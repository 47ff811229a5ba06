SELECT rssi_text, CASE WHEN regexp_matches(rssi_text, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rssi_text) AS BIGINT) END AS rssi,
       (rssi_text <> '' AND CASE WHEN regexp_matches(rssi_text, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(rssi_text) AS BIGINT) END IS NULL) AS malformed
FROM (SELECT DISTINCT rssi AS rssi_text FROM detection_export WHERE rssi IS NOT NULL)
