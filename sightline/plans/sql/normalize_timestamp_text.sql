SELECT timestamp_text, CASE WHEN regexp_matches(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$') THEN TRY(make_timestamp(CAST(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 3) AS BIGINT), CASE lower(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 1)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END, CAST(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 2) AS BIGINT), CAST(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 4) AS BIGINT), CAST(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 5) AS BIGINT), 0) + to_microseconds(CAST(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 6) AS BIGINT) * 1000000 + CAST(rpad(substr(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 7), 1, 6), 6, '0') AS BIGINT))) END AS parsed,
       (timestamp_text <> '' AND CASE WHEN regexp_matches(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$') THEN TRY(make_timestamp(CAST(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 3) AS BIGINT), CASE lower(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 1)) WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END, CAST(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 2) AS BIGINT), CAST(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 4) AS BIGINT), CAST(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 5) AS BIGINT), 0) + to_microseconds(CAST(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 6) AS BIGINT) * 1000000 + CAST(rpad(substr(regexp_extract(timestamp_text, '^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4}) @ ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.([0-9]{1,9})$', 7), 1, 6), 6, '0') AS BIGINT))) END IS NULL) AS malformed
FROM (SELECT DISTINCT "timestamp" AS timestamp_text FROM detection_export WHERE "timestamp" IS NOT NULL)
