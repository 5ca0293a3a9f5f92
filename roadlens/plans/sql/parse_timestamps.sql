-- Readings whose logger time parses, with the parsed time.
SELECT Hased_VIN, TRIP_COUNT, ts AS timestamp
FROM (SELECT Hased_VIN, TRIP_COUNT, try_cast(replace(regexp_extract(GPS_TimeStamp, '^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1), 'T', ' ') AS TIMESTAMP) AS ts FROM vdp_log)
WHERE ts IS NOT NULL
