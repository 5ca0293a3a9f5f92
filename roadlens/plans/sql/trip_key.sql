-- Readings keyed by trip; readings without vehicle or counter dropped.
SELECT Hased_VIN || '_' || CAST(trunc(TRIP_COUNT) AS BIGINT) AS trip_id, GPS_TimeStamp, VSC_GX0, HV_ACCP, VSC_YAW0, PMC, OTHLDIS, SP1, PWC, SSA, SSAV, VSC_GY0, TNS, B_P, WSTP, PKB_BDB, LC, source_file
FROM vdp_log
WHERE Hased_VIN IS NOT NULL AND TRIP_COUNT IS NOT NULL AND NOT isnan(TRIP_COUNT)
