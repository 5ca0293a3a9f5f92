-- Both raw logs in one typed table, aligned by column name.
SELECT 'vdp' AS log, Hased_VIN, TRIP_COUNT, GPS_TimeStamp, try_cast(replace(regexp_extract(GPS_TimeStamp, '^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1), 'T', ' ') AS TIMESTAMP) AS ts,
       CASE WHEN isnan(VSC_GX0) THEN NULL ELSE VSC_GX0 END AS VSC_GX0, CASE WHEN isnan(HV_ACCP) THEN NULL ELSE HV_ACCP END AS HV_ACCP, CASE WHEN isnan(VSC_YAW0) THEN NULL ELSE VSC_YAW0 END AS VSC_YAW0, CASE WHEN isnan(PMC) THEN NULL ELSE PMC END AS PMC, CASE WHEN isnan(OTHLDIS) THEN NULL ELSE OTHLDIS END AS OTHLDIS, CASE WHEN isnan(SP1) THEN NULL ELSE SP1 END AS SP1, CASE WHEN isnan(PWC) THEN NULL ELSE PWC END AS PWC, CASE WHEN isnan(SSA) THEN NULL ELSE SSA END AS SSA, CASE WHEN isnan(SSAV) THEN NULL ELSE SSAV END AS SSAV, CASE WHEN isnan(VSC_GY0) THEN NULL ELSE VSC_GY0 END AS VSC_GY0, CASE WHEN isnan(TNS) THEN NULL ELSE TNS END AS TNS, CASE WHEN isnan(B_P) THEN NULL ELSE B_P END AS B_P, CASE WHEN isnan(WSTP) THEN NULL ELSE WSTP END AS WSTP, CASE WHEN isnan(PKB_BDB) THEN NULL ELSE PKB_BDB END AS PKB_BDB, CASE WHEN isnan(LC) THEN NULL ELSE LC END AS LC,
       CAST(NULL AS DOUBLE) AS PCSALM, CAST(NULL AS DOUBLE) AS PCSBrakeAssistState, source_file
FROM vdp_log
UNION ALL BY NAME
SELECT 'pcs' AS log, Hased_VIN, TRIP_COUNT, GPS_TimeStamp, try_cast(replace(regexp_extract(GPS_TimeStamp, '^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1), 'T', ' ') AS TIMESTAMP) AS ts,
       CASE WHEN isnan(VSC_GX0) THEN NULL ELSE VSC_GX0 END AS VSC_GX0, CASE WHEN isnan(HV_ACCP) THEN NULL ELSE HV_ACCP END AS HV_ACCP, CASE WHEN isnan(VSC_YAW0) THEN NULL ELSE VSC_YAW0 END AS VSC_YAW0, CASE WHEN isnan(PMC) THEN NULL ELSE PMC END AS PMC, CASE WHEN isnan(OTHLDIS) THEN NULL ELSE OTHLDIS END AS OTHLDIS, CASE WHEN isnan(SP1) THEN NULL ELSE SP1 END AS SP1, CASE WHEN isnan(PWC) THEN NULL ELSE PWC END AS PWC, CASE WHEN isnan(SSA) THEN NULL ELSE SSA END AS SSA, CASE WHEN isnan(SSAV) THEN NULL ELSE SSAV END AS SSAV, CASE WHEN isnan(VSC_GY0) THEN NULL ELSE VSC_GY0 END AS VSC_GY0, CASE WHEN isnan(TNS) THEN NULL ELSE TNS END AS TNS, CASE WHEN isnan(B_P) THEN NULL ELSE B_P END AS B_P, CASE WHEN isnan(WSTP) THEN NULL ELSE WSTP END AS WSTP, CASE WHEN isnan(PKB_BDB) THEN NULL ELSE PKB_BDB END AS PKB_BDB, CASE WHEN isnan(LC) THEN NULL ELSE LC END AS LC,
       CASE WHEN isnan(PCSALM) THEN NULL ELSE PCSALM END AS PCSALM, CASE WHEN isnan(PCSBrakeAssistState) THEN NULL ELSE PCSBrakeAssistState END AS PCSBrakeAssistState, source_file
FROM pcs_log
