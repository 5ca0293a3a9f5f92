-- Per-second alarm label of the alarm-capture series.
WITH readings AS (
    SELECT Hased_VIN || '_' || CAST(trunc(TRIP_COUNT) AS BIGINT) AS trip_id,
           try_cast(replace(regexp_extract(GPS_TimeStamp, '^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$', 1), 'T', ' ') AS TIMESTAMP) AS ts,
           CASE WHEN isnan(VSC_GX0) THEN NULL ELSE VSC_GX0 END AS VSC_GX0,
           CASE WHEN isnan(HV_ACCP) THEN NULL ELSE HV_ACCP END AS HV_ACCP,
           CASE WHEN isnan(VSC_YAW0) THEN NULL ELSE VSC_YAW0 END AS VSC_YAW0,
           CASE WHEN isnan(PMC) THEN NULL ELSE PMC END AS PMC,
           CASE WHEN isnan(OTHLDIS) THEN NULL ELSE OTHLDIS END AS OTHLDIS,
           CASE WHEN isnan(SP1) THEN NULL ELSE SP1 END AS SP1,
           CASE WHEN isnan(PWC) THEN NULL ELSE PWC END AS PWC,
           CASE WHEN isnan(SSA) THEN NULL ELSE SSA END AS SSA,
           CASE WHEN isnan(SSAV) THEN NULL ELSE SSAV END AS SSAV,
           CASE WHEN isnan(VSC_GY0) THEN NULL ELSE VSC_GY0 END AS VSC_GY0,
           CASE WHEN isnan(TNS) THEN NULL ELSE TNS END AS TNS,
           CASE WHEN isnan(B_P) THEN NULL ELSE B_P END AS B_P,
           CASE WHEN isnan(WSTP) THEN NULL ELSE WSTP END AS WSTP,
           CASE WHEN isnan(PKB_BDB) THEN NULL ELSE PKB_BDB END AS PKB_BDB,
           CASE WHEN isnan(LC) THEN NULL ELSE LC END AS LC,
           CASE WHEN isnan(PCSALM) THEN NULL ELSE PCSALM END AS PCSALM,
           CASE WHEN isnan(PCSBrakeAssistState) THEN NULL ELSE PCSBrakeAssistState END AS PCSBrakeAssistState
    FROM pcs_log
    WHERE Hased_VIN IS NOT NULL AND TRIP_COUNT IS NOT NULL AND NOT isnan(TRIP_COUNT)
),
seconds AS (
    SELECT trip_id, date_trunc('second', ts) AS timestamp,
           avg(VSC_GX0) AS VSC_GX0,
           avg(HV_ACCP) AS HV_ACCP,
           avg(VSC_YAW0) AS VSC_YAW0,
           avg(PMC) AS PMC,
           avg(OTHLDIS) AS OTHLDIS,
           avg(SP1) AS SP1,
           avg(PWC) AS PWC,
           avg(SSA) AS SSA,
           avg(SSAV) AS SSAV,
           avg(VSC_GY0) AS VSC_GY0,
           arg_min(TNS, (ts, TNS)) FILTER (WHERE TNS IS NOT NULL) AS TNS,
           avg(B_P) AS B_P,
           avg(WSTP) AS WSTP,
           avg(PKB_BDB) AS PKB_BDB,
           avg(LC) AS LC,
           max(PCSALM) AS PCSALM,
           max(PCSBrakeAssistState) AS PCSBrakeAssistState,
           coalesce(sum(PCSALM), 0.0) AS PCSALM_count
    FROM readings
    WHERE ts IS NOT NULL
    GROUP BY trip_id, date_trunc('second', ts)
    HAVING count(VSC_GX0) > 0 OR count(HV_ACCP) > 0 OR count(VSC_YAW0) > 0 OR count(PMC) > 0 OR count(OTHLDIS) > 0 OR count(SP1) > 0 OR count(PWC) > 0 OR count(SSA) > 0 OR count(SSAV) > 0 OR count(VSC_GY0) > 0 OR count(TNS) > 0 OR count(B_P) > 0 OR count(WSTP) > 0 OR count(PKB_BDB) > 0 OR count(LC) > 0
)
SELECT trip_id, timestamp, PCSALM AS truth_label FROM seconds
