-- Share of the last three rows braking below -0.31 g.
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
           CASE WHEN isnan(LC) THEN NULL ELSE LC END AS LC
    FROM vdp_log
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
           avg(LC) AS LC
    FROM readings
    WHERE ts IS NOT NULL
    GROUP BY trip_id, date_trunc('second', ts)
    HAVING count(VSC_GX0) > 0 OR count(HV_ACCP) > 0 OR count(VSC_YAW0) > 0 OR count(PMC) > 0 OR count(OTHLDIS) > 0 OR count(SP1) > 0 OR count(PWC) > 0 OR count(SSA) > 0 OR count(SSAV) > 0 OR count(VSC_GY0) > 0 OR count(TNS) > 0 OR count(B_P) > 0 OR count(WSTP) > 0 OR count(PKB_BDB) > 0 OR count(LC) > 0
),
feats AS (
    SELECT *,
        (epoch_us(timestamp) - epoch_us(min(timestamp) OVER trip)) / 1e6 AS times,
        CASE WHEN row_number() OVER w >= 5
             THEN avg(CASE WHEN VSC_GX0 > 0.31 THEN 1.0 ELSE 0.0 END) OVER w5 END AS avg_sudden_acceleration_count,
        CASE WHEN row_number() OVER w >= 3
             THEN avg(CASE WHEN VSC_GX0 < -0.31 THEN 1.0 ELSE 0.0 END) OVER w3 END AS avg_harsh_break_count,
        CASE WHEN count(SP1) OVER w5 = 5 THEN avg(SP1) OVER w5 END AS avg_speed,
        CASE WHEN row_number() OVER w >= 5
             THEN CAST(sum(CASE WHEN LC > 0 THEN 1 ELSE 0 END) OVER w5 AS DOUBLE) END AS lc_count,
        CAST(CASE WHEN SP1 >= 130
             THEN row_number() OVER w - coalesce(max(CASE WHEN SP1 >= 130 THEN NULL ELSE rn END) OVER wrun, 0)
             ELSE 0 END AS DOUBLE) AS max_speed_continuous_above_130,
        CASE WHEN OTHLDIS < 125 THEN OTHLDIS - lag(OTHLDIS) OVER w END AS relative_speed,
        CAST(SP1 AS DOUBLE) * (1000.0::DOUBLE / 3600.0::DOUBLE) * abs(VSC_YAW0) * 9.0::DOUBLE / 2.0::DOUBLE AS lateral_displacement,
        CASE WHEN count(VSC_YAW0) OVER w3 = count(*) OVER w3
             THEN max(VSC_YAW0) OVER w3 - min(VSC_YAW0) OVER w3 END AS angle_change,
        CASE WHEN count(VSC_YAW0) OVER w10 = count(*) OVER w10
             THEN max(VSC_YAW0) OVER w10 - min(VSC_YAW0) OVER w10 END AS angle_change_unsteady
    FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY timestamp) AS rn FROM seconds)
    WINDOW trip AS (PARTITION BY trip_id),
           w AS (PARTITION BY trip_id ORDER BY timestamp),
           w3 AS (PARTITION BY trip_id ORDER BY timestamp ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
           w5 AS (PARTITION BY trip_id ORDER BY timestamp ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w10 AS (PARTITION BY trip_id ORDER BY timestamp ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           wrun AS (PARTITION BY trip_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
all_feats AS (
    SELECT *,
        CASE WHEN relative_speed < 0 THEN OTHLDIS / -relative_speed END AS TTC,
        CASE WHEN TNS = 3 AND lateral_displacement >= 10 AND angle_change >= 20 THEN 1 ELSE 0 END AS lane_change_behavior_flag,
        CASE WHEN lateral_displacement <= 5 AND angle_change_unsteady >= 30 THEN 1 ELSE 0 END AS unsteady_driving_flag
    FROM feats
),
featured AS (
    SELECT *, coalesce(TTC, -1.0) AS TTC_filled, CASE WHEN TTC IS NULL THEN 1 ELSE 0 END AS flag_TTC_null
    FROM all_feats
)
SELECT trip_id, timestamp, avg_harsh_break_count FROM featured
