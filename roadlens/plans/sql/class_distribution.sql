-- Negatives, positives, total and positive share per split of the flat samples.
WITH RECURSIVE readings AS (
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
pcs_readings AS (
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
alarm_trips AS (
    SELECT DISTINCT trip_id FROM (
        SELECT trip_id, date_trunc('second', ts) AS t, max(PCSALM) AS alarm
        FROM pcs_readings WHERE ts IS NOT NULL
        GROUP BY trip_id, date_trunc('second', ts)
        HAVING count(VSC_GX0) > 0 OR count(HV_ACCP) > 0 OR count(VSC_YAW0) > 0 OR count(PMC) > 0 OR count(OTHLDIS) > 0 OR count(SP1) > 0 OR count(PWC) > 0 OR count(SSA) > 0 OR count(SSAV) > 0 OR count(VSC_GY0) > 0 OR count(TNS) > 0 OR count(B_P) > 0 OR count(WSTP) > 0 OR count(PKB_BDB) > 0 OR count(LC) > 0
    ) WHERE alarm = 1
),
gen AS (SELECT DISTINCT trip_id || '_gen' AS trip_id FROM seconds),
kept AS (
    SELECT trip_id FROM gen
    QUALIFY row_number() OVER (ORDER BY md5('42:down:' || trip_id), trip_id) <= (SELECT count(*) FROM alarm_trips)
),
sizes AS (
    SELECT s.trip_id || '_gen' AS trip_id, count(*) AS n
    FROM seconds s WHERE s.trip_id || '_gen' IN (SELECT trip_id FROM kept)
    GROUP BY 1
),
candidates AS (
    SELECT trip_id, n, (n - 31) // 31 AS wanted, pos,
           row_number() OVER (PARTITION BY trip_id ORDER BY md5(trip_id || ':' || pos)) AS k
    FROM (SELECT trip_id, n, unnest(range(31, n)) AS pos FROM sizes WHERE n >= 62)
),
walk(trip_id, k, accepted) AS (
    SELECT DISTINCT trip_id, 0::BIGINT, []::BIGINT[] FROM candidates
    UNION ALL
    SELECT w.trip_id, w.k + 1,
           CASE WHEN len(w.accepted) < c.wanted
                     AND len(list_filter(w.accepted, lambda a: abs(a - c.pos) < 32)) = 0
                THEN list_append(w.accepted, c.pos) ELSE w.accepted END
    FROM walk w JOIN candidates c ON c.trip_id = w.trip_id AND c.k = w.k + 1
),
final AS (
    SELECT trip_id, arg_max(accepted, k) AS accepted FROM walk GROUP BY trip_id
),
anchors AS (SELECT trip_id, unnest(accepted) AS p FROM final),
neg AS (
SELECT trip_id || '_' || greatest(p - 40, 0) || '_' || p AS new_trip_id, trip_id,
       CAST(greatest(p - 40, 0) AS INTEGER) AS start, CAST(p AS INTEGER) AS anchor, 0 AS label
FROM anchors
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY md5('keep:' || trip_id || ':' || p)) <= 8
),
p_readings AS (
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
p_seconds AS (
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
    FROM p_readings
    WHERE ts IS NOT NULL
    GROUP BY trip_id, date_trunc('second', ts)
    HAVING count(VSC_GX0) > 0 OR count(HV_ACCP) > 0 OR count(VSC_YAW0) > 0 OR count(PMC) > 0 OR count(OTHLDIS) > 0 OR count(SP1) > 0 OR count(PWC) > 0 OR count(SSA) > 0 OR count(SSAV) > 0 OR count(VSC_GY0) > 0 OR count(TNS) > 0 OR count(B_P) > 0 OR count(WSTP) > 0 OR count(PKB_BDB) > 0 OR count(LC) > 0
),
tagged AS (SELECT trip_id || '_pcs' AS trip_id, trip_id AS group_trip_id, timestamp, coalesce(VSC_GX0, 0.0) AS VSC_GX0, coalesce(HV_ACCP, 0.0) AS HV_ACCP, coalesce(VSC_YAW0, 0.0) AS VSC_YAW0, coalesce(PMC, 0.0) AS PMC, coalesce(OTHLDIS, 0.0) AS OTHLDIS, coalesce(SP1, 0.0) AS SP1, coalesce(PWC, 0.0) AS PWC, coalesce(SSA, 0.0) AS SSA, coalesce(SSAV, 0.0) AS SSAV, coalesce(VSC_GY0, 0.0) AS VSC_GY0, coalesce(TNS, 0.0) AS TNS, coalesce(B_P, 0.0) AS B_P, coalesce(WSTP, 0.0) AS WSTP, coalesce(PKB_BDB, 0.0) AS PKB_BDB, coalesce(LC, 0.0) AS LC, coalesce(PCSALM, 0.0) AS truth_label FROM p_seconds),
positioned AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY timestamp) - 1 AS pos FROM tagged),
firsts AS (
    SELECT trip_id, min(pos) FILTER (WHERE truth_label = 1) AS p FROM positioned GROUP BY trip_id
),
pos AS (
SELECT trip_id || '_' || greatest(p - 40, 0) || '_' || p AS new_trip_id, trip_id,
       CAST(greatest(p - 40, 0) AS INTEGER) AS start, CAST(p AS INTEGER) AS anchor, 1 AS label
FROM firsts WHERE p >= 30
),
chosen AS (SELECT * FROM pos UNION ALL SELECT * FROM neg),
gen_positions AS (
    SELECT trip_id || '_gen' AS trip_id, timestamp, CAST(NULL AS DOUBLE) AS truth_label,
           row_number() OVER (PARTITION BY trip_id ORDER BY timestamp) - 1 AS pos
    FROM seconds
),
all_positions AS (
    SELECT trip_id, timestamp, truth_label, pos FROM positioned
    UNION ALL
    SELECT trip_id, timestamp, truth_label, pos FROM gen_positions
),
both_filled AS (
    SELECT trip_id, group_trip_id, timestamp, VSC_GX0, HV_ACCP, VSC_YAW0, PMC, OTHLDIS, SP1, PWC, SSA, SSAV, VSC_GY0, TNS, B_P, WSTP, PKB_BDB, LC, truth_label FROM tagged
    WHERE trip_id IN (SELECT trip_id FROM tagged WHERE truth_label = 1)
    UNION ALL
    SELECT trip_id || '_gen', trip_id, timestamp, coalesce(VSC_GX0, 0.0) AS VSC_GX0, coalesce(HV_ACCP, 0.0) AS HV_ACCP, coalesce(VSC_YAW0, 0.0) AS VSC_YAW0, coalesce(PMC, 0.0) AS PMC, coalesce(OTHLDIS, 0.0) AS OTHLDIS, coalesce(SP1, 0.0) AS SP1, coalesce(PWC, 0.0) AS PWC, coalesce(SSA, 0.0) AS SSA, coalesce(SSAV, 0.0) AS SSAV, coalesce(VSC_GY0, 0.0) AS VSC_GY0, coalesce(TNS, 0.0) AS TNS, coalesce(B_P, 0.0) AS B_P, coalesce(WSTP, 0.0) AS WSTP, coalesce(PKB_BDB, 0.0) AS PKB_BDB, coalesce(LC, 0.0) AS LC, CAST(NULL AS DOUBLE) FROM seconds
    WHERE trip_id || '_gen' IN (SELECT trip_id FROM kept)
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
    FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY timestamp) AS rn, row_number() OVER (PARTITION BY trip_id ORDER BY timestamp) - 1 AS pos FROM both_filled)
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
),
trip_table AS (
    SELECT trip_id, 'pcs' AS source FROM (SELECT DISTINCT trip_id FROM tagged WHERE truth_label = 1)
    UNION ALL
    SELECT trip_id, 'gen' FROM kept
),
strata AS (
    SELECT source, count(*) AS n, sum(count(*)) OVER () AS total FROM trip_table GROUP BY source
),
quotas AS (
    SELECT source, n, total, ceil(0.2 * total) AS n_test,
           floor(n * ceil(0.2 * total) / total) AS base_q,
           n * ceil(0.2 * total) / total - floor(n * ceil(0.2 * total) / total) AS frac
    FROM strata
),
ranked_quotas AS (
    SELECT source, base_q + CASE WHEN row_number() OVER (ORDER BY frac DESC, source) <= n_test - sum(base_q) OVER () THEN 1 ELSE 0 END AS q
    FROM quotas
),
splits AS (
    SELECT t.trip_id, t.source,
           CASE WHEN row_number() OVER (PARTITION BY t.source ORDER BY md5('42:split:' || t.trip_id), t.trip_id) <= q.q
                THEN 'test' ELSE 'train' END AS split
    FROM trip_table t JOIN ranked_quotas q USING (source)
),
window_rows AS (
    SELECT a.new_trip_id, a.anchor, a.start, f.*, a.label AS window_label, s.split
    FROM chosen a
    JOIN featured f ON f.trip_id = a.trip_id AND f.pos BETWEEN a.start AND a.anchor
    JOIN splits s ON s.trip_id = a.trip_id
),
flat AS (
    SELECT new_trip_id, min(split) AS split, max(window_label) AS label FROM window_rows WHERE pos <= anchor - 11 GROUP BY new_trip_id
)
SELECT split, count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) AS total, count(*) FILTER (WHERE label = 1) / count(*)::DOUBLE AS positive_ratio
FROM flat GROUP BY split
