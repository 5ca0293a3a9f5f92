-- Per posted example: driving features over its own rows, nulls to 0, mean of its last 30 rows.
WITH parsed AS (
    SELECT request_id, route, body,
           json_valid(body) AND json_type(body) = 'OBJECT' AS is_object,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.features') END AS f,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.axes') END AS a,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.sampling_freq') END AS sf,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.params') END AS p,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.implementation_version') END AS iv,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.draw_graphs') END AS dg
    FROM window_requests
),
present AS (
    SELECT request_id, route, is_object,
           CASE WHEN json_type(f) <> 'NULL' THEN f END AS f,
           CASE WHEN json_type(a) <> 'NULL' THEN a END AS a,
           CASE WHEN json_type(sf) <> 'NULL' THEN sf END AS sf,
           CASE WHEN json_type(p) <> 'NULL' THEN p END AS p,
           CASE WHEN json_type(iv) <> 'NULL' THEN iv END AS iv,
           CASE WHEN json_type(dg) <> 'NULL' THEN dg END AS dg
    FROM parsed
),
shaped AS (
    SELECT *,
           CASE WHEN route = 'run' AND json_type(f) = 'ARRAY'
                     AND list_bool_and(list_transform(json_extract(f, '$[*]'), lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')))
                THEN [CAST(f AS DOUBLE[])]
                WHEN route = 'batch' AND json_type(f) = 'ARRAY'
                     AND list_bool_and(list_transform(json_extract(f, '$[*]'), lambda e: json_type(e) = 'ARRAY'))
                THEN CAST(f AS DOUBLE[][])
                WHEN route = 'run' AND json_type(f) = 'ARRAY' AND json_array_length(f) = 0 THEN [[]::DOUBLE[]]
                WHEN route = 'batch' AND json_type(f) = 'ARRAY' AND json_array_length(f) = 0 THEN []::DOUBLE[][]
           END AS examples
    FROM present
),
checked AS (
    SELECT request_id, route, examples,
           CAST(a AS VARCHAR[]) AS axes,
           CAST(sf AS DOUBLE) AS sampling_freq,
           CASE WHEN route IS NULL OR route NOT IN ('run', 'batch') THEN 'unknown route'
                WHEN NOT is_object THEN 'body is not a JSON object'
                WHEN f IS NULL THEN 'missing features'
                WHEN examples IS NULL THEN 'malformed features'
                WHEN len(examples) = 0 OR (route = 'run' AND len(examples[1]) = 0) THEN 'empty features'
                WHEN p IS NULL THEN 'missing params'
                WHEN sf IS NULL THEN 'missing sampling_freq'
                WHEN a IS NULL THEN 'missing axes'
                WHEN iv IS NULL THEN 'missing implementation_version'
                WHEN route = 'run' AND dg IS NULL THEN 'missing draw_graphs'
           END AS error
    FROM shaped
),
examples AS (
    SELECT request_id, route, CAST(i - 1 AS INTEGER) AS example, axes, examples[i] AS vals, sampling_freq
    FROM (SELECT *, unnest(range(1, len(examples) + 1)) AS i FROM checked WHERE error IS NULL)
),
shaped_examples AS (
    SELECT * FROM examples WHERE len(axes) > 0 AND len(vals) > 0 AND len(vals) % len(axes) = 0
),
rows AS (
    SELECT request_id, example, axes, vals, sampling_freq, CAST(r AS INTEGER) AS row
    FROM (SELECT *, unnest(range(0, len(vals) // len(axes))) AS r FROM shaped_examples)
),
timed AS (
    SELECT request_id, example, row, sampling_freq,
           list_position(axes, 'timestamp') AS ti,
           CASE WHEN list_position(axes, 'timestamp') > 0 THEN vals[row * len(axes) + list_position(axes, 'timestamp')] END AS ms
    FROM rows
),
ragged AS (
    SELECT DISTINCT request_id FROM examples WHERE NOT (len(axes) > 0 AND len(vals) > 0 AND len(vals) % len(axes) = 0)
),
conformed AS (
    SELECT r.request_id, r.example, r.row,
           CASE WHEN list_position(axes, 'B_P') > 0 THEN vals[row * len(axes) + list_position(axes, 'B_P')] ELSE 0.0 END AS B_P,
           CASE WHEN list_position(axes, 'OTHLDIS') > 0 THEN vals[row * len(axes) + list_position(axes, 'OTHLDIS')] ELSE 0.0 END AS OTHLDIS,
           CASE WHEN list_position(axes, 'PKB_BDB') > 0 THEN vals[row * len(axes) + list_position(axes, 'PKB_BDB')] ELSE 0.0 END AS PKB_BDB,
           CASE WHEN list_position(axes, 'SP1') > 0 THEN vals[row * len(axes) + list_position(axes, 'SP1')] ELSE 0.0 END AS SP1,
           CASE WHEN list_position(axes, 'SSA') > 0 THEN vals[row * len(axes) + list_position(axes, 'SSA')] ELSE 0.0 END AS SSA,
           CASE WHEN list_position(axes, 'TNS') > 0 THEN vals[row * len(axes) + list_position(axes, 'TNS')] ELSE 0.0 END AS TNS,
           CASE WHEN list_position(axes, 'VSC_GX0') > 0 THEN vals[row * len(axes) + list_position(axes, 'VSC_GX0')] ELSE 0.0 END AS VSC_GX0,
           CASE WHEN list_position(axes, 'VSC_GY0') > 0 THEN vals[row * len(axes) + list_position(axes, 'VSC_GY0')] ELSE 0.0 END AS VSC_GY0,
           CASE WHEN list_position(axes, 'VSC_YAW0') > 0 THEN vals[row * len(axes) + list_position(axes, 'VSC_YAW0')] ELSE 0.0 END AS VSC_YAW0,
           CASE WHEN list_position(axes, 'WSTP') > 0 THEN vals[row * len(axes) + list_position(axes, 'WSTP')] ELSE 0.0 END AS WSTP,
           CASE WHEN list_position(axes, 'PWC') > 0 THEN vals[row * len(axes) + list_position(axes, 'PWC')] ELSE 0.0 END AS PWC,
           CASE WHEN list_position(axes, 'LC') > 0 THEN vals[row * len(axes) + list_position(axes, 'LC')] ELSE 0.0 END AS LC,
           CASE WHEN list_position(axes, 'label') > 0 THEN vals[row * len(axes) + list_position(axes, 'label')] ELSE 0.0 END AS label,
           CASE WHEN ti > 0 THEN
                CASE WHEN ms IS NOT NULL AND NOT isnan(ms) AND abs(ms) < 9223372036854.0
                     THEN TIMESTAMP '1970-01-01 00:00:00' + to_microseconds(CAST(round(ms * 1000) AS BIGINT))
                     ELSE TIMESTAMP '2025-01-01 00:00:00' END
            ELSE TIMESTAMP '2025-01-01 00:00:00'
                 + to_microseconds(CAST(round(row * 1e6 / CASE WHEN t.sampling_freq > 0 THEN t.sampling_freq ELSE 1.0 END) AS BIGINT))
       END AS ts
    FROM timed t JOIN rows r USING (request_id, example, row)
    WHERE r.request_id NOT IN (SELECT request_id FROM ragged)
),
feats AS (
    SELECT *,
        (epoch_us(ts) - epoch_us(min(ts) OVER trip)) / 1e6 AS times,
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
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id, example ORDER BY ts, row) AS rn FROM conformed)
    WINDOW trip AS (PARTITION BY request_id, example),
           w AS (PARTITION BY request_id, example ORDER BY ts, row),
           w3 AS (PARTITION BY request_id, example ORDER BY ts, row ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
           w5 AS (PARTITION BY request_id, example ORDER BY ts, row ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w10 AS (PARTITION BY request_id, example ORDER BY ts, row ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           wrun AS (PARTITION BY request_id, example ORDER BY ts, row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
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
recent AS (
    SELECT *, max(coalesce(label, 0.0)) OVER (PARTITION BY request_id, example) AS max_label
    FROM featured
    QUALIFY row_number() OVER (PARTITION BY request_id, example ORDER BY ts DESC, row DESC) <= 30
),
flat AS (
    SELECT request_id, example,
           [avg(coalesce(B_P, 0.0)), avg(coalesce(OTHLDIS, 0.0)), avg(coalesce(PKB_BDB, 0.0)), avg(coalesce(SP1, 0.0)), avg(coalesce(SSA, 0.0)), avg(coalesce(times, 0.0)), avg(coalesce(avg_sudden_acceleration_count, 0.0)), avg(coalesce(avg_harsh_break_count, 0.0)), avg(coalesce(avg_speed, 0.0)), avg(coalesce(lc_count, 0.0)), avg(coalesce(max_speed_continuous_above_130, 0.0)), avg(coalesce(TTC_filled, 0.0)), avg(coalesce(lane_change_behavior_flag, 0.0)), avg(coalesce(unsteady_driving_flag, 0.0))] AS features,
           CAST(CAST(max(max_label) AS BIGINT) AS VARCHAR) AS label
    FROM recent GROUP BY request_id, example
)
SELECT request_id, example, features, 14 AS width, label, NULL AS error FROM flat
UNION ALL
SELECT request_id, 0, NULL, NULL, NULL, error FROM checked WHERE error IS NOT NULL
UNION ALL
SELECT request_id, 0, NULL, NULL, NULL, 'example values do not fill whole rows of the axes' FROM ragged
