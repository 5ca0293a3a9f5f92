-- Decoded rows with the twelve feature signals; an absent axis gives 0.0.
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
)
SELECT request_id, example, row,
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
       CASE WHEN list_position(axes, 'LC') > 0 THEN vals[row * len(axes) + list_position(axes, 'LC')] ELSE 0.0 END AS LC
FROM rows
