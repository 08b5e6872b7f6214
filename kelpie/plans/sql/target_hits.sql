WITH checked AS (
  SELECT msg_id, room, client, seq, ts, CASE WHEN json_valid(payload) THEN payload END AS pj
  FROM race_messages WHERE kind = 'state'
),
parsed AS (
  SELECT msg_id, room, client, seq, ts,
         coalesce(json_type(pj) = 'OBJECT' AND json_array_length(pj, '$.local') > 0, false) AS valid,
         pj AS payload
  FROM checked
),
states AS (
  SELECT msg_id, room, client, seq, ts, valid,
         CASE WHEN valid THEN CAST(payload->>'$.local[0].v[0]' AS DOUBLE) END AS vx,
         CASE WHEN valid THEN CAST(payload->>'$.local[0].v[1]' AS DOUBLE) END AS vy,
         CASE WHEN valid THEN CAST(payload->>'$.local[0].r[0]' AS DOUBLE) END AS x,
         CASE WHEN valid THEN CAST(payload->>'$.local[0].r[1]' AS DOUBLE) END AS y,
         CASE WHEN valid THEN CAST(payload->>'$.local[0].rt' AS DOUBLE) END AS rt,
         CASE WHEN valid THEN CAST(payload->>'$.local[0].thrustOn' AS INTEGER) END AS thrust_on,
         CASE WHEN valid THEN CAST(payload->>'$.global.id' AS INTEGER) END AS target_id,
         CASE WHEN valid THEN CAST(payload->>'$.global.p[0]' AS DOUBLE) END AS target_x,
         CASE WHEN valid THEN CAST(payload->>'$.global.p[1]' AS DOUBLE) END AS target_y,
         CASE WHEN valid THEN CAST(payload->>'$.global.r' AS DOUBLE) END AS target_r
  FROM parsed
),
v AS (SELECT * FROM states WHERE valid),
ordered AS (
  SELECT *, max(CASE WHEN target_id IS NOT NULL THEN struct_pack(ts := ts, msg_id := msg_id) END)
              OVER (PARTITION BY room ORDER BY ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_key
  FROM v
),
hits AS (
  SELECT o.msg_id, o.room, o.client, t.msg_id AS target_msg,
         sqrt(pow(o.x - t.target_x, 2) + pow(o.y - t.target_y, 2)) AS distance, t.target_r
  FROM ordered o JOIN v t ON t.room = o.room AND t.msg_id = o.last_key.msg_id
)
SELECT msg_id, room, client, target_msg, distance FROM hits WHERE distance < target_r
