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
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client ORDER BY seq DESC, msg_id ASC) AS rn
                 FROM states WHERE valid) WHERE rn = 1
),
activity AS (
  SELECT client, arg_max(room, struct_pack(s := seq, m := msg_id)) AS room,
         min(CASE WHEN kind = 'open' THEN ts END) AS opened_at, max(seq) AS last_seq,
         arg_max(ts, struct_pack(s := seq, m := msg_id)) AS last_ts,
         bool_or(kind = 'close') AS closed
  FROM race_messages GROUP BY client
),
active AS (
  SELECT a.client, a.room, a.opened_at, a.last_seq, a.last_ts, l.x, l.y
  FROM activity a LEFT JOIN latest l USING (client) WHERE NOT a.closed
)
SELECT * FROM active
