WITH usable AS (
  SELECT * FROM api_docs
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) AS rn
                 FROM usable WHERE kind = 'tournament') WHERE rn = 1
),
rows AS (
  SELECT fetched_at, doc_id, body->>'$.url' AS url_id, body->>'$.name' AS name,
         nullif(body->>'$.settings.time_control', '') AS time_control,
         nullif(body->>'$.settings.time_class', '') AS time_class,
         nullif(body->>'$.settings.type', '') AS type,
         TRY_CAST(body->>'$.settings.is_rated' AS BOOLEAN) AS is_rated,
         coalesce(TRY_CAST(body->>'$.settings.is_official' AS BOOLEAN), false) AS is_official
  FROM latest
  WHERE json_type(body, '$.settings') = 'OBJECT'
    AND nullif(body->>'$.url', '') IS NOT NULL AND nullif(body->>'$.name', '') IS NOT NULL
)
SELECT url_id, name, time_control, time_class, type, is_rated, is_official
FROM (SELECT *, row_number() OVER (PARTITION BY url_id ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM rows)
WHERE rn = 1
