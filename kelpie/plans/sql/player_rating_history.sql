WITH stats AS (
  SELECT lower(regexp_extract(url, '/player/([^/]+)/stats$', 1)) AS username, fetched_at, doc_id, body
  FROM api_docs
  WHERE kind = 'stats' AND status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
),
readings AS (
  SELECT username, c AS time_class, fetched_at, doc_id,
         TRY_CAST(json_extract_string(body, '$.chess_' || c || '.last.rating') AS INTEGER) AS rating
  FROM stats, unnest(['daily', 'rapid', 'blitz', 'bullet']) AS t(c)
),
one AS (
  SELECT username, time_class, fetched_at, arg_max(rating, doc_id) AS rating
  FROM readings WHERE rating <> 0 GROUP BY ALL
),
changes AS (
  SELECT *, rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY username, time_class ORDER BY fetched_at) AS changed
  FROM one
),
numbered AS (
  SELECT *, count_if(changed) OVER (PARTITION BY username, time_class ORDER BY fetched_at) AS period FROM changes
),
periods AS (
  SELECT username, time_class, period, any_value(rating) AS rating, min(fetched_at) AS valid_from, count(*) AS readings
  FROM numbered GROUP BY ALL
)
SELECT username, time_class, rating, valid_from,
       lead(valid_from) OVER (PARTITION BY username, time_class ORDER BY period) AS valid_to, readings
FROM periods
