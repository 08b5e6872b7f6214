WITH usable AS (
  SELECT * FROM api_docs
  WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
),
profiles AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) AS rn
                 FROM usable WHERE kind = 'player' AND body->>'$.player_id' IS NOT NULL) WHERE rn = 1
),
profile_rows AS (
  SELECT url AS profile_url, fetched_at, doc_id,
         coalesce(CAST(TRY_CAST(body->>'$.player_id' AS BIGINT) AS VARCHAR), body->>'$.player_id') AS player_id,
         lower(body->>'$.username') AS username,
         nullif(body->>'$.name', '') AS name, nullif(body->>'$.title', '') AS title,
         body->>'$.country' AS country_url, nullif(TRY_CAST(body->>'$.fide' AS INTEGER), 0) AS fide
  FROM profiles
),
one_profile AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, doc_id DESC) AS rn2
                 FROM profile_rows) WHERE rn2 = 1
),
countries AS (
  SELECT url AS country_url, arg_max(body->>'$.name', fetched_at) AS country_name FROM country_docs GROUP BY url
),
stats AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) AS rn
                 FROM usable WHERE kind = 'stats') WHERE rn = 1
),
warehouse_players AS (
  SELECT p.player_id, p.username, p.name, p.title, c.country_name AS country, p.fide,
         nullif(TRY_CAST(s.body->>'$.chess_daily.last.rating' AS INTEGER), 0) AS daily_rating,
         nullif(TRY_CAST(s.body->>'$.chess_rapid.last.rating' AS INTEGER), 0) AS rapid_rating,
         nullif(TRY_CAST(s.body->>'$.chess_blitz.last.rating' AS INTEGER), 0) AS blitz_rating,
         nullif(TRY_CAST(s.body->>'$.chess_bullet.last.rating' AS INTEGER), 0) AS bullet_rating,
         p.profile_url
  FROM one_profile p LEFT JOIN countries c USING (country_url)
  LEFT JOIN stats s ON s.url = p.profile_url || '/stats'
)
SELECT country, count(*)::BIGINT AS players, count(title)::BIGINT AS titled, count(rapid_rating)::BIGINT AS rated,
       avg(rapid_rating) AS mean_rapid, max(rapid_rating) AS max_rapid
FROM warehouse_players GROUP BY country
