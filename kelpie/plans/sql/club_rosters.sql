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
),
club_docs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) AS rn
                 FROM usable WHERE kind = 'club' AND body->>'$.club_id' IS NOT NULL
                   AND nullif(body->>'$.name', '') IS NOT NULL) WHERE rn = 1
),
club_rows AS (
  SELECT url AS doc_url, fetched_at, doc_id,
         coalesce(CAST(TRY_CAST(body->>'$.club_id' AS BIGINT) AS VARCHAR), body->>'$.club_id') AS club_id,
         body->>'$.name' AS name, nullif(body->>'$.country', '') AS country_url, body->>'$.url' AS url
  FROM club_docs
),
warehouse_clubs AS (
  SELECT club_id, name, CASE WHEN country_url IS NULL THEN '' ELSE c.country_name END AS country, url
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY club_id ORDER BY fetched_at DESC, doc_id DESC) AS rn
                       FROM club_rows) WHERE rn = 1) k
  LEFT JOIN countries c USING (country_url)
),
lists AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) AS rn
                 FROM usable WHERE kind = 'clubs') WHERE rn = 1
),
members AS (
  SELECT regexp_replace(url, '/clubs$', '') AS owner_url,
         regexp_replace(regexp_replace(unnest(json_extract_string(body, '$.clubs[*].@id')), '/+$', ''),
                        '^.*/', '') AS slug
  FROM lists
),
slugs AS (
  SELECT DISTINCT regexp_extract(doc_url, '/club/([^/]+)$', 1) AS slug, club_id FROM club_rows
  WHERE regexp_extract(doc_url, '/club/([^/]+)$', 1) <> ''
    AND club_id IN (SELECT club_id FROM warehouse_clubs)
),
warehouse_player_clubs AS (
  SELECT DISTINCT p.player_id, s.club_id
  FROM members m JOIN warehouse_players p ON p.profile_url = m.owner_url JOIN slugs s ON s.slug = m.slug
),
stats_per_club AS (
  SELECT m.club_id, count(*)::BIGINT AS members, count(p.blitz_rating)::BIGINT AS rated_members,
         avg(p.blitz_rating) AS mean_blitz,
         min(CASE WHEN p.blitz_rating IS NOT NULL THEN struct_pack(r := -p.blitz_rating, u := p.username) END).u AS top_username
  FROM warehouse_player_clubs m LEFT JOIN warehouse_players p USING (player_id) GROUP BY m.club_id
)
SELECT c.club_id, c.name, coalesce(s.members, 0)::BIGINT AS members, coalesce(s.rated_members, 0)::BIGINT AS rated_members,
       s.mean_blitz, s.top_username
FROM warehouse_clubs c LEFT JOIN stats_per_club s USING (club_id)
