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
names AS (SELECT username AS uname, min(player_id) AS pid FROM warehouse_players WHERE username IS NOT NULL GROUP BY username),
tournament_ids AS (
  SELECT url_id FROM (
    SELECT body->>'$.url' AS url_id, body->>'$.name' AS name, json_type(body, '$.settings') AS st,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM usable WHERE kind = 'tournament')
  WHERE rn = 1 AND st = 'OBJECT' AND nullif(url_id, '') IS NOT NULL AND nullif(name, '') IS NOT NULL
),
rec AS (
  SELECT record_id, source_file, file_pos, tournament_url, landed_at,
         CASE WHEN regexp_matches(pgn, '\[White\s+"') THEN lower(regexp_extract(pgn, '\[White\s+"([^"]*)"\]', 1)) END AS white,
         CASE WHEN regexp_matches(pgn, '\[Black\s+"') THEN lower(regexp_extract(pgn, '\[Black\s+"([^"]*)"\]', 1)) END AS black,
         CASE WHEN regexp_matches(pgn, '\[TimeControl\s+"') THEN lower(regexp_extract(pgn, '\[TimeControl\s+"([^"]*)"\]', 1)) END AS tc,
         CASE WHEN regexp_matches(pgn, '\[Date\s+"') THEN lower(regexp_extract(pgn, '\[Date\s+"([^"]*)"\]', 1)) END AS dt,
         CASE WHEN regexp_matches(pgn, '\[EndTime\s+"') THEN lower(regexp_extract(pgn, '\[EndTime\s+"([^"]*)"\]', 1)) END AS et,
         CASE WHEN regexp_matches(pgn, '\[Result\s+"') THEN lower(regexp_extract(pgn, '\[Result\s+"([^"]*)"\]', 1)) END AS res,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           pgn, '\[[A-Za-z0-9_]+\s+"[^"]*"\]', ' ', 'g'), '\{[^}]*\}', ' ', 'g'),
           '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g') AS text
  FROM game_texts
),
tok AS (
  SELECT *, list_filter(regexp_split_to_array(trim(regexp_replace(text, '\s+', ' ', 'g')), ' '), lambda t: t <> '') AS tokens
  FROM rec
),
mv AS (
  SELECT *, coalesce(regexp_matches(tokens[1], '^[0-9]+\.\.\.'), false) AS black_first,
         list_filter(tokens, lambda t: NOT regexp_full_match(t, '[0-9]+\.+')) AS m0
  FROM tok
),
mv2 AS (
  SELECT *, CASE WHEN len(m0) > 0 AND m0[len(m0)] IN ('1-0', '0-1', '1/2-1/2', '*') THEN m0[1:len(m0) - 1] ELSE m0 END AS moves
  FROM mv
),
cls AS (
  SELECT r.*, w.pid AS white_player_id, b.pid AS black_player_id,
         CASE WHEN white IS NULL OR black IS NULL OR tc IS NULL OR dt IS NULL OR et IS NULL OR res IS NULL THEN 'missing_tag'
              WHEN w.pid IS NULL OR b.pid IS NULL THEN 'unknown_player'
              WHEN black_first THEN 'black_first' END AS reason,
         TRY_CAST(replace(dt, '.', '-') || ' ' || split_part(trim(et), ' ', 1) AS TIMESTAMP) AS game_date
  FROM mv2 r LEFT JOIN names w ON w.uname = r.white LEFT JOIN names b ON b.uname = r.black
),
cand AS (
  SELECT *, row_number() OVER (PARTITION BY white_player_id, black_player_id, game_date
                               ORDER BY landed_at, source_file, file_pos, record_id) AS dup
  FROM cls WHERE reason IS NULL
),
accepted AS (
  SELECT *, row_number() OVER (ORDER BY landed_at, source_file, file_pos, record_id)::BIGINT AS game_id
  FROM cand WHERE dup = 1
),
warehouse_games AS (
  SELECT game_id, white_player_id, black_player_id, game_date,
         CASE WHEN contains(split_part(tc, '+', 1), '/') THEN 'daily'
              WHEN NOT regexp_full_match(split_part(tc, '+', 1), '[0-9]+') THEN NULL
              WHEN TRY_CAST(split_part(tc, '+', 1) AS BIGINT) < 180 THEN 'bullet'
              WHEN TRY_CAST(split_part(tc, '+', 1) AS BIGINT) < 600 THEN 'blitz'
              WHEN TRY_CAST(split_part(tc, '+', 1) AS BIGINT) > 3600 THEN 'standard'
              ELSE 'rapid' END AS time_class,
         tc AS time_control,
         CASE WHEN res = '1-0' THEN 'W' WHEN res = '0-1' THEN 'B' ELSE 'D' END AS result
  FROM accepted
),
turn_ids AS (SELECT game_id, moves, unnest(range(1, CAST(ceil(len(moves) / 2) AS BIGINT) + 1)) AS t FROM accepted),
turns AS (SELECT game_id, t, concat_ws(' ', t || '.', moves[2 * t - 1], CASE WHEN 2 * t <= len(moves) THEN moves[2 * t] END) AS txt
          FROM turn_ids),
mt AS (SELECT game_id, string_agg(txt, ' ' ORDER BY t) AS moves_text FROM turns GROUP BY game_id)
SELECT g.game_id, concat_ws(' ', mt.moves_text,
         CASE g.result WHEN 'W' THEN '1-0' WHEN 'B' THEN '0-1' ELSE '1/2-1/2' END) AS movetext
FROM warehouse_games g LEFT JOIN mt USING (game_id)
