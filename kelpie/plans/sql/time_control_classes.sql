WITH t AS (SELECT lower(regexp_extract(pgn, '\[TimeControl\s+"([^"]*)"\]', 1)) AS tc
           FROM game_texts WHERE regexp_matches(pgn, '\[TimeControl\s+"')),
b AS (SELECT tc, split_part(tc, '+', 1) AS base, count(*)::BIGINT AS records FROM t GROUP BY tc)
SELECT tc AS time_control,
       CASE WHEN contains(base, '/') THEN 'daily'
            WHEN NOT regexp_full_match(base, '[0-9]+') THEN NULL
            WHEN TRY_CAST(base AS BIGINT) < 180 THEN 'bullet'
            WHEN TRY_CAST(base AS BIGINT) < 600 THEN 'blitz'
            WHEN TRY_CAST(base AS BIGINT) > 3600 THEN 'standard'
            ELSE 'rapid' END AS time_class,
       records
FROM b
