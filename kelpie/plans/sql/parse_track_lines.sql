WITH f AS (SELECT line_no, string_split(line, ',') AS v FROM track_lines)
SELECT line_no,
       CASE WHEN regexp_full_match(trim(v[1]), '[+-]?[0-9]+(\.0*)?') THEN CAST(CAST(regexp_replace(trim(v[1]), '\.0*$', '') AS BIGINT) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(trim(v[2]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[2]) AS DOUBLE) END AS f1,
       CASE WHEN regexp_full_match(trim(v[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[3]) AS DOUBLE) END AS f2,
       CASE WHEN regexp_full_match(trim(v[4]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[4]) AS DOUBLE) END AS f3,
       CASE WHEN regexp_full_match(trim(v[5]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[5]) AS DOUBLE) END AS f4,
       CASE WHEN regexp_full_match(trim(v[6]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[6]) AS DOUBLE) END AS f5,
       CASE WHEN regexp_full_match(trim(v[7]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[7]) AS DOUBLE) END AS f6,
       CASE WHEN regexp_full_match(trim(v[8]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[8]) AS DOUBLE) END AS f7,
       CASE WHEN regexp_full_match(trim(v[9]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[9]) AS DOUBLE) END AS f8,
       CASE WHEN regexp_full_match(trim(v[10]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[10]) AS DOUBLE) END AS f9,
       CASE WHEN regexp_full_match(trim(v[11]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[11]) AS DOUBLE) END AS f10,
       CASE WHEN regexp_full_match(trim(v[12]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[12]) AS DOUBLE) END AS f11,
       CASE WHEN regexp_full_match(trim(v[13]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(v[13]) AS DOUBLE) END AS f12
FROM f
