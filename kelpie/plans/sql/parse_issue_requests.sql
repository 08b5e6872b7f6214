WITH u AS (SELECT DISTINCT ON (seq) seq, request FROM issue_posts),
p AS (
  SELECT seq, request, string_split(split_part(request, chr(13) || chr(10), 1), ' ') AS parts,
         strpos(request, chr(13) || chr(10) || chr(13) || chr(10)) AS blank
  FROM u
),
h AS (
  SELECT *, CASE WHEN blank > 0 THEN substr(request, 1, blank - 1) ELSE request END AS head FROM p
),
l AS (
  SELECT *, CASE WHEN regexp_matches(head, '(^|\r\n)Content-Length:')
                 THEN TRY_CAST(trim(regexp_extract(head, '(^|\r\n)Content-Length:([^\r\n]*)', 2)) AS INTEGER) END AS content_length
  FROM h
)
SELECT seq,
       CASE WHEN len(parts) = 3 THEN parts[1] END AS method,
       CASE WHEN len(parts) = 3 THEN parts[3] END AS version,
       content_length,
       CASE WHEN content_length IS NULL OR blank = 0 THEN ''
            ELSE substr(substr(request, blank + 4), 1, greatest(content_length, 0)) END AS body,
       CASE WHEN len(parts) = 3 AND parts[1] = 'POST' THEN 302 ELSE 200 END AS status
FROM l
