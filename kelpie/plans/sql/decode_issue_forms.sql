WITH requests AS (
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
),
posts AS (SELECT seq, body FROM requests WHERE method = 'POST'),
f AS (SELECT seq, list_transform(string_split(body, '&'), lambda x: url_decode(replace(x, '+', ' '))) AS fields FROM posts),
m AS (
  SELECT seq,
         list_filter(fields, lambda x: starts_with(x, 'key=')) AS k,
         list_filter(fields, lambda x: starts_with(x, 'issue=')) AS m_issue,
         list_filter(fields, lambda x: starts_with(x, 'status=')) AS m_status,
         list_filter(fields, lambda x: starts_with(x, 'assignee=')) AS m_assignee,
         list_filter(fields, lambda x: starts_with(x, 'metadata=')) AS m_metadata
  FROM f
)
SELECT seq,
       CASE WHEN len(k) = 0 THEN -1 ELSE TRY_CAST(substr(k[len(k)], 5) AS INTEGER) END AS key,
       CASE WHEN len(m_issue) = 0 THEN '' ELSE substr(m_issue[len(m_issue)], 7) END AS issue,
       CASE WHEN len(m_status) = 0 THEN '' ELSE substr(m_status[len(m_status)], 8) END AS status,
       CASE WHEN len(m_assignee) = 0 THEN '' ELSE substr(m_assignee[len(m_assignee)], 10) END AS assignee,
       CASE WHEN len(m_metadata) = 0 THEN '' ELSE substr(m_metadata[len(m_metadata)], 10) END AS metadata
FROM m
