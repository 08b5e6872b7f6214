WITH docs AS (
  SELECT doc_id, body FROM course_docs
  WHERE kind = 'exam' AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
),
sheets AS (
  SELECT doc_id, body->>'$.term' AS term, 'Exam 1' AS exam, CAST(json_extract(body, '$."Exam 1"') AS JSON[]) AS arr FROM docs
  UNION ALL
  SELECT doc_id, body->>'$.term', 'Exam 2', CAST(json_extract(body, '$."Exam 2"') AS JSON[]) FROM docs
  UNION ALL
  SELECT doc_id, body->>'$.term', 'Exam 3', CAST(json_extract(body, '$."Exam 3"') AS JSON[]) FROM docs
),
entries AS (
  SELECT doc_id, term, exam, generate_subscripts(arr, 1) AS position, unnest(arr) AS e FROM sheets WHERE arr IS NOT NULL
),
exam_scores_flat AS (
  SELECT doc_id, term, exam, position::INTEGER AS position, e->>'$.Name' AS name,
         TRY_CAST(e->>'$.Score' AS BIGINT) AS score
  FROM entries
)
SELECT DISTINCT name, score, exam FROM exam_scores_flat
