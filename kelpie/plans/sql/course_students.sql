WITH course_students AS (
  SELECT doc_id, body->>'$.Name' AS name, body->>'$.Major' AS major,
         CASE WHEN regexp_full_match(trim(body->>'$.GPA'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(body->>'$.GPA') AS DOUBLE) END AS gpa,
         body->>'$.Gender' AS gender, TRY_CAST(body->>'$.Age' AS BIGINT) AS age
  FROM course_docs
  WHERE kind = 'student' AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
)
SELECT * FROM course_students
