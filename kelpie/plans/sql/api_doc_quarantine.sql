SELECT doc_id, kind, url, status,
       CASE WHEN status <> 200 THEN 'http_status' ELSE 'bad_json' END AS reason
FROM api_docs
WHERE status <> 200
   OR NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
