SELECT lookup_id,
  CASE WHEN status <> 200 THEN 'http_error'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
       WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
       WHEN json_type(body, '$.Title') IS DISTINCT FROM 'VARCHAR' THEN 'error_object'
       ELSE 'film' END AS outcome,
  CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
            AND json_type(body, '$.Error') = 'VARCHAR'
       THEN json_extract_string(body, '$.Error') END AS error
FROM film_lookups
