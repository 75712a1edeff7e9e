SELECT lookup_id, CAST(r.pos - 1 AS INTEGER) AS position,
  json_extract_string(r.v, '$.Source') AS source, json_extract_string(r.v, '$.Value') AS value
FROM film_lookups,
  LATERAL (SELECT unnest(json_extract(body, '$.Ratings[*]')) AS v,
                  generate_subscripts(json_extract(body, '$.Ratings[*]'), 1) AS pos) r
WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
  AND json_type(body) = 'OBJECT' AND json_type(body, '$.Title') = 'VARCHAR'
