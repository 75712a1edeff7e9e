WITH films AS (
  SELECT lookup_id, title AS requested_title, fetched_at,
         json_extract_string(body, '$.Title') AS Title,
         json_extract_string(body, '$.Year') AS Year,
         json_extract_string(body, '$.Rated') AS Rated,
         json_extract_string(body, '$.Released') AS Released,
         json_extract_string(body, '$.Runtime') AS Runtime,
         json_extract_string(body, '$.Genre') AS Genre,
         json_extract_string(body, '$.Director') AS Director,
         json_extract_string(body, '$.Writer') AS Writer,
         json_extract_string(body, '$.Actors') AS Actors
  FROM film_lookups
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.Title') = 'VARCHAR'
),
tokens AS (
  SELECT lookup_id, CAST(t.pos - 1 AS INTEGER) AS position, t.tok AS token, regexp_replace(replace(t.tok, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS member
  FROM films,
    LATERAL (SELECT unnest(string_split(Genre, ',')) AS tok,
                    generate_subscripts(string_split(Genre, ','), 1) AS pos) t
  WHERE Genre IS NOT NULL
), firsts AS (SELECT lookup_id, member, MIN(position) AS first FROM tokens GROUP BY ALL)
SELECT t.lookup_id, t.position, t.token,
  CASE WHEN t.member = '' THEN 'empty' WHEN t.member = 'N/A' THEN 'placeholder' ELSE 'repeat' END AS anomaly
FROM tokens t JOIN firsts f USING (lookup_id, member)
WHERE t.member = '' OR t.member = 'N/A' OR t.position > f.first
