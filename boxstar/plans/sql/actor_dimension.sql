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
)
SELECT CAST(row_number() OVER (ORDER BY actor_name) AS INTEGER) AS actor_id, actor_name
FROM (
  SELECT DISTINCT regexp_replace(t.tok, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS actor_name
  FROM films, unnest(string_split(Actors, ',')) AS t(tok)
  WHERE Actors IS NOT NULL
)
