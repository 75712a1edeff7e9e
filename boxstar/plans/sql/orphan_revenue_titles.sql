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
SELECT title, COUNT(*) AS rows, CAST(COALESCE(SUM(revenue), 0) AS BIGINT) AS revenue
FROM daily_revenue r
WHERE title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM films s WHERE lower(regexp_replace(replace(s.Title, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g')) = lower(regexp_replace(replace(r.title, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g')))
GROUP BY title
