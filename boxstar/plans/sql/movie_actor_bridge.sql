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
movies AS (
  SELECT CAST(row_number() OVER (ORDER BY title NULLS FIRST, year NULLS FIRST, rated NULLS FIRST,
                                    released NULLS FIRST, runtime NULLS FIRST) AS INTEGER) AS movie_id,
         title
  FROM (SELECT DISTINCT replace(Title, '.', '') AS title, Year AS year, Rated AS rated,
                        Released AS released, Runtime AS runtime FROM films)
),
actor_name_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY n) AS INTEGER) AS actor_id, n AS actor_name
  FROM (SELECT DISTINCT regexp_replace(t.tok, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS n FROM films, unnest(string_split(Actors, ',')) AS t(tok)
        WHERE Actors IS NOT NULL)
),
actor_name_bridge AS (
  SELECT DISTINCT m.movie_id, g.actor_id
  FROM films s
  JOIN movies m ON lower(regexp_replace(replace(m.title, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g')) = lower(regexp_replace(replace(s.Title, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g'))
  CROSS JOIN unnest(string_split(s.Actors, ',')) AS t(tok)
  JOIN (SELECT actor_id, actor_name AS n FROM actor_name_dim) g ON regexp_replace(replace(g.n, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g') = regexp_replace(replace(t.tok, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g')
  WHERE s.Actors IS NOT NULL
)
SELECT movie_id, actor_id FROM actor_name_bridge
