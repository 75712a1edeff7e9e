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
dist AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS distribution_id, name
  FROM (SELECT DISTINCT distributor AS name FROM daily_revenue WHERE distributor IS NOT NULL)
),
titles AS (SELECT title, COUNT(*) AS n, MIN(movie_id) AS movie_id FROM movies GROUP BY title),
q AS (
  SELECT lower(r.id) AS revenue_id, t.movie_id,
         CAST(strftime(r.date, '%Y%m%d') AS INTEGER) AS date_id, d.distribution_id,
         r.revenue, r.theaters, r.received_at, r.date, r.title, r.distributor
  FROM daily_revenue r
  JOIN titles t ON r.title = t.title AND t.n = 1
  JOIN dist d ON r.distributor = d.name
  WHERE regexp_full_match(r.id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND r.revenue IS NOT NULL
    AND r.date BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
),
fact AS (SELECT revenue_id, movie_id, date_id, distribution_id, revenue, theaters
FROM (
  SELECT *, row_number() OVER (PARTITION BY revenue_id
    ORDER BY received_at, revenue NULLS FIRST, theaters NULLS FIRST, date NULLS FIRST,
             title NULLS FIRST, distributor NULLS FIRST) AS rn
  FROM q)
WHERE rn = 1),
genre_name_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY n) AS INTEGER) AS genre_id, n AS genre_name
  FROM (SELECT DISTINCT regexp_replace(replace(t.tok, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS n FROM films, unnest(string_split(Genre, ',')) AS t(tok)
        WHERE Genre IS NOT NULL)
),
genre_name_bridge AS (
  SELECT DISTINCT m.movie_id, g.genre_id
  FROM films s
  JOIN movies m ON lower(regexp_replace(replace(m.title, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g')) = lower(regexp_replace(replace(s.Title, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g'))
  CROSS JOIN unnest(string_split(s.Genre, ',')) AS t(tok)
  JOIN (SELECT genre_id, genre_name AS n FROM genre_name_dim) g ON g.n = regexp_replace(replace(t.tok, '.', ''), '^\p{Zs}+|\p{Zs}+$', '', 'g')
  WHERE s.Genre IS NOT NULL
),
joined AS (
  SELECT m.title, g.genre_name, CAST(year(d) AS INTEGER) AS year, f.revenue
  FROM fact f
  JOIN movies m ON f.movie_id = m.movie_id
  JOIN genre_name_bridge b ON m.movie_id = b.movie_id
  JOIN genre_name_dim g ON b.genre_id = g.genre_id
  CROSS JOIN (SELECT strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d')::DATE AS d)
)
SELECT CASE WHEN GROUPING(genre_name) = 1 THEN 'total' WHEN GROUPING(year) = 1 THEN 'genre'
            ELSE 'genre_year' END AS level,
       genre_name, year, CAST(SUM(revenue) AS BIGINT) AS revenue
FROM joined GROUP BY ROLLUP (genre_name, year)
