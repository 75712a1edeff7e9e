WITH staged AS (
  SELECT lookup_id, title AS requested_title, fetched_at,
         json_extract_string(body, '$.Title') AS Title,
         json_extract_string(body, '$.Year') AS Year,
         json_extract_string(body, '$.Rated') AS Rated,
         json_extract_string(body, '$.Released') AS Released,
         json_extract_string(body, '$.Runtime') AS Runtime,
         json_extract_string(body, '$.Genre') AS Genre,
         json_extract_string(body, '$.Director') AS Director,
         json_extract_string(body, '$.Writer') AS Writer,
         json_extract_string(body, '$.Actors') AS Actors,
         json_extract_string(body, '$.Plot') AS Plot,
         json_extract_string(body, '$.Language') AS Language,
         json_extract_string(body, '$.Country') AS Country,
         json_extract_string(body, '$.Awards') AS Awards,
         json_extract_string(body, '$.Poster') AS Poster,
         json_extract_string(body, '$.Ratings[0].Source') AS Ratings_0_Source,
         json_extract_string(body, '$.Ratings[0].Value') AS Ratings_0_Value,
         json_extract_string(body, '$.Ratings[1].Source') AS Ratings_1_Source,
         json_extract_string(body, '$.Ratings[1].Value') AS Ratings_1_Value,
         json_extract_string(body, '$.Ratings[2].Source') AS Ratings_2_Source,
         json_extract_string(body, '$.Ratings[2].Value') AS Ratings_2_Value,
         json_extract_string(body, '$.Metascore') AS Metascore,
         json_extract_string(body, '$.imdbRating') AS imdbRating,
         json_extract_string(body, '$.imdbVotes') AS imdbVotes,
         json_extract_string(body, '$.imdbID') AS imdbID,
         json_extract_string(body, '$.Type') AS Type,
         json_extract_string(body, '$.DVD') AS DVD,
         json_extract_string(body, '$.BoxOffice') AS BoxOffice,
         json_extract_string(body, '$.Production') AS Production,
         json_extract_string(body, '$.Website') AS Website,
         json_extract_string(body, '$.Response') AS Response
  FROM film_lookups
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.Title') = 'VARCHAR'
)
SELECT lookup_id, Title, Year, Rated, Released, Runtime, Genre, Director, Writer, Actors, Plot, Language, Country, Awards, Poster, Ratings_0_Source, Ratings_0_Value, Ratings_1_Source, Ratings_1_Value, Ratings_2_Source, Ratings_2_Value, Metascore, imdbRating, imdbVotes, imdbID, Type, DVD, BoxOffice, Production, Website, Response FROM staged
