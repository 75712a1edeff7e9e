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
),
linked AS (
  SELECT requested_title, lookup_id, lag(lookup_id) OVER w AS previous_lookup_id,
         Title, Year, Rated, Released, Runtime, Genre, Director, Writer, Actors, Plot, Language, Country, Awards, Poster, Ratings_0_Source, Ratings_0_Value, Ratings_1_Source, Ratings_1_Value, Ratings_2_Source, Ratings_2_Value, Metascore, imdbRating, imdbVotes, imdbID, Type, DVD, BoxOffice, Production, Website, Response,
         lag(Title) OVER w AS p_Title,
         lag(Year) OVER w AS p_Year,
         lag(Rated) OVER w AS p_Rated,
         lag(Released) OVER w AS p_Released,
         lag(Runtime) OVER w AS p_Runtime,
         lag(Genre) OVER w AS p_Genre,
         lag(Director) OVER w AS p_Director,
         lag(Writer) OVER w AS p_Writer,
         lag(Actors) OVER w AS p_Actors,
         lag(Plot) OVER w AS p_Plot,
         lag(Language) OVER w AS p_Language,
         lag(Country) OVER w AS p_Country,
         lag(Awards) OVER w AS p_Awards,
         lag(Poster) OVER w AS p_Poster,
         lag(Ratings_0_Source) OVER w AS p_Ratings_0_Source,
         lag(Ratings_0_Value) OVER w AS p_Ratings_0_Value,
         lag(Ratings_1_Source) OVER w AS p_Ratings_1_Source,
         lag(Ratings_1_Value) OVER w AS p_Ratings_1_Value,
         lag(Ratings_2_Source) OVER w AS p_Ratings_2_Source,
         lag(Ratings_2_Value) OVER w AS p_Ratings_2_Value,
         lag(Metascore) OVER w AS p_Metascore,
         lag(imdbRating) OVER w AS p_imdbRating,
         lag(imdbVotes) OVER w AS p_imdbVotes,
         lag(imdbID) OVER w AS p_imdbID,
         lag(Type) OVER w AS p_Type,
         lag(DVD) OVER w AS p_DVD,
         lag(BoxOffice) OVER w AS p_BoxOffice,
         lag(Production) OVER w AS p_Production,
         lag(Website) OVER w AS p_Website,
         lag(Response) OVER w AS p_Response
  FROM staged
  WINDOW w AS (PARTITION BY requested_title ORDER BY fetched_at, lookup_id)
), diffs AS (
  SELECT requested_title AS title, lookup_id, previous_lookup_id, list_filter([
    CASE WHEN Actors IS DISTINCT FROM p_Actors THEN 'Actors' END,
    CASE WHEN Awards IS DISTINCT FROM p_Awards THEN 'Awards' END,
    CASE WHEN BoxOffice IS DISTINCT FROM p_BoxOffice THEN 'BoxOffice' END,
    CASE WHEN Country IS DISTINCT FROM p_Country THEN 'Country' END,
    CASE WHEN DVD IS DISTINCT FROM p_DVD THEN 'DVD' END,
    CASE WHEN Director IS DISTINCT FROM p_Director THEN 'Director' END,
    CASE WHEN Genre IS DISTINCT FROM p_Genre THEN 'Genre' END,
    CASE WHEN Language IS DISTINCT FROM p_Language THEN 'Language' END,
    CASE WHEN Metascore IS DISTINCT FROM p_Metascore THEN 'Metascore' END,
    CASE WHEN Plot IS DISTINCT FROM p_Plot THEN 'Plot' END,
    CASE WHEN Poster IS DISTINCT FROM p_Poster THEN 'Poster' END,
    CASE WHEN Production IS DISTINCT FROM p_Production THEN 'Production' END,
    CASE WHEN Rated IS DISTINCT FROM p_Rated THEN 'Rated' END,
    CASE WHEN Ratings_0_Source IS DISTINCT FROM p_Ratings_0_Source THEN 'Ratings_0_Source' END,
    CASE WHEN Ratings_0_Value IS DISTINCT FROM p_Ratings_0_Value THEN 'Ratings_0_Value' END,
    CASE WHEN Ratings_1_Source IS DISTINCT FROM p_Ratings_1_Source THEN 'Ratings_1_Source' END,
    CASE WHEN Ratings_1_Value IS DISTINCT FROM p_Ratings_1_Value THEN 'Ratings_1_Value' END,
    CASE WHEN Ratings_2_Source IS DISTINCT FROM p_Ratings_2_Source THEN 'Ratings_2_Source' END,
    CASE WHEN Ratings_2_Value IS DISTINCT FROM p_Ratings_2_Value THEN 'Ratings_2_Value' END,
    CASE WHEN Released IS DISTINCT FROM p_Released THEN 'Released' END,
    CASE WHEN Response IS DISTINCT FROM p_Response THEN 'Response' END,
    CASE WHEN Runtime IS DISTINCT FROM p_Runtime THEN 'Runtime' END,
    CASE WHEN Title IS DISTINCT FROM p_Title THEN 'Title' END,
    CASE WHEN Type IS DISTINCT FROM p_Type THEN 'Type' END,
    CASE WHEN Website IS DISTINCT FROM p_Website THEN 'Website' END,
    CASE WHEN Writer IS DISTINCT FROM p_Writer THEN 'Writer' END,
    CASE WHEN Year IS DISTINCT FROM p_Year THEN 'Year' END,
    CASE WHEN imdbID IS DISTINCT FROM p_imdbID THEN 'imdbID' END,
    CASE WHEN imdbRating IS DISTINCT FROM p_imdbRating THEN 'imdbRating' END,
    CASE WHEN imdbVotes IS DISTINCT FROM p_imdbVotes THEN 'imdbVotes' END], lambda x: x IS NOT NULL) AS changed
  FROM linked WHERE previous_lookup_id IS NOT NULL
)
SELECT title, lookup_id, previous_lookup_id, changed FROM diffs WHERE len(changed) > 0
