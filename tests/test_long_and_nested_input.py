"""Long quoted CSV fields, containers inside mixed JSON arrays, and odd ranking years; all made up."""

from boxstar.operators.rankings import answer_requests
from boxstar.sources import csvlines
from boxstar.sources.lookups import flatten_documents, parse_lookups
from tests.builders import LOOKUP_DDL, rid, ts


def test_long_quoted_fields_and_many_quotes_stage(spark):
    long, quotes = "x, " * 33_000, '""' * 5000
    rows = [("f", 1, "id,date,title,revenue,theaters,distributor"),
            ("f", 2, f'{rid(1)},2024-01-01,"{long}",5,1,D'), ("f", 3, f'{rid(2)},2024-01-01,"{quotes}",5,1,D'),
            ("f", 4, f'{rid(3)},2024-01-01,"a"b",5,1,D'), ("f", 5, f'{rid(4)},2024-01-01,"open,5,1,D')]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    assert {r["line_no"]: r["title"] for r in csvlines.staged_lines(csvlines.parse_lines(lines)).collect()} == {2: long, 3: '"' * 5000}
    assert {r["line_no"] for r in csvlines.rejected_lines(csvlines.parse_lines(lines)).collect()} == {4, 5}


def test_only_a_single_json_value_is_a_document(spark):
    film = '{"Title":"A"}'
    bodies = {film: "film", f" {film}\n": "film", f"{film} trailing": "unparsable", f"{film},{film}": "unparsable",
              "1] , [2": "unparsable", '1,"w":2': "unparsable", '1} , {"w":2': "unparsable", "": "unparsable",
              "null": "not_object", "[]": "not_object", "[1,2]": "not_object", '"x"': "not_object", "{}": "error_object", '{"Title":"A","Title":"B"}': "film", '{"Title":7}': "error_object", '{"Title":07}': "unparsable"}
    lookups = spark.createDataFrame([(i, "t", 200, b, ts(0)) for i, b in enumerate(bodies)], LOOKUP_DDL)
    found = {r["body"]: r["outcome"] for r in parse_lookups(lookups).select("body", "outcome").collect()}
    assert found == bodies


def test_numbers_keep_their_text(spark):
    body = '{"Title":"x 1.10 \\" 7.0","a":7.0,"b":[1.10,1e3,-2],"c":true,"d":null,"a_b":1,"e":1,"e":2}'
    lookups = spark.createDataFrame([(1, "t", 200, body, ts(0))], LOOKUP_DDL)
    leaves, _ = flatten_documents(parse_lookups(lookups).select("lookup_id", "doc"))
    assert {r["flat_key"]: r["value"] for r in leaves.collect()} == {
        "Title": 'x 1.10 " 7.0', "a": "7.0", "b_0": "1.10", "b_1": "1e3", "b_2": "-2", "c": "true", "d": None,
        "a_b": "1", "e": "2"}


def test_leaves_below_mixed_arrays_are_kept(spark):
    bodies = ['{"a":[1,{"b":2}]}', '{"R":[{"S":"x"},{"S":{"y":1}}]}']
    lookups = spark.createDataFrame([(i, "t", 200, b, ts(0)) for i, b in enumerate(bodies)], LOOKUP_DDL)
    leaves, _ = flatten_documents(parse_lookups(lookups).select("lookup_id", "doc"))
    assert {tuple(r) for r in leaves.collect()} == {
        (0, "a_0", "1"), (0, "a_1_b", "2"), (1, "R_0_S", "x"), (1, "R_1_S_y", "1")}


def test_a_negative_year_filters_like_any_other(spark):
    one = lambda ddl, *row: spark.createDataFrame([row], ddl)
    tables = {
        "fact_revenue": one("revenue_id string, movie_id int, date_id int, distributor_id int, revenue long, theaters int",
                            rid(1), 1, 20240101, 1, 7, 1),
        "dim_date": one("date_id int, full_date string, year int, month int, day int", 20240101, "2024-01-01", 2024, 1, 1),
        "dim_movies": one("movie_id int, title string", 1, "T"), "dim_genre": one("genre_id int, genre_name string", 1, "G"),
        "bridge_movie_genre": one("movie_id int, genre_id int", 1, 1)}
    requests = spark.createDataFrame([(1, "Top Movies", "All", "-1"), (2, "Top Movies", "All", "All"), (3, "Top Movies", None, " 2024 ")],
                                     "request_id long, rank_type string, genre string, year string")
    assert {r["request_id"] for r in answer_requests(tables, requests).collect()} == {2, 3}
