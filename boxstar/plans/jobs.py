"""Jobs: one function per query, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet datasets named
``<table>.parquet`` (see :mod:`boxstar.sources.tables`). Jobs that report on
the loaded warehouse build it with :func:`loaded_warehouse`, which loads the
inputs once per session and data folder into a fresh folder below the
scratch root and reuses that warehouse for later reports on the same inputs.
Jobs whose name says they load build their own fresh warehouse every call.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.operators import (
    approx, checks, corrections, forecast, graph, quality, rankings, reports, titles,
)
from boxstar.operators import lookups as history
from boxstar.operators.bridges import BRIDGES, new_bridge_rows
from boxstar.operators.dimensions import (
    LIST_DIMENSIONS, calendar, new_distributors, new_list_members, new_movies,
)
from boxstar.operators.facts import resolve_revenue, unloaded_reasons
from boxstar.plans.adjustments import merge_distributors, replay_quarantine, withdraw_deliveries
from boxstar.plans.csv_load import CSV_REJECTS, CSV_STAGE, csv_warehouse, load_csv_lines, stage_csv_lines
from boxstar.plans.load import load_fact, load_warehouse, warehouse_tables
from boxstar.plans.storage import QUARANTINE, TABLES, TableSpec, Warehouse
from boxstar.session import ensure_checkpoint_dir, materialize, new_scratch_dir
from boxstar.sources import lookups as lookups_src
from boxstar.sources import tables as src
from boxstar.sources.lookups import stage_films
from boxstar.streaming import revenue as streams
from boxstar.streaming.sinks import read_stream

_LOCK = threading.Lock()
_LOADED: dict[tuple, Warehouse] = {}


def _empty(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def _input_signature(spark: SparkSession, data_dir: str, *inputs: str) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in inputs:
        path = jvm.org.apache.hadoop.fs.Path(src.table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        status = fs.getFileStatus(path)
        parts.append((status.getModificationTime(), fs.getContentSummary(path).getLength()))
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), tuple(parts))


def loaded_store(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse of a full load of ``data_dir``'s inputs (built once per
    session and unchanged inputs)."""
    ensure_checkpoint_dir(spark)
    key = _input_signature(spark, data_dir, src.DAILY_REVENUE, src.FILM_LOOKUPS)
    with _LOCK:
        if key not in _LOADED:
            wh = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
            load_warehouse(wh, src.daily_revenue(spark, data_dir),
                           src.film_lookups(spark, data_dir))
            _LOADED[key] = _LOADED[_input_signature(spark, data_dir, src.FILM_LOOKUPS)] = wh
        return _LOADED[key]


def film_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The movie, genre and people dimensions and their bridges, by name.

    They come from the film lookups alone, so no revenue is read or needed. A
    full load of the same lookups is used if the session has one.
    """
    ensure_checkpoint_dir(spark)
    key = _input_signature(spark, data_dir, src.FILM_LOOKUPS)
    with _LOCK:
        if key not in _LOADED:
            wh = Warehouse(spark, new_scratch_dir(spark, "films"))
            load_warehouse(wh, _empty(spark, TABLES["stg_revenues"]), src.film_lookups(spark, data_dir))
            _LOADED[key] = wh
        wh = _LOADED[key]
    names = ["dim_movies", *(t for t, *_ in LIST_DIMENSIONS.values()), *(t for t, *_ in BRIDGES.values())]
    return {name: wh.table(name) for name in names}


def loaded_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables of :func:`loaded_store`, by name."""
    return warehouse_tables(loaded_store(spark, data_dir))


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film staging rows of ``data_dir``'s lookups, materialised once per call."""
    return materialize(stage_films(src.film_lookups(spark, data_dir)), "films")


def _counts_frame(spark: SparkSession, counts: dict[str, int], label: str) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                 f"table_name string, {label} bigint")


# -- warehouse loads -----------------------------------------------------------------

def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inputs into a fresh, empty warehouse; rows added per table."""
    wh = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    added = load_warehouse(wh, src.daily_revenue(spark, data_dir),
                           src.film_lookups(spark, data_dir))
    return _counts_frame(spark, added, "rows_added")


# -- dimensions and facts built from the inputs into empty tables --------------------

def distributor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null distributor name, verbatim, numbered by name."""
    return new_distributors(src.daily_revenue(spark, data_dir),
                            _empty(spark, TABLES["dim_distribution"]))


def movie_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct film version of the staged lookups, titles without dots."""
    return new_movies(_films(spark, data_dir), _empty(spark, TABLES["dim_movies"]))


def _list_dimension(attribute: str):
    table = LIST_DIMENSIONS[attribute][0]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return new_list_members(_films(spark, data_dir), attribute,
                                _empty(spark, TABLES[table]))
    return job


def genre_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres of the staged films' Genre lists, dots removed and trimmed."""
    return _list_dimension("Genre")(spark, data_dir)


def director_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors of the staged films, trimmed, dots kept."""
    return _list_dimension("Director")(spark, data_dir)


def writer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writers of the staged films, trimmed, dots kept."""
    return _list_dimension("Writer")(spark, data_dir)


def actor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors of the staged films, trimmed, dots kept."""
    return _list_dimension("Actors")(spark, data_dir)


def _loaded_fact(revenue: DataFrame, movies: DataFrame, distributors: DataFrame,
                 title_match: str = "exact") -> DataFrame:
    """An empty fact after a load of ``revenue``; rejected rows are stored beside it."""
    spark = revenue.sparkSession
    wh = Warehouse(spark, new_scratch_dir(spark, "fact"), [TABLES["fact_revenue"], QUARANTINE], parents={
        "dim_movies": movies, "dim_distribution": distributors, "dim_date": calendar(spark)})
    load_fact(wh, revenue, title_match)
    return wh.table("fact_revenue")


def _fact(spark: SparkSession, data_dir: str, title_match: str) -> DataFrame:
    revenue = src.daily_revenue(spark, data_dir)
    movies = new_movies(_films(spark, data_dir), _empty(spark, TABLES["dim_movies"]))
    distributors = new_distributors(revenue, _empty(spark, TABLES["dim_distribution"]))
    return _loaded_fact(revenue, movies, distributors, title_match)


def revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each revenue id loaded once, keys resolved by exact title match."""
    return _fact(spark, data_dir, "exact")


def revenue_fact_folded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact load matching titles ignoring case, dots and outer spaces."""
    return _fact(spark, data_dir, "folded")


def _bridge(attribute: str):
    member_table = LIST_DIMENSIONS[attribute][0]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        films = _films(spark, data_dir)
        movies = new_movies(films, _empty(spark, TABLES["dim_movies"])).checkpoint(eager=True)
        members = new_list_members(films, attribute, _empty(spark, TABLES[member_table]))
        return new_bridge_rows(films, movies, members, attribute,
                               _empty(spark, TABLES[BRIDGES[attribute][0]]))
    return job


def movie_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film rows linked to their genres, films matched by folded title."""
    return _bridge("Genre")(spark, data_dir)


def movie_director_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film rows linked to directors, names matched without dots."""
    return _bridge("Director")(spark, data_dir)


def movie_writer_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film rows linked to writers, names matched without dots."""
    return _bridge("Writer")(spark, data_dir)


def movie_actor_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film rows linked to actors, names matched without dots."""
    return _bridge("Actors")(spark, data_dir)


# -- dashboard rankings --------------------------------------------------------------

def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles with the highest revenue through the genre bridge."""
    return rankings.top_movies(loaded_warehouse(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten genres with the highest revenue (fan-out included)."""
    return rankings.top_genres(loaded_warehouse(spark, data_dir))


def top_movies_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles with the highest revenue, each fact row counted once."""
    return rankings.top_movies_without_fanout(loaded_warehouse(spark, data_dir))


def genre_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's genre choices, ascending."""
    return rankings.genre_options(film_tables(spark, data_dir))


def genre_options_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's genre choices with their films and fact rows, ascending."""
    return reports.genre_options_with_counts(loaded_warehouse(spark, data_dir))


def ranking_requests_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored dashboard selection answered with its top-ten ranking."""
    return rankings.answer_requests(loaded_warehouse(spark, data_dir),
                                    src.ranking_requests(spark, data_dir))


# -- integrity checks ----------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every required column after a full load."""
    return checks.null_counts(loaded_warehouse(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and bridge values without a parent row after a full load."""
    return checks.orphan_references(loaded_warehouse(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue ids a plain, de-duplication-free load would insert twice."""
    revenue = src.daily_revenue(spark, data_dir)
    tables = loaded_warehouse(spark, data_dir)
    return checks.plain_load_duplicate_ids(revenue, tables["dim_movies"], tables["dim_date"])


# -- reports over the loaded warehouse -----------------------------------------------

def revenue_by_distributor_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact revenue and rows per distributor and calendar year."""
    return reports.revenue_by_distributor_year(loaded_warehouse(spark, data_dir))


def revenue_by_genre_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact revenue per genre and month, films counted in each of their genres."""
    return reports.revenue_by_genre_month(loaded_warehouse(spark, data_dir))


def movie_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie row's theatrical run."""
    return reports.movie_run_summary(loaded_warehouse(spark, data_dir))


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-earning titles of each year."""
    return reports.top_movies_per_year(loaded_warehouse(spark, data_dir))


def distributor_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distributor's share of its year's fact revenue."""
    return reports.distributor_share_by_year(loaded_warehouse(spark, data_dir))


def top_actors_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten actors whose films earned the most."""
    return reports.top_actors_by_revenue(loaded_warehouse(spark, data_dir))


def top_directors_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten directors whose films earned the most."""
    return reports.top_directors_by_revenue(loaded_warehouse(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies carrying each pair of genres together."""
    return reports.genre_cooccurrence(film_tables(spark, data_dir))


def cumulative_revenue_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's daily revenue and running total."""
    return reports.cumulative_revenue_by_movie(loaded_warehouse(spark, data_dir))


def distributor_title_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-earning titles of each distributor and year."""
    return reports.distributor_title_leaderboard(loaded_warehouse(spark, data_dir))


def weekend_box_office_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title's rank and revenue per weekend, beside the weekend before."""
    return reports.weekend_chart(loaded_warehouse(spark, data_dir))


def reported_gross_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's reported gross beside the revenue loaded for it."""
    films = stage_films(src.film_lookups(spark, data_dir), keep=("fetched_at",))
    return reports.reported_gross_reconciliation(loaded_warehouse(spark, data_dir), films)


def rating_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating source, how films' scores go along with their fact revenue."""
    lookups = src.film_lookups(spark, data_dir)
    return reports.rating_revenue_correlation(
        loaded_warehouse(spark, data_dir), stage_films(lookups, keep=("fetched_at",)), lookups_src.film_ratings(lookups))


#: All loaded revenue with names instead of keys, for tools that can't join the schema.
FLAT = TableSpec("flat_revenue", "revenue_id string, date date, title string, film_year string, rated string, "
                 "released string, runtime string, distributor string, revenue bigint, theaters int, "
                 "genres array<string>, directors array<string>, writers array<string>, actors array<string>",
                 key=("revenue_id",))


def revenue_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with film, distributor, genre and people names, stored as one table."""
    wh = loaded_store(spark, data_dir)
    wh.create_table(FLAT)
    wh.replace(FLAT.name, reports.flat_revenue(warehouse_tables(wh)))
    return wh.table(FLAT.name)


def daily_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-earning titles of each day."""
    return reports.daily_top_movies(loaded_warehouse(spark, data_dir))


def weekly_revenue_per_theater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and week: revenue, theater-days and revenue per theater-day."""
    return reports.weekly_revenue_per_theater(loaded_warehouse(spark, data_dir))


def genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by genre and year with subtotals and a grand total."""
    return reports.genre_year_rollup(loaded_warehouse(spark, data_dir))


def revenue_milestone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each movie took to reach one million in cumulative revenue."""
    return reports.revenue_milestone_days(loaded_warehouse(spark, data_dir))


def actor_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of actors who share a film row."""
    tables = film_tables(spark, data_dir)
    return graph.actor_components(tables["dim_actor"], tables["bridge_movie_actor"])


def opening_week_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted first-week revenue of every movie from attributes and early days."""
    tables = loaded_warehouse(spark, data_dir)
    features = materialize(forecast.opening_features(tables, tables["stg_movies"]), "openings")
    return forecast.forecast(forecast.fit_forecast(features), features)


# -- audits of the raw inputs --------------------------------------------------------

FLAGGED = TableSpec("flagged_revenue", TABLES["stg_revenues"].ddl + ", reasons array<string>")


def orphan_revenue_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue titles that no staged film matches even after folding."""
    return quality.orphan_titles(src.daily_revenue(spark, data_dir), _films(spark, data_dir))


def ambiguous_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by several movie rows."""
    return quality.ambiguous_titles(film_tables(spark, data_dir)["dim_movies"])


def people_dot_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """People names of one role equal without dots and outer spaces."""
    t = film_tables(spark, data_dir)
    return quality.people_dot_variants({
        "director": (t["dim_director"], "director_name"),
        "writer": (t["dim_writer"], "writer_name"),
        "actor": (t["dim_actor"], "actor_name")})


def genre_token_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty, placeholder and repeated genre tokens of staged films."""
    return quality.genre_token_anomalies(_films(spark, data_dir))


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film lookup classified by outcome."""
    return lookups_src.lookup_outcomes(src.film_lookups(spark, data_dir))


def restated_revenue_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue ids delivered with different values."""
    return quality.restated_ids(src.daily_revenue(spark, data_dir))


def exact_duplicate_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw revenue rows delivered more than once, identical."""
    return quality.exact_duplicate_rows(src.daily_revenue(spark, data_dir))


def distributor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributor spellings that differ only in case or outer white space."""
    return quality.distributor_variants(src.daily_revenue(spark, data_dir))


def title_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per revenue title, exact and folded movie matches."""
    return quality.title_match_audit(src.daily_revenue(spark, data_dir),
                                     loaded_warehouse(spark, data_dir)["dim_movies"])


def late_arriving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, rows that arrived more than a week late."""
    return quality.late_arrivals(src.daily_revenue(spark, data_dir))


def calendar_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue dated outside the calendar, per year."""
    return quality.calendar_gaps(src.daily_revenue(spark, data_dir))


def revenue_staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw revenue row that breaks a load rule, with all reasons; the rows
    that may load are staged apart from them."""
    wh = Warehouse(spark, new_scratch_dir(spark, "validated"), [TABLES["stg_revenues"], FLAGGED])
    loadable, flagged = quality.split_staging(src.daily_revenue(spark, data_dir))
    wh.replace("stg_revenues", loadable)
    wh.replace(FLAGGED.name, flagged)
    return wh.table(FLAGGED.name)


def unloaded_revenue_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that do not become fact rows, by first failing reason."""
    t = loaded_warehouse(spark, data_dir)
    return unloaded_reasons(src.daily_revenue(spark, data_dir), t["dim_movies"],
                            t["dim_distribution"], t["dim_date"])


# -- revenue that the insert-only fact leaves out ------------------------------------

VERSIONS = TableSpec("revenue_versions", "revenue_id string, version int, movie_id int, date_id int, "
                     "distribution_id int, revenue bigint, theaters int, valid_from timestamp, "
                     "valid_to timestamp", key=("revenue_id", "version"), bucketed=("revenue_id",))
CORRECTED = TableSpec("corrected_revenue", TABLES["fact_revenue"].ddl, key=("revenue_id",),
                      bucketed=("revenue_id",))


def _resolved(spark: SparkSession, data_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    return resolve_revenue(src.daily_revenue(spark, data_dir), tables["dim_movies"],
                           tables["dim_distribution"], tables["dim_date"])


def revenue_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every restated version of each revenue record, stored beside a corrected
    fact with the latest figures; both are replaced, so a rerun adds nothing."""
    wh = loaded_store(spark, data_dir)
    wh.create_table(VERSIONS)
    wh.create_table(CORRECTED)
    wh.replace(VERSIONS.name, corrections.revenue_versions(
        _resolved(spark, data_dir, warehouse_tables(wh))))
    versions = wh.table(VERSIONS.name)
    wh.replace(CORRECTED.name, corrections.latest_versions(versions))
    return versions


def shared_title_revenue_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue blocked by titles that several films share, given to one of them."""
    tables = loaded_warehouse(spark, data_dir)
    films = stage_films(src.film_lookups(spark, data_dir), keep=("fetched_at",))
    return corrections.recover_shared_titles(_resolved(spark, data_dir, tables), tables["fact_revenue"],
                                             corrections.released_films(films))


#: The delivery period that :func:`revenue_delivery_withdrawal` takes back.
FAULTY_START = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
FAULTY_END = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _own_copy(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    """A warehouse with copies of the named tables, to be changed without touching
    the one that reports share; its other tables are only read."""
    tables = loaded_warehouse(spark, data_dir)
    specs = [spec for spec in (*TABLES.values(), QUARANTINE) if spec.name in names]
    wh = Warehouse(spark, new_scratch_dir(spark, "copy"), specs,
                   parents={name: df for name, df in tables.items() if name not in names})
    for name in names:  # parents first
        wh.append(name, tables[name])
    return wh


def distributor_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge distributors that are stored under several spellings; every former
    member with the one that it went to and its fact rows that moved."""
    return merge_distributors(_own_copy(spark, data_dir, "dim_distribution", "fact_revenue"))


def revenue_delivery_withdrawal(spark: SparkSession, data_dir: str, start: dt.datetime = FAULTY_START,
                                end: dt.datetime = FAULTY_END) -> DataFrame:
    """Take a delivery period out of the fact; the ids that changed, with their replacements."""
    return withdraw_deliveries(_own_copy(spark, data_dir, "fact_revenue", QUARANTINE.name),
                               src.daily_revenue(spark, data_dir), start, end)


# -- film documents ------------------------------------------------------------------

def stage_film_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful film lookups as the 30-column staging table (written, read back)."""
    wh = Warehouse(spark, new_scratch_dir(spark, "staging"), [TABLES["stg_movies"]])
    wh.replace("stg_movies", stage_films(src.film_lookups(spark, data_dir)))
    return wh.table("stg_movies")


def _flattened(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    docs = lookups_src.parse_lookups(src.film_lookups(spark, data_dir)).where(
        F.col("doc").isNotNull()).select("lookup_id", "doc")
    return lookups_src.flatten_documents(materialize(docs, "documents"))


def flatten_film_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON object body flattened to key and value rows."""
    return _flattened(spark, data_dir)[0]


def film_json_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat keys that several leaves of one body produce; such bodies give no
    rows in :func:`flatten_film_json`."""
    return _flattened(spark, data_dir)[1]


def film_lookup_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened keys of staged films with no staging column."""
    docs = lookups_src.staged_documents(src.film_lookups(spark, data_dir)).select("lookup_id", "doc")
    leaves, _ = lookups_src.flatten_documents(materialize(docs, "documents"))
    known = spark.createDataFrame([(c,) for c in lookups_src.STAGING_COLUMNS], "flat_key string")
    return (leaves.join(F.broadcast(known), "flat_key", "left_anti")
            .select("lookup_id", "flat_key").distinct())


def film_ratings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of every staged film."""
    return lookups_src.film_ratings(src.film_lookups(spark, data_dir))


def film_list_attributes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the staged films' four list attributes with their members."""
    lists = lookups_src.film_texts(src.film_lookups(spark, data_dir), quality.LIST_ATTRIBUTES)
    return quality.list_attributes_long(materialize(lists, "lists"))


def latest_film_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, the latest staged film and the number of lookups."""
    return history.latest_film_lookup(src.film_lookups(spark, data_dir))


def film_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetched film documents that changed since the previous one."""
    return history.attribute_changes(src.film_lookups(spark, data_dir))


def film_lookup_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose lookups never produced a film document."""
    return history.retry_queue(src.film_lookups(spark, data_dir))


# -- titles, keys and lookups requests -----------------------------------------------

def first_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five distinct titles in arrival order."""
    return titles.first_titles(src.daily_revenue(spark, data_dir), 5)


def title_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense ordered key for every distinct raw title."""
    return titles.title_keys(src.daily_revenue(spark, data_dir)).select(
        "title_key", "title", "rows")


def lookup_request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """One API parameter map per distinct title, without the key."""
    return titles.request_params(src.daily_revenue(spark, data_dir))


# -- approximate statistics ----------------------------------------------------------

def approx_distinct_titles_per_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct titles per distributor value."""
    return approx.distinct_titles_per_distributor(src.daily_revenue(spark, data_dir))


def approx_revenue_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of daily revenue per year."""
    return approx.revenue_quantiles_by_year(src.daily_revenue(spark, data_dir))


def approx_heavy_hitter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles holding at least one percent of revenue rows."""
    return approx.heavy_hitter_titles(src.daily_revenue(spark, data_dir))


# -- CSV -----------------------------------------------------------------------------

def stage_revenue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines parsed by position into the typed staging table."""
    wh = Warehouse(spark, new_scratch_dir(spark, "csv"), [CSV_STAGE, CSV_REJECTS])
    stage_csv_lines(wh, src.revenue_csv(spark, data_dir))
    return wh.table(CSV_STAGE.name)


def revenue_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV data lines that cannot be staged, with the reason."""
    wh = Warehouse(spark, new_scratch_dir(spark, "csv"), [CSV_STAGE, CSV_REJECTS])
    stage_csv_lines(wh, src.revenue_csv(spark, data_dir))
    return wh.table(CSV_REJECTS.name)


def csv_revenue_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged CSV records loaded into an empty fact, first in file order per id."""
    wh = csv_warehouse(spark, new_scratch_dir(spark, "csv"), film_tables(spark, data_dir)["dim_movies"])
    load_csv_lines(wh, src.revenue_csv(spark, data_dir))
    return wh.table("fact_revenue")


# -- loads over time -----------------------------------------------------------------

#: Arrival time separating the early batch from the rest.
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _before(df: DataFrame, column: str, cutoff: dt.datetime) -> DataFrame:
    return df.where(F.col(column) < F.lit(cutoff))


def revenue_fact_as_of(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The fact as it stood at ``cutoff``: built from rows received before it."""
    revenue = _before(src.daily_revenue(spark, data_dir), "received_at", cutoff)
    films = stage_films(_before(src.film_lookups(spark, data_dir), "fetched_at", cutoff))
    films = materialize(films, "films")
    movies = new_movies(films, _empty(spark, TABLES["dim_movies"]))
    distributors = new_distributors(revenue, _empty(spark, TABLES["dim_distribution"]))
    return _loaded_fact(revenue, movies, distributors)


def quarantined_revenue_replay(spark: SparkSession, data_dir: str,
                               cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Load all revenue with the lookups made before ``cutoff``, then the later lookups
    alone; the fact rows that the quarantine gives up."""
    wh = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    lookups = src.film_lookups(spark, data_dir)
    load_warehouse(wh, src.daily_revenue(spark, data_dir), _before(lookups, "fetched_at", cutoff))
    return replay_quarantine(wh, lookups.where(F.col("fetched_at") >= F.lit(cutoff)))


def warehouse_incremental_rerun(spark: SparkSession, data_dir: str,
                                cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Load the early batch, then everything, then everything again."""
    wh = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    revenue = src.daily_revenue(spark, data_dir)
    lookups = src.film_lookups(spark, data_dir)
    batches = [(_before(revenue, "received_at", cutoff), _before(lookups, "fetched_at", cutoff)),
               (revenue, lookups), (revenue, lookups)]
    rows = []
    for run, (rev, look) in enumerate(batches, start=1):
        added = load_warehouse(wh, rev, look)
        rows += [(run, name, int(n)) for name, n in added.items()]
    return spark.createDataFrame(rows, "run int, table_name string, rows_added bigint")


#: An ad-hoc question over a registered frame and the warehouse: per raw
#: distributor value, its raw rows against the rows and revenue that loaded.
ADHOC_DISTRIBUTOR_SQL = """
WITH raw AS (
  SELECT distributor, COUNT(*) AS raw_rows
  FROM raw_revenue WHERE distributor IS NOT NULL GROUP BY distributor
), loaded AS (
  SELECT d.name AS distributor, COUNT(*) AS loaded_rows, SUM(f.revenue) AS loaded_revenue
  FROM fact_revenue f JOIN dim_distribution d ON f.distribution_id = d.distribution_id
  GROUP BY d.name
)
SELECT raw.distributor, raw.raw_rows,
       COALESCE(loaded.loaded_rows, 0) AS loaded_rows,
       COALESCE(loaded.loaded_revenue, 0) AS loaded_revenue
FROM raw LEFT JOIN loaded ON raw.distributor = loaded.distributor
"""


def warehouse_adhoc_sql(spark: SparkSession, data_dir: str,
                        query: str = ADHOC_DISTRIBUTOR_SQL) -> DataFrame:
    """Run ad-hoc SQL over the raw revenue frame (as ``raw_revenue``) and the
    loaded warehouse tables."""
    wh = loaded_store(spark, data_dir)
    return wh.sql(query, {"raw_revenue": src.daily_revenue(spark, data_dir)})


# -- streaming -----------------------------------------------------------------------

def _revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = src.table_path(data_dir, src.DAILY_REVENUE)
    return read_stream(spark, path, spark.read.parquet(path).schema).select(
        *src.REVENUE_COLUMNS)


def streaming_revenue_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving revenue records appended to the fact, each id once."""
    dims = loaded_warehouse(spark, data_dir)
    return streams.append_fact(spark, _revenue_stream(spark, data_dir), dims,
                               new_scratch_dir(spark, "stream-fact"))


def streaming_daily_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue per box-office day, late records ignored."""
    return streams.daily_totals(spark, _revenue_stream(spark, data_dir),
                                new_scratch_dir(spark, "stream-daily"))


def streaming_distributor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributor names numbered in order of first arrival."""
    return streams.grow_distributors(spark, _revenue_stream(spark, data_dir),
                                     new_scratch_dir(spark, "stream-distributors"))


def streaming_titles_to_look_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's first arrival, flagged when a lookup had been made by then."""
    return streams.titles_to_look_up(spark, _revenue_stream(spark, data_dir),
                                     src.film_lookups(spark, data_dir),
                                     new_scratch_dir(spark, "stream-titles"))


def streaming_latest_film_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successful film document per title as lookups arrive."""
    path = src.table_path(data_dir, src.FILM_LOOKUPS)
    stream = read_stream(spark, path, spark.read.parquet(path).schema).select(
        "lookup_id", "title", "status", "body", "fetched_at")
    return streams.latest_documents(spark, stream, new_scratch_dir(spark, "stream-docs"))
