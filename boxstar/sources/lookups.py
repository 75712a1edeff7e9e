"""Film-metadata API responses: classification, staging and flattening.

Bodies are parsed with ``try_parse_json`` into Spark's VARIANT type, so every
later step (type tests, field access, flattening) runs as built-in JVM
expressions. A *staged film* is a lookup with HTTP status 200 whose body is a
JSON object holding a string ``Title``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxstar.session import materialize

#: Top-level keys of a film document, in the API's order.
FILM_KEYS = [
    "Title", "Year", "Rated", "Released", "Runtime", "Genre", "Director", "Writer",
    "Actors", "Plot", "Language", "Country", "Awards", "Poster", "Ratings",
    "Metascore", "imdbRating", "imdbVotes", "imdbID", "Type", "DVD", "BoxOffice",
    "Production", "Website", "Response",
]

#: How many ratings the film staging table keeps.
STAGED_RATINGS = 3


def _staging_columns() -> list[str]:
    cols: list[str] = []
    for key in FILM_KEYS:
        if key == "Ratings":
            for i in range(STAGED_RATINGS):
                cols += [f"Ratings_{i}_Source", f"Ratings_{i}_Value"]
        else:
            cols.append(key)
    return cols


#: The 30 text columns of the film staging table.
STAGING_COLUMNS = _staging_columns()

#: Outcomes of a lookup, in the order they are tested.
OUTCOMES = ["http_error", "unparsable", "not_object", "error_object", "film"]


def text_at(doc: Column, path: str) -> Column:
    """The value at a path of a ``doc`` as text: strings decoded, numbers and
    booleans as their JSON text, JSON null or a missing path as NULL."""
    return F.try_variant_get(doc, path, "string")


#: A number outside quotes, behind the text since the number before it. The
#: possessive repeats walk over strings of any length without recursion.
_BARE_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

#: Lets a JSON object repeat a key; its last value counts.
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def json_documents(rows: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` and ``typed``: ``body`` as VARIANTs, NULL unless the whole
    text is one JSON value.

    ``typed`` tells numbers from strings. ``doc`` holds every number as the text
    that the body has for it (``7.0`` stays ``7.0``), which a parsed number loses.
    The parser ignores what follows the first value, so the text is parsed as
    an array's only element and as a field: text behind the value breaks one.
    """
    conf = rows.sparkSession.conf
    before = conf.get(_REPEATED_KEYS)
    conf.set(_REPEATED_KEYS, "true")
    try:
        texts = F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')
        parsed = rows.select("*", F.try_parse_json(F.concat(F.lit("["), texts, F.lit("]"))).alias("__element"),
                             F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).alias("__field"))
    finally:
        conf.set(_REPEATED_KEYS, before)
    alone = (F.try_variant_get("__element", "$[1]", "variant").isNull()
             & F.col("__element").isNotNull() & F.col("__field").isNotNull())
    return (parsed.withColumn("doc", F.when(alone, F.try_variant_get("__element", "$[0]", "variant")))
            .withColumn("typed", F.when(alone, F.try_variant_get("__field", "$.v", "variant")))
            .drop("__element", "__field"))


def parse_lookups(lookups: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body, numbers as text), ``outcome`` and ``error`` to every lookup.

    ``outcome`` is the first that applies: ``http_error`` (status not 200),
    ``unparsable`` (body null or not JSON), ``not_object`` (JSON but not an
    object), ``error_object`` (an object without a string Title) or ``film``.
    ``error`` is the body's string ``Error`` value, if any.
    """
    return _parse(lookups).drop("typed")


def is_text(key: str) -> Column:
    """Whether a parsed document holds a string under ``key``."""
    kind = F.schema_of_variant(F.try_variant_get("typed", f"$.{key}", "variant"))
    return F.coalesce(kind == "STRING", F.lit(False))


def _parse(lookups: DataFrame) -> DataFrame:
    parsed = json_documents(lookups)
    is_object = F.schema_of_variant("typed").startswith("OBJECT")
    outcome = (F.when(F.col("status") != 200, "http_error")
               .when(F.col("typed").isNull(), "unparsable")
               .when(~is_object, "not_object")
               .when(is_text("Title"), "film")
               .otherwise("error_object"))
    error = F.when(is_object & is_text("Error"), F.variant_get("typed", "$.Error", "string"))
    return parsed.withColumn("outcome", outcome).withColumn("error", error)


def lookup_outcomes(lookups: DataFrame) -> DataFrame:
    """One row per lookup: ``lookup_id, outcome, error``."""
    return parse_lookups(lookups).select("lookup_id", "outcome", "error")


def staged_documents(lookups: DataFrame) -> DataFrame:
    """Lookups whose outcome is ``film``, with their parsed ``doc``."""
    return parse_lookups(lookups).where(F.col("outcome") == "film").drop("outcome", "error")


def _staging_value(doc: Column, column: str) -> Column:
    if column.startswith("Ratings_"):
        _, index, field = column.split("_")
        return text_at(doc, f"$.Ratings[{index}].{field}")
    return text_at(doc, f"$.{column}")


def stage_films(lookups: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The film staging rows: ``lookup_id`` plus the 30 staging columns.

    Other keys (a fourth rating, ``totalSeasons``) are left out. ``keep``
    names extra lookup columns to carry along (e.g. ``title``,
    ``fetched_at``).
    """
    return staging_rows(staged_documents(lookups), keep)


def staging_rows(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The staging rows of parsed film documents; see :func:`stage_films`."""
    return docs.select("lookup_id", *keep, *[_staging_value(F.col("doc"), c).alias(c) for c in STAGING_COLUMNS])


def film_texts(lookups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``lookup_id`` and the given keys of every film document, NULL where the value isn't a string."""
    films = _parse(lookups).where("outcome = 'film'")
    return films.select("lookup_id", *(F.when(is_text(k), text_at(F.col("doc"), f"$.{k}")).alias(k) for k in keys))


def film_ratings(lookups: DataFrame) -> DataFrame:
    """One row per element of a staged film's Ratings array, every rating kept."""
    docs = staged_documents(lookups)
    ratings = F.try_variant_get(F.col("doc"), "$.Ratings", "array<variant>")
    return (docs.select("lookup_id", F.posexplode(ratings).alias("position", "r"))
            .select("lookup_id", F.col("position").cast("int"),
                    text_at(F.col("r"), "$.Source").alias("source"),
                    text_at(F.col("r"), "$.Value").alias("value")))


def flatten_documents(docs: DataFrame, id_col: str = "lookup_id",
                      doc_col: str = "doc") -> tuple[DataFrame, DataFrame]:
    """Flatten JSON objects into ``(id, flat_key, value)`` leaf rows.

    Object keys are joined with ``_`` and array elements add their zero-based
    index, so ``Ratings[1].Value`` gives ``Ratings_1_Value``. Empty objects and
    arrays give no row, a JSON null leaf gives a NULL value, strings are
    decoded and numbers or booleans keep their JSON text.

    Returns ``(leaves, collisions)``: documents in which two leaves produce the
    same flat key give no leaves and are listed in ``collisions``
    (``id, flat_key, leaves``) instead.

    Each level is one ``explode`` of the containers found at the previous
    level, written to the scratch folder; levels follow until none holds a
    container.
    """
    objects = docs.where(F.schema_of_variant(F.col(doc_col)).startswith("OBJECT"))
    frontier = objects.select(F.col(id_col), F.lit(None).cast("string").alias("flat_key"),
                              F.col(doc_col).alias("value"))
    leaves = None
    while leaves is None or not frontier.isEmpty():
        kind = F.schema_of_variant(F.col("value"))
        entries = F.try_variant_get(F.col("value"), "$", "map<string,variant>")
        elements = F.try_variant_get(F.col("value"), "$", "array<variant>")
        children = (F.when(kind.startswith("OBJECT"),
                           F.transform(F.map_entries(entries),
                                       lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v"))))
                    .when(kind.startswith("ARRAY"),
                          F.transform(elements, lambda x, i: F.struct(i.cast("string").alias("k"),
                                                                      x.alias("v")))))
        expanded = (frontier.select(F.col(id_col), "flat_key", F.explode(children).alias("c"))
                    .select(F.col(id_col),
                            F.when(F.col("flat_key").isNull(), F.col("c.k"))
                            .otherwise(F.concat(F.col("flat_key"), F.lit("_"), F.col("c.k")))
                            .alias("flat_key"),
                            F.col("c.v").alias("value")))
        expanded = materialize(expanded, "leaves")
        child_kind = F.schema_of_variant(F.col("value"))
        is_container = child_kind.startswith("OBJECT") | child_kind.startswith("ARRAY")
        level_leaves = expanded.where(~is_container).select(
            F.col(id_col), "flat_key", text_at(F.col("value"), "$").alias("value"))
        leaves = level_leaves if leaves is None else leaves.unionByName(level_leaves)
        frontier = expanded.where(is_container)
    collisions = (leaves.groupBy(id_col, "flat_key").count()
                  .where(F.col("count") > 1)
                  .select(F.col(id_col), "flat_key", F.col("count").alias("leaves")))
    clean = leaves.join(collisions.select(id_col).distinct(), id_col, "left_anti")
    return clean, collisions
