"""Raw revenue CSV lines: parsing, typing and quarantine.

Each file's first line is a header whatever its names; columns bind by
position (id, date, title, revenue, theaters, distributor). One trailing
carriage return is removed and lines then empty are skipped. Fields follow
CSV quoting: comma separator, double-quote quoting, a doubled quote inside
quotes is one quote; an unquoted empty field is NULL and other text is kept
verbatim.

Parsing is done with JVM regular expressions on each line, so files are
split across tasks freely (no ``multiLine`` reader) and every line keeps its
file name and number. A line stages when it has exactly six fields, its date
is ``YYYY-MM-DD`` or empty, its revenue an integer or empty, and its theaters
an integer, a decimal with a zero fraction (``12.0``) or empty. Other lines
are rejected with the first failing reason: ``field_count``, ``bad_date`` or
``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxstar.session import materialize

#: Column names bound by position.
CSV_COLUMNS = ["id", "date", "title", "revenue", "theaters", "distributor"]

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
WHOLE_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"


def _field_text(raw: Column) -> Column:
    """Quoted fields lose their quotes and undouble inner quotes; an unquoted
    empty field is NULL; anything else is kept verbatim."""
    inner = F.regexp_replace(F.substring(raw, 2, 1 << 30), r'"\z', "")
    return (F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
            .when(raw == "", F.lit(None).cast("string"))
            .otherwise(raw))


def _raw_fields(line: Column) -> Column:
    """The line cut at its commas outside quotes, without a regular expression
    that would recurse over long fields. Every second piece between quote
    characters lies inside quotes; a line holds no line break, so that marks the cuts."""
    pieces = F.transform(F.split(line, '"', -1), lambda p, i: F.when(
        i % 2 == 0, F.replace(p, F.lit(","), F.lit("\n"))).otherwise(p))
    return F.split(F.array_join(pieces, '"'), "\n", -1)


def _well_formed(raw: Column) -> Column:
    """No quote, or quotes around the field and doubled ones inside."""
    inner = F.substring(raw, F.lit(2), F.char_length(raw) - 2)
    quoted = (F.char_length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
    return ~raw.contains('"') | (quoted & ~F.replace(inner, F.lit('""'), F.lit("")).contains('"'))


def _blank_to_null(name: str) -> Column:
    return F.when(F.col(name) != "", F.col(name))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``reason`` (NULL when the line stages) and their six text
    fields. Headers and empty lines are dropped."""
    data = (lines.withColumn("__text", F.regexp_replace("line", r"\r\z", ""))
            .where((F.col("line_no") != 1) & (F.col("__text") != "")))
    data = data.withColumn("__raw", _raw_fields(F.col("__text")))
    data = data.withColumn("__fields", F.when(F.forall("__raw", _well_formed),
                                              F.transform("__raw", _field_text))).drop("__raw")
    data = data.select("*", *[F.get("__fields", i).alias(name)
                              for i, name in enumerate(CSV_COLUMNS)])
    six = F.coalesce(F.size("__fields") == 6, F.lit(False))
    date, revenue, theaters = (_blank_to_null(c) for c in ("date", "revenue", "theaters"))
    date_ok = date.isNull() | (date.rlike(DATE_PATTERN)
                               & F.try_to_date(date, "yyyy-MM-dd").isNotNull())
    revenue_ok = revenue.isNull() | (revenue.rlike(INTEGER_PATTERN)
                                     & revenue.try_cast("bigint").isNotNull())
    theaters_ok = theaters.isNull() | (
        theaters.rlike(WHOLE_DECIMAL_PATTERN)
        & theaters.try_cast("decimal(38,0)").try_cast("int").isNotNull())
    reason = (F.when(~six, "field_count")
              .when(~F.coalesce(date_ok, F.lit(False)), "bad_date")
              .when(~F.coalesce(revenue_ok & theaters_ok, F.lit(False)), "bad_number"))
    return data.select("file_name", "line_no", "line", reason.alias("reason"), *CSV_COLUMNS)


def staged_lines(parsed: DataFrame) -> DataFrame:
    """Typed staging rows of the parsed lines that have no fault: ``file_name,
    line_no`` and the six revenue columns."""
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "id",
        F.to_date(_blank_to_null("date"), "yyyy-MM-dd").alias("date"),
        "title",
        _blank_to_null("revenue").cast("bigint").alias("revenue"),
        _blank_to_null("theaters").cast("decimal(38,0)").cast("int").alias("theaters"),
        "distributor")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines that do not stage: ``file_name, line_no, reason, line``."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the files in ``folder``: ``file_name, line_no, line``.

    Only a line feed ends a line. Large files are read by several tasks, none of
    which knows how many lines come before its own. So the lines are stored with
    their order within each block of a file, the blocks' line counts are added
    up, and the sums number the lines. Empty files have no lines.
    """
    text = spark.read.option("lineSep", "\n").text(folder)
    lines = materialize(text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")), "lines")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
              .select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("offset")))
    name = F.url_decode(F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B")))
    return lines.join(blocks, ["file", "block"]).select(
        name.alias("file_name"), (F.col("at") + F.col("offset")).cast("int").alias("line_no"), "line")
