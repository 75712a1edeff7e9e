"""Loading revenue CSV files into the fact, with a report for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.operators.dimensions import calendar, new_distributors
from boxstar.operators.facts import FACT_COLUMNS, first_per_id, rejected_rows, resolve_revenue
from boxstar.plans.storage import QUARANTINE, TABLES, TableSpec, Warehouse
from boxstar.session import materialize
from boxstar.sources.csvlines import CSV_COLUMNS, parse_lines, read_lines, rejected_lines, staged_lines

CSV_STAGE = TableSpec("stg_revenue_csv", "file_name string, line_no int, id string, date date, "
                      "title string, revenue bigint, theaters int, distributor string")
CSV_REJECTS = TableSpec("revenue_csv_rejects", "file_name string, line_no int, reason string, line string")
#: The line that each fact row was loaded from.
SOURCES = TableSpec("revenue_sources", "revenue_id string, file_name string, line_no int",
                    required=("revenue_id", "file_name", "line_no"), key=("revenue_id",), bucketed=("revenue_id",))


def csv_warehouse(spark: SparkSession, root: str, movies: DataFrame) -> Warehouse:
    """A warehouse for revenue from CSV files about the films of ``movies``."""
    specs = [CSV_STAGE, CSV_REJECTS, SOURCES, TABLES["dim_distribution"], TABLES["fact_revenue"], QUARANTINE]
    return Warehouse(spark, root, specs, parents={"dim_movies": movies, "dim_date": calendar(spark)})


def stage_csv_lines(wh: Warehouse, lines: DataFrame) -> None:
    """Parse CSV lines once; those that stage and those that don't replace the rows of their tables."""
    parsed = materialize(parse_lines(lines), "parsed-csv")
    wh.replace(CSV_STAGE.name, staged_lines(parsed))
    wh.replace(CSV_REJECTS.name, rejected_lines(parsed))


def load_csv_lines(wh: Warehouse, lines: DataFrame) -> None:
    """Stage CSV lines and add their records to the fact.

    Each id loads once, from its first line in order of file and line. Ids that
    the fact has are skipped, and records that can't load are quarantined.
    """
    stage_csv_lines(wh, lines)
    staged = wh.table(CSV_STAGE.name)
    wh.append("dim_distribution", new_distributors(staged, wh.table("dim_distribution")))
    resolved = materialize(resolve_revenue(staged, wh.table("dim_movies"), wh.table("dim_distribution"),
                                           wh.table("dim_date")), "resolved")
    wh.replace(QUARANTINE.name, rejected_rows(resolved, CSV_COLUMNS), fill_missing=True)
    place = ["file_name", "line_no"]
    chosen = materialize(first_per_id(resolved.where(F.col("reason").isNull()), place, place), "chosen")
    # Sources first: a load that stops between the two tables is completed by the next.
    new = chosen.join(wh.table("fact_revenue").select("revenue_id"), "revenue_id", "left_anti")
    wh.append_new(SOURCES.name, new.select("revenue_id", *place))
    wh.append_new("fact_revenue", chosen.select(*FACT_COLUMNS))


def load_revenue_files(wh: Warehouse, folder: str) -> DataFrame:
    """Load the revenue CSV files of a folder, as :func:`load_csv_lines` does.

    Returns a row for each file: ``file_name, data_lines`` (lines after the header
    that aren't empty), ``staged_rows, rejected_rows`` and ``fact_rows``, the fact
    rows that come from the file. Loading a folder again adds no fact row.
    """
    lines = materialize(read_lines(wh.spark, folder), "numbered-lines")
    load_csv_lines(wh, lines)

    def per_file(table: str, label: str) -> DataFrame:
        return wh.table(table).groupBy("file_name").agg(F.count(F.lit(1)).alias(label))

    report = lines.select("file_name").distinct()
    for table, label in ((CSV_STAGE.name, "staged_rows"), (CSV_REJECTS.name, "rejected_rows"), (SOURCES.name, "fact_rows")):
        report = report.join(per_file(table, label), "file_name", "left")
    report = report.na.fill(0)
    return report.select("file_name", (F.col("staged_rows") + F.col("rejected_rows")).alias("data_lines"),
                         "staged_rows", "rejected_rows", "fact_rows")
