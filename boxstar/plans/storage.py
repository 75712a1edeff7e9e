"""The warehouse: a database of Spark tables below one folder.

Every table is partitioned by ``load_id`` and declares dynamic partition
overwrite. A write fills exactly one partition, which Spark stages and moves into
place at its end: a write that is cut off leaves none of its rows, and one that is
repeated under the same number replaces itself. Appends take the next number,
replaced staging tables always use 0, and streams the number of the micro-batch.

Rows are checked before they are written. They are computed once, into the
scratch folder; that pass counts rows, nulls and values that don't convert, and
the checks of keys and references read the copy. Rows of a table without such
rules are written at once.

Parquet tables have no transactions across writers: one writer per warehouse is
assumed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from boxstar.operators.checks import key_violations
from boxstar.session import new_scratch_dir
from boxstar.sources.lookups import STAGING_COLUMNS


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: schema, required columns, keys and references."""

    name: str
    ddl: str
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    references: tuple[tuple[str, str, str], ...] = ()
    #: Columns by whose hash rows are stored in buckets, so that a join on them
    #: leaves stored rows where they are, and the column that sorts each bucket.
    bucketed: tuple[str, ...] = ()
    sorted_by: str = ""

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _people(table: str, key: str, name: str) -> TableSpec:
    return TableSpec(table, f"{key} int, {name} string", required=(name,), key=(key,),
                     unique=(name,))


def _bridge(table: str, key: str, parent: str) -> TableSpec:
    return TableSpec(table, f"movie_id int, {key} int", required=("movie_id", key),
                     key=("movie_id", key),
                     references=(("movie_id", "dim_movies", "movie_id"), (key, parent, key)))


_STG_MOVIES_DDL = "lookup_id bigint, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)

#: The warehouse tables, in load order.
TABLES: dict[str, TableSpec] = {spec.name: spec for spec in [
    TableSpec("stg_revenues", "id string, date date, title string, revenue bigint, "
              "theaters int, distributor string, received_at timestamp"),
    TableSpec("stg_movies", _STG_MOVIES_DDL),
    TableSpec("dim_date", "date_id int, full_date date, year int, month int, day int",
              required=("date_id", "full_date", "year", "month", "day"), key=("date_id",)),
    TableSpec("dim_distribution", "distribution_id int, name string", required=("name",),
              key=("distribution_id",)),
    TableSpec("dim_movies", "movie_id int, title string, year string, rated string, "
              "released string, runtime string", required=("title",), key=("movie_id",)),
    _people("dim_genre", "genre_id", "genre_name"),
    _people("dim_director", "director_id", "director_name"),
    _people("dim_writer", "writer_id", "writer_name"),
    _people("dim_actor", "actor_id", "actor_name"),
    _bridge("bridge_movie_genre", "genre_id", "dim_genre"),
    _bridge("bridge_movie_director", "director_id", "dim_director"),
    _bridge("bridge_movie_writer", "writer_id", "dim_writer"),
    _bridge("bridge_movie_actor", "actor_id", "dim_actor"),
    TableSpec("fact_revenue", "revenue_id string, movie_id int, date_id int, "
              "distribution_id int, revenue bigint, theaters int",
              required=("revenue_id", "movie_id", "date_id", "distribution_id", "revenue"),
              key=("revenue_id",),
              references=(("movie_id", "dim_movies", "movie_id"),
                          ("date_id", "dim_date", "date_id"),
                          ("distribution_id", "dim_distribution", "distribution_id")),
              bucketed=("revenue_id",), sorted_by="date_id"),
]}

#: Revenue rows a fact load rejected, with the reason (replaced per load).
QUARANTINE = TableSpec("quarantine_revenue", "id string, date date, title string, "
                       "revenue bigint, theaters int, distributor string, "
                       "received_at timestamp, reason string")

#: The fourteen tables a warehouse load reports on.
WAREHOUSE_TABLES = list(TABLES)

#: The partition column of every table, and its value for tables that are replaced whole.
LOAD, REPLACED = "load_id", 0

#: Of tables and copies: ids are random hexadecimal text, which Spark's default codec stores in full.
COMPRESSION = "zstd"

#: Lets Spark read buckets together where no join or aggregate needs them apart.
_MIXED_BUCKETS = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


class ConstraintViolation(ValueError):
    """Rows don't fit a table's columns, keys or references; nothing was written."""


def _conversion(source: str, have: DataType, want: DataType) -> tuple[Column, Column]:
    """A column in another type, and whether its value was lost on the way."""
    value, converted = F.col(source), F.col(source).try_cast(want)
    lost = value.isNotNull() & converted.isNull()
    if isinstance(have, NumericType) and isinstance(want, NumericType):
        lost |= converted != value
    return converted, lost


def bind_columns(df: DataFrame, spec: TableSpec, fill_missing: bool = False) -> tuple[list[Column], dict[str, Column]]:
    """``df``'s columns by name, ignoring case, in the table's order and types.

    Also returns, for every column whose type changes, whether a row's value
    doesn't convert. Unknown columns are an error; missing ones are an error
    unless ``fill_missing``, which makes them NULL (``INSERT ... BY NAME``).
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    unknown = sorted(set(present) - {c.lower() for c in spec.columns})
    missing = [c for c in spec.columns if c.lower() not in present]
    if unknown or (missing and not fill_missing) or len(present) < len(df.columns):
        raise ConstraintViolation(f"{spec.name}: unknown columns {unknown}, missing {missing}, given {df.columns}")
    bound, lost = [], {}
    for field in spec.schema.fields:
        have = present.get(field.name.lower())
        if have is None:
            column = F.lit(None).cast(field.dataType)
        elif have.dataType == field.dataType:
            column = F.col(have.name)
        else:
            column, lost[field.name] = _conversion(have.name, have.dataType, field.dataType)
        bound.append(column.alias(field.name))
    return bound, lost


def _null_counts(spec: TableSpec) -> dict[str, Column]:
    return {f"NULL values in {c}": F.count_if(F.col(c).isNull()) for c in spec.required}


class Warehouse:
    """The Spark tables of ``specs`` below ``root``, created where they are absent.

    ``parents`` supplies tables that live elsewhere and are only read, such as the
    dimensions that a streamed fact refers to.
    """

    def __init__(self, spark: SparkSession, root: str, specs: Iterable[TableSpec] = (*TABLES.values(), QUARANTINE),
                 parents: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"boxstar_{sha256(self.root.encode()).hexdigest()[:16]}"
        self.specs: dict[str, TableSpec] = {}
        self.parents = parents or {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {self._quoted(self.root)}")
        for spec in specs:
            self.create_table(spec)

    @staticmethod
    def _quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def _folder(self, path: str):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def name(self, table: str) -> str:
        """The table's name for Spark SQL."""
        return f"{self.database}.{table}"

    def create_table(self, spec: TableSpec) -> None:
        """Create the table unless the catalog has it. Rows that an earlier
        session stored at its place belong to it."""
        self.specs[spec.name] = spec
        if self.spark.catalog.tableExists(self.name(spec.name)):
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        buckets = ""
        if spec.bucketed:
            order = f"SORTED BY ({spec.sorted_by}) " if spec.sorted_by else ""
            number = self.spark.conf.get("spark.sql.shuffle.partitions")  # joins then need no other number
            buckets = f"CLUSTERED BY ({', '.join(spec.bucketed)}) {order}INTO {number} BUCKETS "
        path = f"{self.root}/{spec.name}"
        self.spark.sql(f"CREATE TABLE {self.name(spec.name)} ({columns}, {LOAD} int) USING parquet "
                       f"OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}') PARTITIONED BY ({LOAD}) {buckets}"
                       f"LOCATION {self._quoted(path)}")
        files, folder = self._folder(path)
        if files.exists(folder):
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(spec.name)}")

    # -- reading ---------------------------------------------------------------------
    def table(self, name: str, since: int = REPLACED) -> DataFrame:
        """The current rows of a table, or those of the loads from ``since`` on."""
        if name in self.parents:
            return self.parents[name]
        rows = self.spark.table(self.name(name))
        return (rows.where(F.col(LOAD) >= since) if since else rows).select(*self.specs[name].columns)

    def row_count(self, name: str) -> int:
        return self.table(name).count()

    def sql(self, query: str, frames: dict[str, DataFrame] | None = None,
            args: dict | None = None) -> DataFrame:
        """Run ad-hoc SQL over the warehouse tables and the given named frames.

        Every table and frame is registered as a temporary view under its name;
        ``args`` are bound as named parameters (``:name``), never pasted into
        the text.
        """
        for name in self.specs:
            self.table(name).createOrReplaceTempView(name)
        for name, df in (frames or {}).items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(query, args=args) if args else self.spark.sql(query)

    # -- writing ---------------------------------------------------------------------
    def append(self, name: str, df: DataFrame, load: int | None = None) -> int:
        """Add ``df``'s rows, whose keys must be new; returns their number.

        ``load`` numbers the write itself, as a stream does with its
        micro-batches: the rows of an earlier write with the number are replaced,
        and keys are not compared with stored ones.
        """
        stored = self.table(name) if load is None else None
        return self._write(name, df, self.next_load(name) if load is None else load, stored=stored)

    def append_new(self, name: str, df: DataFrame) -> int:
        """Add those of ``df``'s rows whose key isn't stored yet; returns their number."""
        key = list(self.specs[name].key)
        return self._write(name, df.join(self.table(name).select(*key), key, "left_anti"), self.next_load(name))

    def replace(self, name: str, df: DataFrame, fill_missing: bool = False) -> int:
        """Replace the table's rows by ``df``'s; returns their number.

        Columns bind by name. With ``fill_missing``, those that ``df`` lacks become
        NULL. A column that the table lacks, or a value that doesn't convert to the
        table's type, is an error, and the table stays as it was.
        """
        rows = self._write(name, df, REPLACED, fill_missing=fill_missing)
        if not rows:  # no partition to overwrite
            self._empty(name, REPLACED)
        return rows

    def correct(self, name: str, keys: DataFrame, rows: DataFrame | None = None) -> None:
        """Remove the stored rows that have one of ``keys``, and let those of ``rows``
        with the same keys take their place.

        Each new row joins the load of the one it replaces, so only loads that hold
        such rows are written again. Rows with a key that isn't stored are left out.
        """
        spec = self.specs[name]
        key = list(spec.key)
        stored = self.spark.table(self.name(name)).select(*spec.columns, LOAD)
        old = stored.join(keys.select(*key).distinct(), key, "left_semi").select(*key, LOAD)
        loads = [r[0] for r in old.select(LOAD).distinct().collect()]  # at most one row per load
        if not loads:
            return
        kept = stored.where(F.col(LOAD).isin(loads)).join(keys.select(*key), key, "left_anti")
        if rows is not None:
            kept = kept.unionByName(rows.select(*spec.columns).join(old, key))
        seen = Observation()
        counted = kept.select(*spec.columns, LOAD).observe(
            seen, F.count(F.lit(1)).alias("rows"), *[n.alias(label) for label, n in _null_counts(spec).items()])
        with self._copied(spec, counted, f"corrected-{name}") as corrected:
            parents = {parent: self.table(parent) for _, parent, _ in spec.references}
            problems = {label: n for label, n in seen.get.items() if n and label != "rows"}
            problems = problems or key_violations(spec, corrected, None, parents)
            self._refuse(name, problems)
            self._insert(spec, corrected)
            for load in set(loads) - {r[0] for r in corrected.select(LOAD).distinct().collect()}:
                self._empty(name, load)

    @contextmanager
    def _copied(self, spec: TableSpec, rows: DataFrame, label: str) -> Iterator[DataFrame]:
        """``rows``, computed once into the scratch folder, for the time of a write.

        Rows of a bucketed table are dealt to its buckets here, so that neither the
        check of its key nor the write has to deal them again.
        """
        copy = new_scratch_dir(self.spark, label)
        table = self.name(copy.rsplit("/", 1)[1].replace("-", "_"))
        try:
            if spec.bucketed:
                number = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                (rows.repartition(number, *spec.bucketed).write.bucketBy(number, *spec.bucketed)
                 .options(path=copy, compression=COMPRESSION).saveAsTable(table, format="parquet"))
                yield self.spark.table(table)
            else:
                rows.write.parquet(copy, compression=COMPRESSION)
                yield self.spark.read.schema(rows.schema).parquet(copy)
        finally:
            if spec.bucketed:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            files, folder = self._folder(copy)
            files.delete(folder, True)

    @staticmethod
    def _refuse(name: str, problems: dict[str, int]) -> None:
        if problems:
            raise ConstraintViolation(f"{name}: " + "; ".join(f"{n} {label}" for label, n in problems.items()))

    def _empty(self, name: str, load: int) -> None:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.specs[name].schema.fields)
        self.spark.sql(f"INSERT OVERWRITE {self.name(name)} PARTITION ({LOAD} = {load}) SELECT {nothing} WHERE false")

    def next_load(self, name: str) -> int:
        """The number that the next append to a table takes."""
        loads = self.spark.sql(f"SHOW PARTITIONS {self.name(name)}").collect()  # one row per load
        return max((int(r[0].split("=")[1]) for r in loads), default=REPLACED) + 1

    def _write(self, name: str, df: DataFrame, load: int, stored: DataFrame | None = None,
               fill_missing: bool = False) -> int:
        """Compute ``df`` once, check it, and make it the rows of one load."""
        spec = self.specs[name]
        bound, lost = bind_columns(df, spec, fill_missing)
        seen = Observation()
        counts = _null_counts(spec) | {f"values of {c} that don't convert": F.count_if(F.col(f"_lost_{c}")) for c in lost}
        if not (counts or spec.key or spec.unique or spec.references):
            self.store(spec, df.select(*bound).observe(seen, F.count(F.lit(1)).alias("rows")), load)
            return int(seen.get["rows"])
        counted = (df.select(*bound, *[flag.alias(f"_lost_{c}") for c, flag in lost.items()])
                   .observe(seen, F.count(F.lit(1)).alias("rows"), *[n.alias(label) for label, n in counts.items()])
                   .select(*spec.columns))
        with self._copied(spec, counted, f"new-{name}") as rows:
            problems = {label: n for label, n in seen.get.items() if n and label != "rows"}
            if seen.get["rows"] and not problems:
                parents = {parent: self.table(parent) for _, parent, _ in spec.references}
                problems = key_violations(spec, rows, stored, parents)
            self._refuse(name, problems)
            if seen.get["rows"]:
                self.store(spec, rows, load)
        return int(seen.get["rows"])

    def store(self, spec: TableSpec, rows: DataFrame, load: int) -> None:
        """Make checked rows the partition of one load."""
        self._insert(spec, rows.withColumn(LOAD, F.lit(load)))

    def _insert(self, spec: TableSpec, rows: DataFrame) -> None:
        """Replace the loads that ``rows`` name by these rows."""
        if not spec.bucketed:
            rows.write.insertInto(self.name(spec.name), overwrite=True)
            return
        # Nothing moves if the rows are dealt like this already. Spark would still read a
        # bucketed copy in large mixed parts, which then are sorted into a file per bucket each.
        rows = rows.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), *spec.bucketed)
        before = self.spark.conf.get(_MIXED_BUCKETS)
        self.spark.conf.set(_MIXED_BUCKETS, "false")
        try:
            rows.write.insertInto(self.name(spec.name), overwrite=True)
        finally:
            self.spark.conf.set(_MIXED_BUCKETS, before)
