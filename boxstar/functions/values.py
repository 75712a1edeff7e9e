"""Id, date and timestamp expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A revenue id is UUID text: 8-4-4-4-12 hexadecimal digits, either case.
ID_PATTERN = (r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-"
              r"[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_id(c: Column | str) -> Column:
    """True when the id is UUID text; false (never null) otherwise."""
    return F.coalesce(_col(c).rlike(ID_PATTERN), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
