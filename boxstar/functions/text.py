"""Text cleaning used to match titles, genres and people names.

- ``nodot`` removes every ``.`` (a literal, not a pattern).
- ``strip_spaces`` removes leading and trailing Unicode space separators
  (general category Zs: the ASCII space, no-break space and the like). Tabs
  and line breaks are not space separators and are kept.
- ``clean`` is ``strip_spaces(nodot(x))`` and ``fold`` is ``lower(clean(x))``.
- ``split_list`` splits a comma-separated list at every comma, keeping empty
  tokens, so ``'Drama,,Drama'`` gives ``['Drama', '', 'Drama']``.

All of them are built-in Spark expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Leading or trailing runs of Unicode space separators (Java regex).
OUTER_SPACES = r"^\p{Zs}+|\p{Zs}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nodot(c: Column | str) -> Column:
    return F.replace(_col(c), F.lit("."), F.lit(""))


def strip_spaces(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), OUTER_SPACES, "")


def clean(c: Column | str) -> Column:
    return strip_spaces(nodot(c))


def fold(c: Column | str) -> Column:
    return F.lower(clean(c))


def strip_white(c: Column | str) -> Column:
    """Without leading and trailing white space of any kind, tabs and line breaks included."""
    return F.regexp_replace(_col(c), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def split_list(c: Column | str) -> Column:
    return F.split(_col(c), ",", -1)
