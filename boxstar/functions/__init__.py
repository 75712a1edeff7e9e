"""Column expressions shared by the operators."""

from boxstar.functions.text import clean, fold, nodot, split_list, strip_spaces
from boxstar.functions.values import is_valid_id, utc_date

__all__ = ["clean", "fold", "nodot", "split_list", "strip_spaces",
           "is_valid_id", "utc_date"]
