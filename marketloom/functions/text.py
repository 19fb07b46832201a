"""String expressions for labels and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LABEL = "Not Available"
HEADER_STRIP_CHARS = " %"


def truncate_text(text: Column, length: int) -> Column:
    """Truncate text to `length` code points to fit a fixed-width table cell."""
    return F.substring(text, 1, length)


def fill_label(text: Column, label: str = MISSING_LABEL) -> Column:
    """Replace null text with `label`."""
    return F.coalesce(text, F.lit(label))


def normalize_header(text: Column) -> Column:
    """Normalize a provider field name to a column name, e.g. "% Out" becomes "Out"."""
    return F.translate(text, HEADER_STRIP_CHARS, "")
