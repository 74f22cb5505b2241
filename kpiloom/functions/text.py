"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that stand for a missing event type after cleaning.
MISSING_TYPE_PLACEHOLDERS = ("none", "nan", "null")


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing ASCII spaces (U+0020) only; tabs and no-break spaces stay."""
    return F.btrim(col, F.lit(" "))


def clean_event_type(col: Column) -> Column:
    """Lower-case, strip ASCII spaces, and turn an empty result into NULL."""
    return F.nullif(strip_spaces(F.lower(col)), F.lit(""))


def is_usable_type(cleaned: Column) -> Column:
    """True when a cleaned event type is present and not a placeholder (never NULL)."""
    return F.coalesce(cleaned.isNotNull() & ~cleaned.isin(*MISSING_TYPE_PLACEHOLDERS),
                      F.lit(False))
