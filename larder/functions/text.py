"""Unicode-aware text cleaning. Spark's ``trim`` removes only ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including tabs, non-breaking spaces and full-width spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def fold_case(text: Column | str) -> Column:
    """Lowercase each character independently, so a substring folds the same way as it does in the full string.

    ``lower`` alone picks the form of sigma by its position in the word and expands a dotted I to two characters.
    """
    return F.lower(F.translate(text, "İΣς", "iσσ"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sql_text(text: str) -> str:
    """Build a SQL string literal where parameters are unsupported. Preserves quotes, backslashes and ``${...}``."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
