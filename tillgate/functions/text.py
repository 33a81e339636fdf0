"""Column expressions for text matching and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    right,
    sha2,
    to_json,
    translate,
    trim,
    try_reflect,
    when,
)

from tillgate.functions import ColumnOrName, column


def contains_ci(text: ColumnOrName, *substrings: str) -> Column:
    """Check for any of the substrings, ignoring case (including Cyrillic); false for null text."""
    pattern = "(?iu)" + "|".join(rf"\Q{substring}\E" for substring in substrings)
    return coalesce(column(text).rlike(pattern), lit(False))


def null_if_invalid_regex(pattern: ColumnOrName) -> Column:
    """Return the regex pattern, or null if it does not compile and would fail a job."""
    return try_reflect(lit("java.util.regex.Pattern"), lit("compile"), column(pattern))


def coalesce_text(text: ColumnOrName, default: str) -> Column:
    return coalesce(text, lit(default))


def null_if_empty(text: ColumnOrName) -> Column:
    return when(column(text) != "", column(text))


def folded(text: ColumnOrName) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def normalize_name(text: ColumnOrName) -> Column:
    """Normalize a personal name for matching; users often type 'е' instead of 'ё'."""
    return translate(folded(text), "ё", "е")


def normalize_phone(phone: ColumnOrName) -> Column:
    """Return the 10-digit national number; null if too short or a placeholder like 0000000000."""
    digits = right(regexp_replace(phone, "[^0-9]", ""), lit(10))
    return null_if_empty(regexp_extract(digits, r"^(?!(.)\1{9})[0-9]{10}", 0))


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address; return null if it has no '@'."""
    return when(column(email).contains("@"), folded(email))


def hash_columns(*col_names: str) -> Column:
    """Return a deterministic SHA-256 hex digest of each row's values in the given columns."""
    return sha2(to_json(array(*(col(name).cast("string") for name in col_names))), 256)
