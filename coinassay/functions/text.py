"""String helpers with locale-independent case conversion and matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default collation converts case using the JVM locale, so "i" may become a dotted "İ".
_ROOT_LOCALE = "UNICODE"


def normalize_symbol(symbol: Column) -> Column:
    """Uppercase a ticker using full Unicode case mapping. Null becomes an empty string."""
    return F.upper(F.collate(F.coalesce(symbol, F.lit("")), _ROOT_LOCALE)).cast(
        "string"
    )


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a display name for comparison."""
    return F.lower(F.collate(F.trim(name), _ROOT_LOCALE)).cast("string")


def matches(text: Column, pattern: str, literal: bool = False) -> Column:
    """Return whether `text` contains a case-insensitive regex match. Null text never matches.

    If `literal` is set, the pattern is escaped and matched as a plain substring.
    """
    if literal:
        pattern = r"\Q" + pattern.replace(r"\E", r"\E\\E\Q") + r"\E"
    # Java regex flags: CASE_INSENSITIVE, UNIX_LINES, UNICODE_CHARACTER_CLASS (implies UNICODE_CASE).
    return text.isNotNull() & text.rlike("(?idU)" + pattern)


def sql_string_literal(text: str) -> str:
    """Quote a string as a Spark SQL literal, for clauses that do not accept bind parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
