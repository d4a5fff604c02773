"""Text expressions: names, missing-value tokens and numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Nothing else: no "1d", "NaN",
# thousands separators or currency marks.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Tokens a listing export uses for a missing field, matched exactly.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null", "NaN", "None", "-nan"]

# Characters stripped from sale prices before reading them as numbers:
# rupee sign, dollar sign, comma, double quote and any white space.
PRICE_JUNK_PATTERN = r'(?U)[₹$,"\s]'

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def parse_number(c: Column | str) -> Column:
    """Read text as a double when it is a plain decimal number, else null."""
    text = col_of(c).cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def coerce_number(c: Column | str, default: float = 0.0) -> Column:
    """Trimmed text read as a number; unreadable or null gives ``default``."""
    return F.coalesce(parse_number(strip_space(c)), F.lit(float(default)))


def clean_price(c: Column | str) -> Column:
    """Sale price with currency marks removed, read as a number or null."""
    stripped = F.regexp_replace(col_of(c).cast("string"), PRICE_JUNK_PATTERN, "")
    return parse_number(stripped)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name as stored; null if either is null."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def null_if_missing(c: Column | str, tokens: list[str] | None = None) -> Column:
    """Null when the text equals one of the missing-value tokens."""
    c = col_of(c)
    return F.when(~c.isin(tokens if tokens is not None else MISSING_TOKENS), c)


def normalize_name(c: Column | str) -> Column:
    """Header name trimmed of outer white space and lower-cased."""
    return F.lower(strip_space(c))
