"""Text helpers as Column expressions: trimming, header names, strict numbers, answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Thousands separators, words, nan and inf fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
YES_WORDS = ("y", "yes")
NO_WORDS = ("n", "no")


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_header_name(c: Column) -> Column:
    """Header clean-up: trim outer white space, then every space and '/' become '_'."""
    return F.regexp_replace(trim_space(c), r"[ /]", "_")


def clean_header_name_py(name: str) -> str:
    return name.strip().replace(" ", "_").replace("/", "_")


def strict_number(c: Column) -> Column:
    """Parse trimmed text as a plain decimal number; anything else, or one too large for a double, gives null."""
    t = trim_space(c)
    number = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def answer_key(c: Column) -> Column:
    return F.lower(trim_space(c))


def means_yes(c: Column) -> Column:
    """True only for y / yes in any case and padding; null and junk mean no."""
    return F.coalesce(answer_key(c).isin(*YES_WORDS), F.lit(False))


def answer_valid(c: Column) -> Column:
    """Null, y, yes, n or no (any case and padding) are valid answers."""
    return c.isNull() | answer_key(c).isin(*YES_WORDS, *NO_WORDS)
