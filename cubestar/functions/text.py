"""Column expressions for cleaning text: trimming, null tokens, numbers, keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cubestar.spec import FACT_ID_SEPARATOR, NULL_KEY_TEXT

# Code points that count as whitespace when trimming: the Unicode White_Space
# characters plus the four ASCII information separators (0x1c-0x1f).
WHITESPACE_CODEPOINTS: tuple[int, ...] = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0,
    0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007,
    0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

WHITESPACE = "".join(chr(cp) for cp in WHITESPACE_CODEPOINTS)

# A number as written in the fact files: optional sign, digits with an optional
# point and fraction (or a point and fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The way nearly all figures are written. Such a number fits every measure column, also rounded.
SHORT_NUMBER = r"\A-?[0-9]{1,7}(\.[0-9]{1,9})?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Texts that mean "no value" in a cleaned dimension member.
DIMENSION_NULL_TOKENS = ("", "nan", "None")

# Suppressed figure marker of the publisher.
SUPPRESSED = "."


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing whitespace of any Unicode kind; null stays null.

    ``btrim`` with the set of whitespace characters does this without a regular
    expression, which is several times cheaper per value.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITESPACE))


def null_if_in(c: Column, tokens: tuple[str, ...]) -> Column:
    """Null where the text is one of ``tokens``."""
    return F.when(~c.isin(*tokens), c)


def parse_number(c: Column | str) -> Column:
    """The double a trimmed text spells, or null for anything else ('.', NaN, inf, 1,5)."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def exact_decimal(t: Column) -> Column:
    """The decimal that a text of ``NUMBER_PATTERN`` spells; null beyond 20 digits before the point.

    Fraction digits after the 18th are cut, not rounded away, so that rounding the result to
    fewer places rounds the number once.
    """
    return F.regexp_replace(t, r"(\.[0-9]{18})[0-9]+", "$1").try_cast("decimal(38,18)")


def parse_decimal(c: Column | str) -> Column:
    """The exact decimal that a number spells, null for anything else."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), exact_decimal(t))


def surrogate_key(*keys: Column) -> Column:
    """Lower-case hex MD5 of the keys joined by '|', a null key written as 'nan'."""
    parts = [F.coalesce(k, F.lit(NULL_KEY_TEXT)) for k in keys]
    return F.md5(F.concat_ws(FACT_ID_SEPARATOR, *parts))


def contains_any(c: Column, words: tuple[str, ...]) -> Column:
    """Case-insensitive substring match of ``c`` against any of ``words``."""
    low = F.lower(c)
    out = F.lit(False)
    for w in words:
        out = out | low.contains(w.lower())
    return out
