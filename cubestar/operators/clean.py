"""Cleaning of raw fact lines and raw dimension members (row-wise, no shuffle)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubestar.functions.text import (
    DIMENSION_NULL_TOKENS, NUMBER_PATTERN, SHORT_NUMBER, exact_decimal, null_if_in, parse_decimal, surrogate_key, trim_ws,
)
from cubestar.spec import DIMENSIONS, KEY_COLUMNS, KEY_MAX_CHARS, MEASURES, SECTION_TO_TABLE

# Order of a delivery: the last line by these columns is the current one.
DELIVERY_ORDER = ("received_at", "file_name", "line_no")
# The same as one column of a stored fact: the line that its figures come from.
SOURCE = "_source"


def run_timestamp(run_ts: dt.datetime | None = None) -> dt.datetime:
    """One audit time per run (UTC); pass a value to make a run reproducible."""
    return run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


TRIMMED = "_t_"  # prefix of the trimmed copy of a raw column


def with_trimmed(lines: DataFrame, columns: tuple[str, ...] = tuple(d.section for d in DIMENSIONS)
                 + tuple(m.raw for m in MEASURES)) -> DataFrame:
    """Add a trimmed copy ``_t_<name>`` of each raw column, computed once.

    Later checks refer to these columns instead of repeating the trim, which
    keeps the generated code small.
    """
    return lines.select("*", *[trim_ws(F.col(c)).alias(TRIMMED + c) for c in columns])


def number_of(trimmed: Column) -> Column:
    """The double an already trimmed text spells, or null."""
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def exact_of(trimmed: Column) -> Column:
    """The exact decimal an already trimmed text spells, or null."""
    return F.when(trimmed.rlike(NUMBER_PATTERN), exact_decimal(trimmed))


def trimmed_keys(lines: DataFrame) -> list[Column]:
    """The six raw key columns, trimmed, under their stored names."""
    return [trim_ws(F.col(d.section)).alias(d.fact_key) for d in DIMENSIONS]


def fact_id_of_raw() -> Column:
    """Surrogate key of a raw line from its six trimmed keys."""
    return surrogate_key(*[trim_ws(F.col(d.section)) for d in DIMENSIONS])


def clean_fact_lines(lines: DataFrame, run_ts: dt.datetime | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw fact lines in the stored fact shape, one row per line.

    Keys are trimmed of Unicode whitespace, measures parsed as numbers (anything
    that is not a plain number is null), ``fact_id`` is the MD5 of the trimmed
    keys and ``ingested_at`` is the run's time. ``keep`` carries source columns
    through (for example the delivery order).
    """
    ts = run_timestamp(run_ts)
    t = with_trimmed(lines)
    keys = [F.col(TRIMMED + d.section) for d in DIMENSIONS]
    cols = [F.col("line_id"), surrogate_key(*keys).alias("fact_id")]
    cols += [k.alias(d.fact_key) for k, d in zip(keys, DIMENSIONS)]
    cols += [number_of(F.col(TRIMMED + m.raw)).alias(m.name) for m in MEASURES]
    cols.append(F.lit(ts).cast("timestamp").alias("ingested_at"))
    cols += [F.col(c) for c in keep]
    return t.select(*cols)


def stored_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw fact lines with their stored keys and measures, and in ``_source`` where they come from.

    Measures are the exact numbers that the text spells, rounded half up into their stored
    types. Of several lines of a cell, the one with the greatest ``_source`` was delivered last.
    """
    return lines.select(fact_id_of_raw().alias("fact_id"), *trimmed_keys(lines),
                        *[measure_of_raw(m).alias(m.name) for m in MEASURES],
                        F.struct(*DELIVERY_ORDER).alias(SOURCE), *keep)


def all_keys_present() -> Column:
    out = F.lit(True)
    for k in KEY_COLUMNS:
        out = out & F.col(k).isNotNull()
    return out


def stored_measure(m, source: Column) -> Column:
    """A parsed measure rounded half up into its stored decimal type (null if it overflows)."""
    return F.round(source, 2).try_cast(m.decimal_type)


def measure_of_raw(m) -> Column:
    """The stored measure of a raw line: the number its text spells, rounded once.

    A short number is cast as it stands, which rounds it the same way; other text is parsed with care.
    """
    raw = F.col(m.raw)
    return F.when(raw.rlike(SHORT_NUMBER), raw.try_cast(m.decimal_type)).otherwise(stored_measure(m, parse_decimal(raw)))


def overflows(m, raw: Column, trimmed: Column | None = None) -> Column:
    """True when a number, rounded half up to 2 places, needs more digits than its
    stored decimal type; false for null and for text that is not a number.
    ``trimmed`` is the already trimmed text, when the caller has it."""
    t = trimmed if trimmed is not None else trim_ws(raw)
    # A narrow literal type keeps the comparison at scale 2 (a wide one would round it away).
    limit = F.lit(10 ** (m.precision - 2)).cast("decimal(20,0)")
    exact = exact_of(t)
    too_big = exact.isNull() | (F.abs(F.round(exact, 2)) >= limit)
    return F.when(raw.rlike(SHORT_NUMBER), F.lit(False)).otherwise(
        F.coalesce(t.rlike(NUMBER_PATTERN) & too_big, F.lit(False)))


def key_too_long(key: Column) -> Column:
    return F.coalesce(F.char_length(key) > KEY_MAX_CHARS, F.lit(False))


def clean_member_text(c: Column) -> Column:
    """Trim a member field; empty, 'nan' and 'None' become null."""
    return null_if_in(trim_ws(c), DIMENSION_NULL_TOKENS)


def section_to_table(section: Column) -> Column:
    """Dimension table name of a metadata section name."""
    m = F.create_map(*[x for s, t in SECTION_TO_TABLE.items() for x in (F.lit(s), F.lit(t))])
    return m[section]
