"""SQL fragments (DuckDB dialect) that state the cleaning rules of ``text``.

They let a query's result be checked against a plain SQL statement over the
same Parquet tables: the same whitespace set, number pattern and key rule.
"""

from __future__ import annotations

from cubestar.functions.text import NUMBER_PATTERN, WHITESPACE_CODEPOINTS
from cubestar.spec import DIMENSIONS, MEASURES

_WS = "[" + "".join(chr(cp) for cp in WHITESPACE_CODEPOINTS) + "]"
_NUMBER = NUMBER_PATTERN.strip("^$")


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def is_number(expr: str) -> str:
    return f"regexp_full_match({trim(expr)}, '{_NUMBER}')"


def number(expr: str) -> str:
    return f"CASE WHEN {is_number(expr)} THEN TRY_CAST({trim(expr)} AS DOUBLE) END"


def exact(expr: str) -> str:
    return f"CASE WHEN {is_number(expr)} THEN TRY_CAST({trim(expr)} AS DECIMAL(38,18)) END"


def overflow(expr: str, precision: int) -> str:
    limit = 10 ** (precision - 2)
    return (f"coalesce({is_number(expr)} AND ({exact(expr)} IS NULL OR "
            f"abs(round({exact(expr)}, 2)) >= {limit}), false)")


def fact_id(prefix: str = "") -> str:
    keys = ", ".join(f"coalesce({trim(prefix + d.section)}, 'nan')" for d in DIMENSIONS)
    return f"md5(concat_ws('|', {keys}))"


def clean_lines(table: str = "fact_lines") -> str:
    """A SELECT of the cleaned fact lines (without the audit time)."""
    keys = ", ".join(f"{trim(d.section)} AS {d.fact_key}" for d in DIMENSIONS)
    measures = ", ".join(f"{number(m.raw)} AS {m.name}" for m in MEASURES)
    return (f"SELECT line_id, {fact_id()} AS fact_id, {keys}, {measures}, "
            f"received_at, file_name, line_no FROM {table}")


def all_keys_present() -> str:
    return " AND ".join(f"{d.fact_key} IS NOT NULL" for d in DIMENSIONS)
