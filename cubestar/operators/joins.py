"""Joins of the fact table with its dimensions.

Dimensions are small next to the fact table, but population cohorts and
municipalities grow with the data. No side is forced: the planner broadcasts a
side whose size in bytes is under its limit and shuffles both otherwise, and AQE
may still switch once it has measured the real sizes. Building a query starts no
job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def member_keys(dim: DataFrame, fact_key: str, predicate: Column | None = None) -> DataFrame:
    """Keys of a dimension (optionally of the members matching ``predicate``), named as
    the fact's foreign key column. They feed semi joins, where a repeated key changes
    nothing, so they are not de-duplicated (which would cost a shuffle)."""
    d = dim if predicate is None else dim.where(predicate)
    return d.select(F.col("key").alias(fact_key))


def keep_members(fact: DataFrame, dim: DataFrame, fact_key: str,
                 predicate: Column | None = None) -> DataFrame:
    """Fact rows whose key is a member of ``dim`` (matching ``predicate``): a semi join."""
    return fact.join(member_keys(dim, fact_key, predicate), fact_key, "left_semi")


def attach_title(df: DataFrame, dim: DataFrame, fact_key: str, alias: str,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """Inner join with a dimension, adding its title as ``alias``.

    Rows whose key is not a member are dropped, as in an inner star join.
    ``extra`` adds further columns computed on the dimension side (flags).
    """
    cols = [F.col("key").alias(fact_key), F.col("title").alias(alias)]
    for name, expr in (extra or {}).items():
        cols.append(expr.alias(name))
    return df.join(dim.select(*cols), fact_key, "inner")
