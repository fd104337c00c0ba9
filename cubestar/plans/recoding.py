"""Moving the star's history to new region keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubestar.functions.text import surrogate_key
from cubestar.operators.clean import SOURCE, run_timestamp
from cubestar.operators.upsert import latest_per_key
from cubestar.session import checkpoint_root, stored
from cubestar.sinks.star_store import StarStore
from cubestar.spec import DIM_COLUMNS, FACT_COLUMNS, KEY_COLUMNS

REGIONS = "dim_regions"
GAVE_WAY = "recoded_duplicates"


class InvalidRecoding(Exception):
    """The pairs do not give every old key one new key."""


def final_keys(pairs: DataFrame) -> DataFrame:
    """(old_key, new_key) with every chain of pairs followed to its end.

    Equal keys say nothing, and repeated pairs count once. A missing key, an old key with two
    new ones or a cycle raises ``InvalidRecoding``. Each round doubles the length of the links.
    """
    checkpoint_root(pairs.sparkSession)
    links = pairs.select("old_key", "new_key").distinct().where("NOT old_key <=> new_key").checkpoint()
    if not links.where("old_key IS NULL OR new_key IS NULL").isEmpty():
        raise InvalidRecoding("a pair lacks a key")
    twice = links.groupBy("old_key").count().where("count > 1").limit(5).collect()
    if twice:
        raise InvalidRecoding(f"old keys with several new keys, such as {sorted(r.old_key for r in twice)}")
    state = links
    for _ in range(links.count().bit_length()):
        onward = state.select(F.col("old_key").alias("new_key"), F.col("new_key").alias("_next"))
        state = state.join(onward, "new_key", "left").select(
            "old_key", F.coalesce("_next", "new_key").alias("new_key")).checkpoint()
    endless = state.join(links.select(F.col("old_key").alias("new_key")), "new_key", "left_semi").limit(5).collect()
    if endless:
        raise InvalidRecoding(f"keys that lead into a cycle, such as {sorted(r.old_key for r in endless)}")
    return state


def with_new_regions(regions: DataFrame, final: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """``regions`` and the new keys that it lacks, described like their smallest old region.

    Old regions stay; a new key whose old regions are all unknown has its key as title.
    """
    old = final.join(regions.withColumnRenamed("key", "old_key"), "old_key", "left")
    first = F.min(F.when(F.col("title").isNotNull(), F.struct("old_key", "title", "description"))).alias("m")
    new = old.groupBy(F.col("new_key").alias("key")).agg(first).join(regions, "key", "left_anti")
    return regions.select(*DIM_COLUMNS).unionByName(new.select(
        "key", F.coalesce("m.title", "key").alias("title"), F.col("m.description").alias("description"),
        F.lit(run_ts).cast("timestamp").alias("ingested_at")))


def recode_regions(store: StarStore, pairs: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Give every fact the new key of its region; the fact table afterwards.

    Where several facts meet in one cell, one stays whole: one that had the key before, then the
    one written last, then the one with the greatest former ``fact_id``. The others are kept in
    the side table ``recoded_duplicates``. Regions, facts and that table appear in one commit.
    Only periods with old keys are rewritten, so a second run with the same pairs changes nothing.
    """
    ts, run_id = run_timestamp(run_ts), store.new_run_id()
    final = final_keys(pairs)
    codes = final.select(F.col("old_key").alias("region_key"), "new_key")
    touched = store.read_fact().join(codes, "region_key", "left_semi").select("period_key").distinct()
    periods = sorted(r.period_key for r in touched.collect())
    regions = store.read_dim(REGIONS)
    lacking = not final.select(F.col("new_key").alias("key")).join(regions, "key", "left_anti").isEmpty()
    changes = store.stage_dims({REGIONS: with_new_regions(regions, final, ts)}, run_id) if lacking else []
    if periods:
        facts = store.read_fact(periods, source=True).join(codes, "region_key", "left")
        facts = facts.withColumns({"_stayed": F.col("new_key").isNull(), "_former": F.col("fact_id"),
                                   "region_key": F.coalesce("new_key", "region_key")}).drop("new_key")
        moved = stored(facts.withColumn("fact_id", surrogate_key(*[F.col(k) for k in KEY_COLUMNS])), "recoded_facts")
        order = ["_stayed", "ingested_at", "_former"]
        kept = stored(latest_per_key(moved, "fact_id", order, [c for c in moved.columns if c != "fact_id"]), "kept_facts")
        gave_way = moved.join(kept.select("_former"), "_former", "left_anti")
        changes += store.stage_fact(kept.select(*FACT_COLUMNS, SOURCE), periods, run_id)
        changes += store.stage_side(GAVE_WAY, gave_way.select(F.col("_former").alias("former_fact_id"), *FACT_COLUMNS), run_id)
    if changes:
        store.commit(changes, run_id)
    return store.read_fact()
