"""Taking back a delivered fact file, as if it had never come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestar.operators.clean import SOURCE, run_timestamp, stored_lines
from cubestar.operators.retract import fall_back, with_restored
from cubestar.plans.load import WITHDRAWN, Delivery, delivery_of, seeded_store, upsert_facts
from cubestar.session import stored
from cubestar.sinks.star_store import StarStore
from cubestar.sources.tables import Sources
from cubestar.spec import MEASURE_COLUMNS


def last_valid_file(delivery: Delivery) -> str | None:
    """The valid file that arrived last (the greatest name among several)."""
    last = delivery.judged().where("valid").orderBy(F.desc("received_at"), F.desc("file_name")).first()
    return last["file_name"] if last else None


def withdraw_file(store: StarStore, delivery: Delivery, file_name: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Take a file's figures out of the fact table and keep later loads from taking it again.

    Every stored fact knows the line its figures come from, so only the cells that show the
    file's figures change. Each falls back to the last of the other valid files of
    ``delivery`` that hold it, else to the row from before all deliveries, else it leaves the
    table. Returns those cells as they are afterwards, with the ``outcome`` of each. A file
    whose figures stand nowhere (unknown, rejected or already withdrawn) changes nothing.
    """
    ts, run_id = run_timestamp(run_ts), store.new_run_id()
    lost = stored(store.read_fact(source=True).where(F.col(f"{SOURCE}.file_name") == file_name), "withdrawn_cells")
    others = stored_lines(delivery.valid_lines().where(F.col("file_name") != file_name))
    restored = stored(fall_back(lost, others, store.opening_fact(), ts), "restored_cells")
    periods = sorted(r[0] for r in lost.select("period_key").distinct().collect())
    changes = []
    if periods:
        # Every fact names its file, so the lost ones are left out without a join.
        kept = store.read_fact(periods, source=True).where(~F.col(f"{SOURCE}.file_name").eqNullSafe(F.lit(file_name)))
        after = with_restored(kept, restored)
        changes += store.stage_fact(after, periods, run_id)
    arrived = delivery.fact_lines.where(F.col("file_name") == file_name).groupBy("file_name").agg(
        F.max("received_at").alias("received_at"))
    store.commit(changes + store.stage_side(WITHDRAWN, arrived, run_id), run_id)
    return restored.select("fact_id", "outcome", *MEASURE_COLUMNS)


def delivery_withdrawal(spark: SparkSession, base_dir: str, file_name: str | None = None) -> DataFrame:
    """Load all fact files, then withdraw one (the last valid one unless named): its cells
    with the figures that they have without it."""
    s = Sources(spark, base_dir)
    store, delivery = seeded_store(spark, s), delivery_of(s)
    upsert_facts(store, delivery.batch(), run_timestamp(None), store.new_run_id(), delivery.periods())
    name = file_name if file_name is not None else last_valid_file(delivery)
    if name is None:
        return s.fact_store.limit(0).select("fact_id", F.lit("").alias("outcome"), *MEASURE_COLUMNS)
    return withdraw_file(store, delivery, name)
