"""The load job: dimensions and facts from a delivery into the stored star.

Steps, in order: parse and clean the metadata members; clean and validate the
fact files; check everything before any write; write, each to a new folder, the
lines of rejected files, the six dimensions, the fact table (only the periods
the batch touches) and the run's log; make all of it visible in one commit (see
``StarStore``). So a run stopped at any point and started again ends as one
complete run, and a second run on the same input changes only ``ingested_at``. Facts that
the stopped run had finished writing are taken over if lines, verdicts and stored facts are
still the same.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestar.functions.text import trim_ws
from cubestar.operators.clean import SOURCE, run_timestamp, stored_lines
from cubestar.operators.upsert import by_cell, change_kinds, latest_per_key, upsert
from cubestar.plans.dimensions import current_members
from cubestar.plans.quality import (
    FILE, all_members, count_valid, line_problems, member_lengths, quarantine_of, run_counts, valid_lines, verdicts_of,
)
from cubestar.session import run_folder, stored
from cubestar.sinks.star_store import FACT, Change, StarStore, fact_schema
from cubestar.sources import metadata as meta
from cubestar.sources.tables import Sources
from cubestar.spec import DIM_COLUMNS, DIM_TABLES, FACT_COLUMNS, KEY_COLUMNS, MEASURE_COLUMNS, RAW_COLUMNS, SECTIONS


class LoadRejected(Exception):
    """The input failed a check that must pass before anything is written."""


class LoadStopped(Exception):
    """The run was stopped on request at a named stage (used to rehearse restarts)."""


STAGES = ("validated", "dimensions_written", "fact_written", "committed")

# A delivery is a file name together with its time of arrival: a name may come again.
DELIVERY = ("file_name", "received_at")
QUARANTINE = "quarantine"
LOAD_LOG = "_load_log"
LOAD_LOG_SCHEMA = "file_name string, received_at timestamp, valid boolean, lines bigint"
QUARANTINE_SCHEMA = ("line_id bigint, file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
                     + ", reasons array<string>, received_at timestamp")
WITHDRAWN = "_withdrawn"
WITHDRAWN_SCHEMA = "file_name string, received_at timestamp"


# ---------------------------------------------------------------------------
# Batches


def fact_batch(lines: DataFrame, verdicts: DataFrame, by: tuple[str, ...] = FILE) -> DataFrame:
    """Lines of valid files in the stored shape, the last delivered line per fact_id."""
    cells = by_cell(stored_lines(valid_lines(lines, verdicts, by)), count_valid(verdicts))
    return latest_per_key(cells, "fact_id", [SOURCE], [*KEY_COLUMNS, *MEASURE_COLUMNS, SOURCE])


@dataclass
class Delivery:
    """One delivery: metadata files and fact lines, with the checks derived from them.

    The member tables are small (one row per dimension member) and feed several
    joins and checks, so each is computed once and checkpointed. Fact lines are judged
    per file name, or per ``by``.
    """

    meta_files: DataFrame
    fact_lines: DataFrame
    stored_dims: dict[str, DataFrame]
    separator: str = meta.SEPARATOR  # of the metadata files
    by: tuple[str, ...] = FILE
    _members: DataFrame | None = None
    _all_members: DataFrame | None = None
    _flagged: DataFrame | None = None
    _verdicts: DataFrame | None = None

    def with_lines(self, lines: DataFrame, by: tuple[str, ...] | None = None) -> Delivery:
        """The same delivery with other fact lines, judged against the same members."""
        return replace(self, fact_lines=lines, by=by or self.by, _flagged=None, _verdicts=None)

    def members(self) -> DataFrame:
        if self._members is None:
            self._members = current_members(self.meta_files, self.separator).checkpoint(eager=True)
        return self._members

    def all_members(self) -> DataFrame:
        if self._all_members is None:
            self._all_members = all_members(self.meta_files, self.stored_dims, self.members())
        return self._all_members

    def flagged(self) -> DataFrame:
        """Every line with its problem flags, checked once and stored, for jobs that need the flags
        of single lines: verdicts read only the flags of it, quarantine and batch the lines of their files."""
        if self._flagged is None:
            self._flagged = stored(line_problems(self.fact_lines, self.all_members()), "flagged_lines")
        return self._flagged

    def lines(self) -> DataFrame:
        """The delivered lines, from where they are stored with their flags if they are."""
        return self.fact_lines if self._flagged is None else self._flagged

    def verdicts(self) -> DataFrame:
        """Whether each file may load. Lines are not stored for it: a copy of them all costs more
        than reading them again."""
        if self._verdicts is None:
            problems = self._flagged if self._flagged is not None else line_problems(self.fact_lines, self.all_members())
            self._verdicts = verdicts_of(problems, self.by).checkpoint(eager=True)
        return self._verdicts

    def judged(self) -> DataFrame:
        """Every (file name, time of arrival) with its verdict and number of lines."""
        files = self.lines().groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("lines"))
        return files.join(self.verdicts().select(*self.by, "valid"), [*self.by]).select(*DELIVERY, "valid", "lines")

    def quarantine(self) -> DataFrame:
        return quarantine_of(self.flagged(), self.verdicts(), self.by, keep=("received_at",))

    def valid_lines(self) -> DataFrame:
        """The delivered lines of valid files, as they came."""
        return valid_lines(self.lines().select(*self.fact_lines.columns), self.verdicts(), self.by)

    def batch(self) -> DataFrame:
        """The batch of the load.

        It is left to Spark to compute where it is used: its rows already lie by ``fact_id``
        then, as a merge with the fact table needs them, so they are shuffled only once.
        """
        return fact_batch(self.lines(), self.verdicts(), self.by)

    def periods(self) -> list[str]:
        """The periods of the batch, from one column of the lines."""
        lines = valid_lines(self.lines(), self.verdicts(), self.by)
        return batch_periods(lines.select(trim_ws(F.col("Periods")).alias("period_key")))


def not_withdrawn(store: StarStore, lines: DataFrame) -> DataFrame:
    """``lines`` without those of files that the publisher took back (a later delivery under
    the same name is another file)."""
    if not store.exists(WITHDRAWN):
        return lines
    gone = store.read_side(WITHDRAWN, WITHDRAWN_SCHEMA).groupBy("file_name").agg(F.max("received_at").alias("_upto"))
    taken_back = (lines["file_name"] == gone["file_name"]) & (lines["received_at"] <= gone["_upto"])
    return lines.join(F.broadcast(gone), taken_back, "left_anti")  # one row per file, as below


def batch_periods(batch: DataFrame) -> list[str]:
    # One value per period: a short list, fine to bring to the driver.
    return sorted(r.period_key for r in batch.select("period_key").distinct().collect())


# ---------------------------------------------------------------------------
# Upserts


def merged_dimensions(dims: dict[str, DataFrame], members: DataFrame, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """Every stored key and every batch key per dimension; batch keys take the batch values."""
    return {table: upsert(dim, members.where(F.col("dimension") == table), "key", ["title", "description"], [],
                          stamp=("ingested_at", F.lit(run_ts).cast("timestamp"))).select(*DIM_COLUMNS)
            for table, dim in dims.items()}


def merged_facts(fact: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """``fact`` with the batch's cells: a stored cell takes the batch's figures, unless its own
    come from a later delivery."""
    return upsert(fact, batch, "fact_id", [*MEASURE_COLUMNS, SOURCE], list(KEY_COLUMNS),
                  stamp=("ingested_at", F.lit(run_ts).cast("timestamp")), newer_by=SOURCE)


def stage_facts(store: StarStore, batch: DataFrame, run_ts: dt.datetime, run_id: str,
                periods: list[str] | None = None) -> list[Change]:
    """Write the periods that the batch touches; other periods are neither read nor written.

    ``periods`` names them when the caller knows them, which saves computing the batch for them.
    """
    periods = batch_periods(batch) if periods is None else periods
    if not periods and store.exists(FACT):
        return []
    return store.stage_fact(merged_facts(store.read_fact(periods, source=True), batch, run_ts), periods, run_id)


def fingerprint(df: DataFrame) -> str:
    """A short text that is equal for equal rows, in whatever order, and differs for others."""
    columns = [F.col(c) for c in df.columns]
    # Hashes pass over nulls, so where they are is hashed as well.
    row = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20,0)")
    return "-".join(str(v) for v in df.agg(F.count(F.lit(1)), F.sum(row)).first())


def stage_facts_once(store: StarStore, delivery: Delivery, run_ts: dt.datetime, run_id: str) -> list[Change]:
    """``stage_facts`` for a delivery, or what a stopped run staged from the same lines, verdicts
    and stored facts."""
    work = "/".join(fingerprint(df) for df in (delivery.flagged(), delivery.verdicts(), store.read_fact(source=True)))
    changes = store.staged(work)
    if not changes:
        changes = stage_facts(store, delivery.batch(), run_ts, run_id, delivery.periods())
        if changes:
            store.note_staged(changes, work)
    return changes


def upsert_facts(store: StarStore, batch: DataFrame, run_ts: dt.datetime, run_id: str,
                 periods: list[str] | None = None) -> list[str]:
    """Upsert the batch into the fact table; returns the periods it touched."""
    changes = stage_facts(store, batch, run_ts, run_id, periods)
    if changes:
        store.commit(changes, run_id)
    return [part for _, part, _ in changes]


def dimensions_result(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table, df in tables.items():
        d = df.select(F.lit(table).alias("dimension"), *DIM_COLUMNS)
        out = d if out is None else out.unionByName(d)
    return out


# ---------------------------------------------------------------------------
# The whole run


def check_before_load(meta_files: DataFrame, members: DataFrame) -> None:
    """Fail when a member has no title or doesn't fit its columns, or a required section is
    missing from every file."""
    if members.where(F.col("title").isNull()).limit(1).count() > 0:
        raise LoadRejected("a dimension member has no title")
    long = [f"{r.dimension}.{r.column_name}" for r in member_lengths(members).where("too_long > 0").collect()]
    if long:
        raise LoadRejected(f"members are too long for their columns: {long}")
    files = meta_files.select("file_id").distinct().count()
    missing = meta.missing_sections(meta_files, SECTIONS).groupBy("section").count()
    absent = [r.section for r in missing.where(F.col("count") >= files).collect()]
    if files == 0 or absent:
        raise LoadRejected(f"required sections missing from every file: {absent or list(SECTIONS)}")


def run_load(spark: SparkSession, delivery: Delivery, store: StarStore, run_ts: dt.datetime | None = None,
             stop_at: str | None = None, also: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run the whole load and return the fact table after it.

    ``also`` holds further side tables of the run. ``stop_at`` (one of ``STAGES``) stops the
    run there, to rehearse restarts.
    """
    def reached(stage: str) -> None:
        if stop_at == stage:
            raise LoadStopped(stage)

    ts = run_timestamp(run_ts)
    run_id = store.new_run_id()
    if store.exists(WITHDRAWN):
        delivery = delivery.with_lines(not_withdrawn(store, delivery.fact_lines))
    members = delivery.members()
    check_before_load(delivery.meta_files, members)
    delivery.flagged()  # quarantine needs the flags of single lines
    verdicts = delivery.verdicts()
    reached("validated")

    changes = store.stage_side(QUARANTINE, delivery.quarantine(), run_id)
    changes += store.stage_dims(merged_dimensions({t: store.read_dim(t) for t in DIM_TABLES}, members, ts), run_id)
    reached("dimensions_written")
    changes += stage_facts_once(store, delivery, ts, run_id)
    reached("fact_written")
    counts = run_counts(delivery.meta_files, delivery.fact_lines, delivery.stored_dims, members, verdicts)
    changes += store.stage_side("_runs", counts.withColumn("run_ts", F.lit(ts).cast("timestamp")), run_id)
    changes += store.stage_side(LOAD_LOG, delivery.judged(), run_id)
    for table, rows in (also or {}).items():
        changes += store.stage_side(table, rows, run_id)
    store.commit(changes, run_id)
    reached("committed")
    return store.read_fact()


def quarantined(store: StarStore) -> DataFrame:
    """The lines in quarantine now: those of deliveries whose last load rejected them."""
    log = store.read_side(LOAD_LOG, LOAD_LOG_SCHEMA).groupBy(*DELIVERY).agg(
        F.max(F.struct("version", "run_id", "valid")).alias("last"))
    bad = log.where(~F.col("last.valid")).select(*DELIVERY, F.col("last.run_id").alias("run_id"))
    return store.read_side(QUARANTINE, QUARANTINE_SCHEMA).join(bad, [*DELIVERY, "run_id"], "left_semi")


# ---------------------------------------------------------------------------
# Registered jobs over the given tables


def seeded_store(spark: SparkSession, s: Sources, name: str = "star") -> StarStore:
    """A new store under the checkpoint root that starts from the given stored star."""
    seed = {FACT: s.fact_store, **s.dims()}
    return StarStore(spark, run_folder(spark, name), seed)


def delivery_of(s: Sources) -> Delivery:
    return Delivery(s.meta_files, s.fact_lines, s.dims())


def dimension_upsert(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Upsert the current metadata members into the six stored dimension tables."""
    s = Sources(spark, base_dir)
    store = seeded_store(spark, s)
    run_id = store.new_run_id()
    store.commit(store.stage_dims(merged_dimensions(s.dims(), delivery_of(s).members(), run_timestamp(run_ts)), run_id), run_id)
    return dimensions_result({t: store.read_dim(t) for t in DIM_TABLES})


def fact_upsert(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Upsert cleaned lines of valid files into the stored fact table, last delivery winning."""
    s = Sources(spark, base_dir)
    store = seeded_store(spark, s)
    delivery = delivery_of(s)
    upsert_facts(store, delivery.batch(), run_timestamp(run_ts), store.new_run_id(), delivery.periods())
    return store.read_fact()


def change_summary(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch period: cells a load would insert, update or leave unchanged."""
    k = change_kinds(stored.select("fact_id", *MEASURE_COLUMNS), batch, "fact_id", list(MEASURE_COLUMNS))

    def n(kind):
        return F.sum((F.col("change") == kind).cast("long")).alias(kind)

    return k.groupBy("period_key").agg(n("inserted"), n("updated"), n("unchanged"))


def fact_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period, how a fact load would change the stored fact table."""
    s = Sources(spark, base_dir)
    return change_summary(s.fact_store, delivery_of(s).batch())


def export_by_period(fact: DataFrame, path: str, periods: list[str] | None = None) -> None:
    """Write the fact table partitioned by period; with ``periods``, replace only those."""
    out = fact if periods is None else fact.where(F.col("period_key").isin(*periods))
    (out.select(*FACT_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("period_key").parquet(path))


def fact_period_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the loaded fact table partitioned by period; rows written per period."""
    s = Sources(spark, base_dir)
    store, delivery = seeded_store(spark, s), delivery_of(s)
    export = f"{store.root}/export"
    periods = upsert_facts(store, delivery.batch(), run_timestamp(None), store.new_run_id(), delivery.periods())
    # Every period is written once: those the load left alone, then those it changed.
    export_by_period(s.fact_store.where(~F.col("period_key").isin(*periods)), export)
    export_by_period(store.read_fact(periods), export, periods)
    # The schema keeps period keys as text: '0099' must not come back as 99.
    return spark.read.schema(fact_schema()).parquet(export).groupBy("period_key").agg(F.count(F.lit(1)).alias("rows"))


def etl_load_run(spark: SparkSession, base_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The whole load job over the given delivery and stored star; the fact table after it."""
    s = Sources(spark, base_dir)
    return run_load(spark, delivery_of(s), seeded_store(spark, s), run_ts)


def etl_rerun_after_stop(spark: SparkSession, base_dir: str, stop_at: str = "fact_written") -> DataFrame:
    """A load stopped at ``stop_at`` and started again; the fact table after the restart."""
    s = Sources(spark, base_dir)
    store = seeded_store(spark, s)
    try:
        run_load(spark, delivery_of(s), store, stop_at=stop_at)
    except LoadStopped:
        pass
    return run_load(spark, delivery_of(s), store)


def incremental_load(spark: SparkSession, delivery: Delivery, store: StarStore,
                     loaded: list[tuple[str, dt.datetime]] = (), run_ts: dt.datetime | None = None) -> DataFrame:
    """Load only deliveries that neither ``loaded`` nor the store's log names, and log them.

    A file name that comes again at another time is a new delivery; each is judged by its
    own lines.
    """
    run_id = store.new_run_id()
    log = store.read_side(LOAD_LOG, LOAD_LOG_SCHEMA).select(*DELIVERY)
    if loaded:
        log = log.unionByName(spark.createDataFrame([tuple(d) for d in loaded], WITHDRAWN_SCHEMA))
    # The log has one row per delivery, but the planner doesn't know its size and would shuffle every line.
    lines = not_withdrawn(store, delivery.fact_lines).join(F.broadcast(log), [*DELIVERY], "left_anti")
    todo = delivery.with_lines(lines, DELIVERY)
    todo.flagged()  # quarantine needs the flags of single lines
    processed = stored(todo.judged(), "processed_deliveries")
    if processed.isEmpty():
        return processed
    changes = store.stage_side(QUARANTINE, todo.quarantine(), run_id)
    changes += stage_facts(store, todo.batch(), run_timestamp(run_ts), run_id, todo.periods())
    store.commit(changes + store.stage_side(LOAD_LOG, processed, run_id), run_id)
    return processed


def incremental_file_load(spark: SparkSession, base_dir: str, loaded: list[tuple[str, dt.datetime]] = ()) -> DataFrame:
    """Load the deliveries not loaded before, in one run, and record them in the load log."""
    s = Sources(spark, base_dir)
    return incremental_load(spark, delivery_of(s), seeded_store(spark, s), loaded)
