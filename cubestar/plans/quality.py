"""Data-quality checks on delivered fact lines, metadata members and the stored star.

Checks return reports as DataFrames (counts of violations, or the offending
rows) rather than raising, so a load job can decide what to do with them.
Membership tests are joins of the six key columns with the stored sets of member keys;
the planner broadcasts those that are small enough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from cubestar.functions import sql
from cubestar.functions.text import trim_ws
from cubestar.functions.text import surrogate_key
from cubestar.operators.clean import TRIMMED, clean_fact_lines, key_too_long, overflows, with_trimmed
from cubestar.plans.dimensions import cleaned_members, current_members, stored_members
from cubestar.session import run_folder, stored
from cubestar.sources.tables import Sources
from cubestar.spec import (
    DIM_TABLES, DIMENSIONS, FACT_STORE, KEY_COLUMNS, KEY_MAX_CHARS, MEASURES, RAW_COLUMNS, SECTIONS, TITLE_MAX_CHARS,
)


FILE = ("file_name",)


def all_members(meta_files: DataFrame, dims: dict[str, DataFrame], current: DataFrame | None = None) -> DataFrame:
    """(dimension, key) of every stored member and every current metadata member.

    The set is small (one row per member) and feeds six joins, so it is
    computed once and stored as Parquet, whose size the planner knows. ``current`` passes the current members
    when the caller has them already.
    """
    before = stored_members(dims).select("dimension", "key")
    batch = (current if current is not None else current_members(meta_files)).select("dimension", "key")
    folder = run_folder(before.sparkSession, "members")
    before.unionByName(batch).distinct().write.partitionBy("dimension").parquet(folder)
    return before.sparkSession.read.schema("key string, dimension string").parquet(folder).select("dimension", "key")


def _known_flags(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``_known_<section>`` per key column: true when the trimmed key is a member.

    The members are a stored table, so the planner knows the size of each of the six sets
    and decides for each whether to broadcast it.
    """
    out = lines
    for d in DIMENSIONS:
        keys = members.where(F.col("dimension") == d.table).select(
            F.col("key").alias(f"_k_{d.section}"), F.lit(True).alias(f"_known_{d.section}"))
        out = out.join(keys, F.col(TRIMMED + d.section) == F.col(f"_k_{d.section}"), "left")
        out = out.drop(f"_k_{d.section}")
    return out


def line_problems(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Every line with flags null_key, unknown_key, long_key and overflow."""
    flagged = _known_flags(with_trimmed(lines, SECTIONS), members)
    null_key = F.lit(False)
    unknown = F.lit(False)
    long_key = F.lit(False)
    for d in DIMENSIONS:
        k = F.col(TRIMMED + d.section)
        null_key = null_key | k.isNull()
        unknown = unknown | (k.isNotNull() & F.col(f"_known_{d.section}").isNull())
        long_key = long_key | key_too_long(k)
    overflow = F.lit(False)
    for m in MEASURES:
        overflow = overflow | overflows(m, F.col(m.raw))
    return flagged.select(*lines.columns, null_key.alias("null_key"), unknown.alias("unknown_key"),
                          long_key.alias("long_key"), overflow.alias("overflow"))


def file_verdicts(lines: DataFrame, members: DataFrame) -> DataFrame:
    """One row per delivered file: line counts per problem and whether it may load."""
    return verdicts_of(line_problems(lines, members))


def verdicts_of(p: DataFrame, by: tuple[str, ...] = FILE) -> DataFrame:
    """Verdicts from lines already flagged by ``line_problems``: per file, or per ``by``."""

    def n(c):
        return F.sum(F.col(c).cast("long"))

    g = p.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"), n("null_key").alias("null_key_lines"),
                                   n("unknown_key").alias("unknown_key_lines"),
                                   n("long_key").alias("long_key_lines"), n("overflow").alias("overflow_lines"))
    valid = ((F.col("null_key_lines") == 0) & (F.col("unknown_key_lines") == 0)
             & (F.col("long_key_lines") == 0) & (F.col("overflow_lines") == 0))
    return g.withColumn("valid", valid)


def fact_file_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each delivered fact file may load: six known keys and storable values per line."""
    s = Sources(spark, base_dir)
    return file_verdicts(s.fact_lines, all_members(s.meta_files, s.dims()))


def valid_lines(lines: DataFrame, verdicts: DataFrame, by: tuple[str, ...] = FILE) -> DataFrame:
    """Lines of files whose verdict is valid.

    There is one verdict per file, but the planner guesses their size from that of the lines and
    would shuffle every line by its file, so they are broadcast.
    """
    return lines.join(F.broadcast(verdicts.where(F.col("valid")).select(*by)), [*by], "left_semi")


def count_valid(verdicts: DataFrame) -> int:
    """How many lines the valid files have."""
    return verdicts.where(F.col("valid")).agg(F.sum("lines")).first()[0] or 0


def quarantined_lines(lines: DataFrame, members: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Every line of every invalid file, unchanged, with the reasons found on that line."""
    # Verdicts are stored first, so the lines are read twice: to judge files, and to fetch the bad ones.
    verdicts = verdicts if verdicts is not None else stored(file_verdicts(lines, members), "file_verdicts")
    bad = verdicts.where(~F.col("valid")).select("file_name")
    return _with_reasons(line_problems(lines.join(bad, "file_name", "left_semi"), members))


def quarantine_of(p: DataFrame, verdicts: DataFrame, by: tuple[str, ...] = FILE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Quarantined lines from lines already flagged by ``line_problems``."""
    bad = F.broadcast(verdicts.where(~F.col("valid")).select(*by))  # one row per file, as in valid_lines
    return _with_reasons(p.join(bad, [*by], "left_semi"), keep)


def _with_reasons(p: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.col("null_key"), F.lit("null_key")), F.when(F.col("unknown_key"), F.lit("unknown_key")),
        F.when(F.col("long_key"), F.lit("key_too_long")), F.when(F.col("overflow"), F.lit("measure_overflow")))))
    return p.select("line_id", "file_name", "line_no", *RAW_COLUMNS, reasons.alias("reasons"), *keep)


def fact_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside all lines of fact files that failed validation, in a quarantine table."""
    s = Sources(spark, base_dir)
    q = quarantined_lines(s.fact_lines, all_members(s.meta_files, s.dims()))
    path = run_folder(spark, "quarantine")
    q.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def orphan_keys(lines: DataFrame, members: DataFrame) -> DataFrame:
    """(key column, trimmed key) pairs with no member, with their line and file counts.

    Lines are counted per key and file before the join, so it sees no single lines.
    """
    long = lines.select("file_name", F.explode(F.array(*[
        F.struct(F.lit(d.section).alias("key_column"), F.lit(d.table).alias("dimension"),
                 trim_ws(F.col(d.section)).alias("key")) for d in DIMENSIONS])).alias("k"))
    used = long.select("file_name", "k.*").where(F.col("key").isNotNull()).groupBy(
        "key_column", "dimension", "key", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    orphans = used.join(members, ["dimension", "key"], "left_anti")
    return orphans.groupBy("key_column", "key").agg(F.sum("lines").alias("lines"), F.count("file_name").alias("files"))


def fact_orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys that match no member of their dimension, with line and file counts."""
    s = Sources(spark, base_dir)
    return orphan_keys(s.fact_lines, all_members(s.meta_files, s.dims()))


def _null_counts(df: DataFrame, columns: dict[tuple[str, str], Column]) -> DataFrame:
    """Rows (table_name, column_name, violations): how often each condition holds, in one pass."""
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.count_if(is_null).alias("violations")) for (table, column), is_null in columns.items()]
    return df.agg(F.array(*rows).alias("r")).select(F.inline("r"))


def required_values(meta_files: DataFrame, lines: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Null counts in every required column of cleaned members and cleaned fact lines."""
    members = _null_counts(cleaned_members(meta_files), {
        (table, c): (F.col("dimension") == table) & F.col(c).isNull() for table in DIM_TABLES for c in ("key", "title")})
    fact = _null_counts(clean_fact_lines(lines, run_ts), {
        ("fact", c): F.col(c).isNull() for c in ("fact_id", *KEY_COLUMNS, "ingested_at")})
    return members.unionByName(fact)


def required_values_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in required columns of cleaned dimension members and fact lines, before any load."""
    s = Sources(spark, base_dir)
    return required_values(s.meta_files, s.fact_lines)


MEMBER_LIMITS = (("key", KEY_MAX_CHARS), ("title", TITLE_MAX_CHARS))


def member_lengths(members: DataFrame) -> DataFrame:
    """Longest value, and number of values too long for storage, per dimension and stored column.

    All figures come from one pass; a dimension without members has its rows too.
    """
    def figures(table: str, column: str, limit: int) -> Column:
        length = F.when(F.col("dimension") == table, F.char_length(column))
        return F.struct(F.lit(table).alias("dimension"), F.lit(column).alias("column_name"), F.lit(limit).alias("max_length"),
                        F.max(length).alias("longest"), F.count_if(length > limit).alias("too_long"))

    rows = [figures(table, column, limit) for table in DIM_TABLES for column, limit in MEMBER_LIMITS]
    return members.agg(F.array(*rows).alias("r")).select(F.inline("r"))


def member_storage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every dimension key and title fits its stored column."""
    return member_lengths(current_members(Sources(spark, base_dir).meta_files))


MEMBER_STORAGE_CHECK_SQL = """
SELECT d.dimension, l.column_name, l.max_length,
       CAST(max(CASE l.column_name WHEN 'key' THEN length(m.key) ELSE length(m.title) END) AS INTEGER) AS longest,
       count(*) FILTER (CASE l.column_name WHEN 'key' THEN length(m.key) ELSE length(m.title) END > l.max_length) AS too_long
FROM (VALUES {tables}) d(dimension) CROSS JOIN (VALUES ('key', {key}), ('title', {title})) l(column_name, max_length)
LEFT JOIN members m ON m.dimension = d.dimension
GROUP BY ALL
""".format(tables=", ".join(f"('{t}')" for t in DIM_TABLES), key=KEY_MAX_CHARS, title=TITLE_MAX_CHARS)


def star_integrity(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Unique keys, required values and resolving foreign keys of the stored star."""
    parts = []
    for table, dim in dims.items():
        dup = dim.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        dup = dup.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
        nulls = dim.agg(F.coalesce(F.sum(F.col("key").isNull().cast("long")), F.lit(0)).alias("k"),
                        F.coalesce(F.sum(F.col("title").isNull().cast("long")), F.lit(0)).alias("t"))
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit("key_unique").alias("rule"),
                                F.col("v").cast("long").alias("violations")))
        parts.append(nulls.select(F.lit(table).alias("table_name"), F.lit("key_not_null").alias("rule"),
                                  F.col("k").cast("long").alias("violations")))
        parts.append(nulls.select(F.lit(table).alias("table_name"), F.lit("title_not_null").alias("rule"),
                                  F.col("t").cast("long").alias("violations")))
    dup = fact.where(F.col("fact_id").isNotNull()).groupBy("fact_id").agg(F.count(F.lit(1)).alias("n"))
    dup = dup.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
    parts.append(dup.select(F.lit(FACT_STORE).alias("table_name"), F.lit("fact_id_unique").alias("rule"),
                            F.col("v").cast("long").alias("violations")))
    flagged = fact
    for d in DIMENSIONS:
        keys = dims[d.table].select(F.col("key").alias(d.fact_key), F.lit(True).alias(f"_in_{d.fact_key}"))
        flagged = flagged.join(keys.distinct(), d.fact_key, "left")
    counts = {"fact_id_not_null": F.col("fact_id").isNull(),
              "fact_id_matches_keys": ~F.coalesce(
                  F.col("fact_id") == surrogate_key(*[F.col(k) for k in KEY_COLUMNS]), F.lit(False))}
    for k in KEY_COLUMNS:
        counts[f"references_{k}"] = F.col(k).isNull() | F.col(f"_in_{k}").isNull()
    agg = flagged.agg(*[F.coalesce(F.sum(c.cast("long")), F.lit(0)).alias(n) for n, c in counts.items()])
    parts.append(agg.select(F.explode(F.array(*[
        F.struct(F.lit(FACT_STORE).alias("table_name"), F.lit(n).alias("rule"),
                 F.col(n).cast("long").alias("violations")) for n in counts])).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_star_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique keys, required values and resolving fact keys of the stored star."""
    s = Sources(spark, base_dir)
    return star_integrity(s.fact_store, s.dims())


# Required stored columns and their types, in Spark's simple type names.
DIM_SCHEMA = (("key", "string"), ("title", "string"), ("description", "string"), ("ingested_at", "timestamp"))
FACT_SCHEMA = (("fact_id", "string"),) + tuple((k, "string") for k in KEY_COLUMNS) + tuple(
    (m.name, m.decimal_type) for m in MEASURES) + (("ingested_at", "timestamp"),)

SCHEMA_REPORT = StructType([StructField("table_name", StringType()), StructField("column_name", StringType()),
                            StructField("expected_type", StringType()), StructField("actual_type", StringType())])


def schema_problems(tables: dict[str, DataFrame]) -> list[tuple[str, str, str, str | None]]:
    """Required columns that are missing or of another type (names match case-insensitively)."""
    out = []
    for table, df in tables.items():
        actual = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
        required = FACT_SCHEMA if table == FACT_STORE else DIM_SCHEMA
        for col, typ in required:
            got = actual.get(col.lower())
            if got != typ:
                out.append((table, col, typ, got))
    return out


def star_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns of the stored tables that are missing or have another type."""
    s = Sources(spark, base_dir)
    tables = {FACT_STORE: s.fact_store, **s.dims()}
    # Only the schemas are read (file footers); the report has a row per problem.
    return spark.createDataFrame(schema_problems(tables), SCHEMA_REPORT)


def unused_members(fact: DataFrame, lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Stored members that no stored fact and no delivered line refers to."""
    stored_used = fact.select(F.explode(F.array(*[
        F.struct(F.lit(d.table).alias("dimension"), F.col(d.fact_key).alias("key")) for d in DIMENSIONS]))
        .alias("u")).select("u.*")
    line_used = lines.select(F.explode(F.array(*[
        F.struct(F.lit(d.table).alias("dimension"), trim_ws(F.col(d.section)).alias("key")) for d in DIMENSIONS]))
        .alias("u")).select("u.*")
    used = stored_used.unionByName(line_used).where(F.col("key").isNotNull()).distinct()
    members = stored_members(dims).select("dimension", "key", "title")
    return members.join(used, ["dimension", "key"], "left_anti")


def unused_dimension_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension members that no stored fact and no delivered fact line refers to."""
    s = Sources(spark, base_dir)
    return unused_members(s.fact_store, s.fact_lines, s.dims())


def run_counts(meta_files: DataFrame, lines: DataFrame, dims: dict[str, DataFrame],
               members: DataFrame | None = None, verdicts: DataFrame | None = None) -> DataFrame:
    """Rows a load submits per table (not rows changed), and the dimension total.

    ``members`` (current metadata members) and ``verdicts`` (per-file checks)
    may be passed in when the caller has them already.
    """
    members = members if members is not None else current_members(meta_files)
    per_dim = members.groupBy("dimension").agg(F.count(F.lit(1)).alias("rows"))
    names = members.sparkSession.createDataFrame([(t,) for t in DIM_TABLES], "table_name string")
    dim_rows = names.join(F.broadcast(per_dim), names.table_name == per_dim.dimension, "left").select(
        "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    if verdicts is None:
        verdicts = file_verdicts(lines, all_members(meta_files, dims))
    fact_rows = verdicts.where(F.col("valid")).agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("rows")).select(
        F.lit("fact").alias("table_name"), F.col("rows").cast("long"))
    total = dim_rows.agg(F.sum("rows").alias("rows")).select(
        F.lit("dimensions_total").alias("table_name"), F.col("rows").cast("long"))
    return dim_rows.unionByName(fact_rows).unionByName(total)


def load_run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows a load run submits per table and in total for the dimensions."""
    s = Sources(spark, base_dir)
    return run_counts(s.meta_files, s.fact_lines, s.dims())


STORED_STAR_INTEGRITY_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, 'key_unique' AS rule,
           CAST(count(key) - count(DISTINCT key) AS BIGINT) AS violations FROM {t}
         UNION ALL SELECT '{t}', 'key_not_null', CAST(count(*) - count(key) AS BIGINT) FROM {t}
         UNION ALL SELECT '{t}', 'title_not_null', CAST(count(*) - count(title) AS BIGINT) FROM {t}"""
     for t in DIM_TABLES]
    + [f"""SELECT 'fact_store', 'fact_id_unique', CAST(count(fact_id) - count(DISTINCT fact_id) AS BIGINT)
           FROM fact_store""",
       "SELECT 'fact_store', 'fact_id_not_null', CAST(count(*) - count(fact_id) AS BIGINT) FROM fact_store",
       f"""SELECT 'fact_store', 'fact_id_matches_keys', CAST(count(*) AS BIGINT) FROM fact_store
           WHERE fact_id IS NULL OR fact_id <> md5(concat_ws('|', {", ".join(f"coalesce({k}, 'nan')"
                                                                               for k in KEY_COLUMNS)}))"""]
    + [f"""SELECT 'fact_store', 'references_{d.fact_key}', CAST(count(*) AS BIGINT) FROM fact_store f
           WHERE f.{d.fact_key} IS NULL OR f.{d.fact_key} NOT IN (SELECT key FROM {d.table} WHERE key IS NOT NULL)"""
       for d in DIMENSIONS])

UNUSED_DIMENSION_MEMBERS_SQL = " UNION ALL ".join(
    f"""SELECT '{d.table}' AS dimension, key, title FROM {d.table}
        WHERE key NOT IN (SELECT {d.fact_key} FROM fact_store WHERE {d.fact_key} IS NOT NULL)
          AND key NOT IN (SELECT k FROM (SELECT {sql.trim(d.section)} AS k FROM fact_lines) WHERE k IS NOT NULL)"""
    for d in DIMENSIONS)
