"""Jobs over the metadata files: sections, members, properties, history and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubestar.functions.text import trim_ws
from cubestar.operators.clean import clean_member_text, section_to_table
from cubestar.session import checkpoint_root
from cubestar.sources import metadata as meta
from cubestar.sources.tables import Sources
from cubestar.spec import SECTIONS

# ---------------------------------------------------------------------------
# Parsing


def metadata_section_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every metadata file with its section, position and header flag."""
    return meta.section_index(Sources(spark, base_dir).meta_files)


def metadata_dimension_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """One raw member row per record of the six dimension sections."""
    return meta.dimension_members(Sources(spark, base_dir).meta_files)


PROPERTY_FIELDS = (("ID", "id", "int"), ("Position", "position", "int"), ("ParentID", "parent_id", "int"),
                   ("Type", "type", None), ("Key", "key", None), ("Title", "title", None),
                   ("Description", "description", None), ("ReleasePolicy", "release_policy", None),
                   ("Datatype", "datatype", None), ("Unit", "unit", None), ("Decimals", "decimals", "int"),
                   ("Default", "default_value", None))


def _trimmed_field(name: str) -> Column:
    v = trim_ws(meta.field_by_name(F.col("fields"), F.col("header_fields"), name))
    return F.when(v != "", v)


def data_properties(meta_files: DataFrame, separator: str = meta.SEPARATOR) -> DataFrame:
    """The DataProperties section as a typed table, one row per record per file."""
    d = meta.data_records(meta_files, ("DataProperties",), separator)
    cols = [F.col("file_id")]
    for field, name, cast in PROPERTY_FIELDS:
        v = _trimmed_field(field)
        cols.append((v.try_cast(cast) if cast else v).alias(name))
    return d.select(*cols)


def metadata_data_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimensions, topic groups and topics listed in each metadata file."""
    return data_properties(Sources(spark, base_dir).meta_files)


def table_infos(meta_files: DataFrame, separator: str = meta.SEPARATOR) -> DataFrame:
    """The first TableInfos record of each file, its long description intact."""
    d = meta.data_records(meta_files, ("TableInfos",), separator)
    first = d.groupBy("file_id").agg(F.min(F.struct("record_no", "fields", "header_fields")).alias("r"))
    fields, header = F.col("r.fields"), F.col("r.header_fields")
    desc = meta.field_by_name(fields, header, "Description")

    def trimmed(name):
        v = trim_ws(meta.field_by_name(fields, header, name))
        return F.when(v != "", v)

    return first.select("file_id", trimmed("TableCode").alias("table_code"), trimmed("Title").alias("title"),
                        trimmed("Status").alias("status"), trimmed("Version").alias("version"),
                        trimmed("Modified").alias("modified"), desc.alias("description"),
                        F.char_length(desc).cast("int").alias("description_chars"))


def metadata_table_infos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The TableInfos record of each metadata file."""
    return table_infos(Sources(spark, base_dir).meta_files)


def section_problems(meta_files: DataFrame, required: tuple[str, ...] = SECTIONS,
                     separator: str = meta.SEPARATOR) -> DataFrame:
    """Missing or repeated sections, records with surplus fields, sections without a header."""
    recs = meta.metadata_records(meta_files)
    missing = meta.missing_sections(meta_files, required).select(
        "file_id", "section", F.lit("missing_section").alias("problem"), F.lit(None).cast("int").alias("record_no"))
    repeated = recs.where(F.col("is_marker") & F.col("repeated")).select(
        "file_id", "section", F.lit("repeated_section").alias("problem"), "record_no")
    no_header = recs.where(F.col("is_marker") & F.col("no_header")).select(
        "file_id", "section", F.lit("no_header").alias("problem"), F.lit(None).cast("int").alias("record_no"))
    data = meta.data_records(meta_files, separator=separator)
    surplus = data.where(F.size("fields") > F.size("header_fields")).select(
        "file_id", "section", F.lit("field_count").alias("problem"), "record_no")
    return missing.unionByName(repeated).unionByName(no_header).unionByName(surplus)


def metadata_section_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata files lacking a required section or holding records that do not fit."""
    return section_problems(Sources(spark, base_dir).meta_files)


# ---------------------------------------------------------------------------
# Members


def cleaned_members(meta_files: DataFrame, separator: str = meta.SEPARATOR) -> DataFrame:
    """Member rows of every file, trimmed and with null tokens nulled (null keys kept)."""
    m = meta.dimension_members(meta_files, separator=separator)
    return m.select(section_to_table(F.col("section")).alias("dimension"),
                    clean_member_text(F.col("key")).alias("key"),
                    clean_member_text(F.col("title")).alias("title"),
                    clean_member_text(F.col("description")).alias("description"),
                    "file_id", "received_at", "record_no")


def current_members(meta_files: DataFrame, separator: str = meta.SEPARATOR) -> DataFrame:
    """One current version per (dimension, key): the latest file by arrival, then id, then record."""
    m = cleaned_members(meta_files, separator).where(F.col("key").isNotNull())
    last = F.max(F.struct("received_at", "file_id", "record_no", "title", "description")).alias("v")
    g = m.groupBy("dimension", "key").agg(last)
    return g.select("dimension", "key", F.col("v.title").alias("title"),
                    F.col("v.description").alias("description"), F.col("v.file_id").alias("source_file_id"))


def dimension_members_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned dimension members, one current version per dimension and key."""
    return current_members(Sources(spark, base_dir).meta_files)


def repeated_keys(meta_files: DataFrame, separator: str = meta.SEPARATOR) -> DataFrame:
    """Keys occurring in two or more records of one section of one file."""
    m = meta.dimension_members(meta_files, separator=separator).select("file_id", "section", trim_ws(F.col("key")).alias("key"))
    g = m.where(F.col("key").isNotNull()).groupBy("file_id", "section", "key").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return g.where(F.col("occurrences") >= 2)


def dimension_key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension keys that occur more than once within one section of one metadata file."""
    return repeated_keys(Sources(spark, base_dir).meta_files)


def member_history(meta_files: DataFrame, separator: str = meta.SEPARATOR) -> DataFrame:
    """Validity intervals of every member: a new row only when title or description changes."""
    m = cleaned_members(meta_files, separator).where(F.col("key").isNotNull())
    w = Window.partitionBy("dimension", "key").orderBy("received_at", "file_id", "record_no")
    content = F.struct("title", "description")
    prev = F.lag(content).over(w)
    starts = m.withColumn("_new", prev.isNull() | ~content.eqNullSafe(prev)).where(F.col("_new"))
    w2 = Window.partitionBy("dimension", "key").orderBy("received_at", "file_id", "record_no")
    nxt = F.lead("received_at").over(w2)
    return starts.select("dimension", "key", F.col("received_at").alias("valid_from"),
                         nxt.alias("valid_to"), "title", "description", nxt.isNull().alias("is_current"))


def dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full history of each dimension member across metadata files, by arrival time."""
    return member_history(Sources(spark, base_dir).meta_files)


def stored_members(dims: dict[str, DataFrame]) -> DataFrame:
    """The stored dimension tables as one table with a ``dimension`` column."""
    out = None
    for table, dim in dims.items():
        d = dim.select(F.lit(table).alias("dimension"), "key", "title", "description", "ingested_at")
        out = d if out is None else out.unionByName(d)
    return out


def change_log(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each (dimension, key) of the stored tables or the batch."""
    b = batch.select("dimension", "key", F.col("title").alias("new_title"),
                     F.col("description").alias("new_description"), F.lit(True).alias("_in_batch"))
    s = stored.select("dimension", "key", F.col("title").alias("old_title"),
                      F.col("description").alias("old_description"), F.lit(True).alias("_stored"))
    j = s.join(b, ["dimension", "key"], "full_outer")
    same = F.col("old_title").eqNullSafe(F.col("new_title")) & \
        F.col("old_description").eqNullSafe(F.col("new_description"))
    change = (F.when(F.col("_stored").isNull(), "inserted")
               .when(F.col("_in_batch").isNull(), "kept")
               .when(same, "unchanged").otherwise("updated"))
    return j.select("dimension", "key", change.alias("change"), "old_title", "new_title",
                    "old_description", "new_description")


def dimension_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """How incoming metadata members would change the stored dimensions."""
    s = Sources(spark, base_dir)
    return change_log(current_members(s.meta_files), stored_members(s.dims()))


# ---------------------------------------------------------------------------
# Topic tree


def topic_paths(props: DataFrame) -> DataFrame:
    """Follow parent links of every DataProperties item to its root.

    Every round joins the unresolved items with the item their link leads to and takes
    over that item's link, so links double in length and the rounds grow with the
    logarithm of the depth. What is still unresolved when links are longer than the
    largest file has items lies on or under a cycle; a parent that names no item breaks
    the chain. Both give nulls. The state is checkpointed each round to keep plans short.
    """
    checkpoint_root(props.sparkSession)
    is_root = F.col("parent_id").isNull()
    state = props.select("file_id", "id", F.col("parent_id").alias("_up"), F.coalesce("title", F.lit("")).alias("path"),
                         F.when(is_root, 0).otherwise(1).alias("depth"), F.when(is_root, F.col("id")).alias("root_id"),
                         F.when(is_root, "ok").alias("_status")).checkpoint()
    most_items = state.groupBy("file_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(most_items.bit_length()):
        pending = F.col("_status").isNull()
        if state.where(pending).isEmpty():
            break
        above = state.select("file_id", F.col("id").alias("_up"), F.struct("_up", "path", "depth", "root_id", "_status").alias("a"))
        step = state.where(pending).join(above, ["file_id", "_up"], "left").select(
            "file_id", "id", F.col("a._up").alias("_up"), F.concat_ws(" / ", "a.path", "path").alias("path"),
            (F.col("depth") + F.col("a.depth")).alias("depth"), F.col("a.root_id").alias("root_id"),
            F.when(F.col("a").isNull(), "broken").otherwise(F.col("a._status")).alias("_status"))
        state = state.where(~pending).unionByName(step).checkpoint()
    ok = F.col("_status") == "ok"
    return state.select("file_id", "id", F.when(ok, F.col("depth")).cast("int").alias("depth"),
                        F.when(ok, F.col("root_id")).cast("int").alias("root_id"),
                        F.when(ok, F.col("path")).alias("path"))


def topic_tree_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every DataProperties item with its path of topic groups from the root."""
    return topic_paths(data_properties(Sources(spark, base_dir).meta_files))

