"""Sectioned metadata files: records, sections, headers and fields.

A metadata file is a sequence of sections. A section starts with a record that
holds only a quoted name (a marker), then a ``;`` header, then records. Fields
are quoted with ``"``; a doubled quote is a literal quote, and ``;`` and line
breaks inside quotes belong to the field.

Each file arrives as one row (its whole text), so the
text is split into records with one regular expression, and sections, headers
and problems are worked out with windows over the records of a file. Files
are parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubestar.functions.text import trim_ws
from cubestar.spec import SECTIONS

# One record: runs of characters other than quote and line feed, or quoted
# text (which may hold line feeds), up to a line feed or the end of the text. A quote that
# is never closed runs to the end, so no text is lost.
RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+(?:"|\z))*+(?:\n|\z)'
# A marker record: exactly one quoted name.
MARKER_PATTERN = r'^"([^"]+)"$'
SEPARATOR = ";"
BOM = "﻿"


def _strip_line_end(c: Column) -> Column:
    return F.regexp_replace(c, r"\r?\n$", "")


def split_fields(record: Column, separator: str = SEPARATOR) -> Column:
    """The raw fields of a record (quotes kept).

    A field is quoted text (doubled quotes inside) or a run without separators, from the
    beginning of the record or right after a separator. A separator is one character.
    """
    s = rf"\x{{{ord(separator):x}}}"
    return F.regexp_extract_all(record, F.lit(rf'(?<=^|{s})(?:"[^"]*+(?:""[^"]*+)*+"|[^{s}]*+)'), 0)


def unquote(field: Column) -> Column:
    """Field value: quotes removed, doubled quotes undone; empty becomes null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    v = F.when(quoted, inner).otherwise(field)
    return F.when(v != "", v)


def field_by_name(fields: Column, header: Column, name: str) -> Column:
    """Unquoted value of the field named ``name`` by the header (null if absent)."""
    pos = F.array_position(header, name)
    return unquote(F.when(pos > 0, F.get(fields, (pos - 1).cast("int"))))


def metadata_records(meta_files: DataFrame) -> DataFrame:
    """Every non-empty record of every file: markers, headers and data records.

    Columns: file_id, file_name, received_at, record_no, section, is_marker,
    is_header, repeated and no_header (for markers), record, and header (the
    header record of the record's section).

    The split into records is row-local. Sections are carried forward with
    windows partitioned by file, so each task holds the records of whole files
    (bounded by the size of one file) and files spread over tasks.
    """
    keep = ["file_id", "file_name", "received_at"]
    body = F.regexp_replace(F.col("content"), f"^{BOM}", "")
    recs = meta_files.select(*keep, F.posexplode(F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0))
                             .alias("pos", "raw"))
    recs = recs.select(*keep, (F.col("pos") + 1).cast("int").alias("record_no"),
                       _strip_line_end(F.col("raw")).alias("record"))
    recs = recs.where(F.col("record") != "")
    recs = recs.withColumn("marker", F.nullif(F.regexp_extract(trim_ws(F.col("record")), MARKER_PATTERN, 1),
                                              F.lit("")))
    by_file = Window.partitionBy("file_id").orderBy("record_no")
    upto = by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recs = recs.select(
        *keep, "record_no", "record",
        F.col("marker").isNotNull().alias("is_marker"),
        F.last("marker", ignorenulls=True).over(upto).alias("section"),
        (F.col("marker").isNull() & F.lag("marker").over(by_file).isNotNull()).alias("is_header"),
        (F.col("marker").isNotNull()
         & (F.count("marker").over(Window.partitionBy("file_id", "marker").orderBy("record_no")) > 1)
         ).alias("repeated"),
        (F.col("marker").isNotNull()
         & (F.lead("record_no").over(by_file).isNull() | F.lead("marker").over(by_file).isNotNull())
         ).alias("no_header"),
    )
    header = F.last(F.when(F.col("is_header"), F.col("record")), ignorenulls=True).over(
        Window.partitionBy("file_id", "section").orderBy("record_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A repeated section name starts a new section: number sections by marker.
    return recs.withColumn("header", F.when(~F.col("is_marker"), header))


def section_index(meta_files: DataFrame) -> DataFrame:
    """One row per record after the first marker, markers excluded."""
    recs = metadata_records(meta_files)
    return (recs.where(~F.col("is_marker") & F.col("section").isNotNull())
                .select("file_id", "record_no", "section", "is_header", "record"))


def data_records(meta_files: DataFrame, sections: tuple[str, ...] | None = None,
                 separator: str = SEPARATOR) -> DataFrame:
    """Data records (not markers, not headers) with their split fields and header."""
    recs = metadata_records(meta_files)
    recs = recs.where(~F.col("is_marker") & ~F.col("is_header") & F.col("section").isNotNull())
    if sections is not None:
        recs = recs.where(F.col("section").isin(*sections))
    return recs.select("file_id", "file_name", "received_at", "record_no", "section", "record",
                       split_fields(F.col("record"), separator).alias("fields"),
                       F.transform(split_fields(F.coalesce(F.col("header"), F.lit("")), separator),
                                   lambda h: trim_ws(F.coalesce(unquote(h), F.lit("")))).alias("header_fields"))


def dimension_members(meta_files: DataFrame, sections: tuple[str, ...] = SECTIONS,
                      separator: str = SEPARATOR) -> DataFrame:
    """One raw member row per data record of the dimension sections; values as written."""
    d = data_records(meta_files, sections, separator)
    return d.select("file_id", "record_no", "received_at", "section",
                    field_by_name(F.col("fields"), F.col("header_fields"), "Key").alias("key"),
                    field_by_name(F.col("fields"), F.col("header_fields"), "Title").alias("title"),
                    field_by_name(F.col("fields"), F.col("header_fields"), "Description").alias("description"))


def missing_sections(meta_files: DataFrame, required: tuple[str, ...] = SECTIONS) -> DataFrame:
    """(file_id, section) for each required section with no marker in the file."""
    recs = metadata_records(meta_files).where(F.col("is_marker"))
    found = recs.select("file_id", "section").distinct()
    req = meta_files.select("file_id", F.explode(F.array(*[F.lit(s) for s in required])).alias("section"))
    return req.join(found, ["file_id", "section"], "left_anti")
