"""Dated block lists applied to page captures as the lists stood when each page was fetched.

List entries come as dated additions and removals. They become validity intervals, and a
capture is blocked by an entry for its host, or for a domain above it, only if the entry
was active at the fetch time. Hosts are matched once each, so a host with very many
captures costs no more than others, and each capture then looks up its host's intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.rtrim(host, F.lit("."))
    return F.when(host != "", host)


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (list_name, domain, valid_from, valid_to) of entries; an open end is null.

    ``entries`` has list_name, domain, action ('add' or 'remove') and at. Repeated
    additions, and removals of what is not listed, change nothing. Of changes at the same
    moment the removal comes first. Rows with a null in any of the four are ignored.
    """
    changes = (entries.select("list_name", F.lower(F.trim("domain")).alias("domain"), "action", "at")
               .dropna().filter(F.col("action").isin("add", "remove") & (F.col("domain") != "")))
    order = Window.partitionBy("list_name", "domain").orderBy("at", F.col("action").desc())
    turned = (changes.withColumn("before", F.lag("action", 1, "remove").over(order))
              .filter(F.col("before") != F.col("action")))
    return (turned.withColumn("valid_to", F.lead("at").over(order)).filter(F.col("action") == "add")
            .select("list_name", "domain", F.col("at").alias("valid_from"), "valid_to")
            .filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))))


def apply_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture (page_id, url, fetched_at) with its host, ``blocked`` and ``lists``.

    ``lists`` holds the sorted names of the lists with an active entry. A null or
    malformed URL has a null host and is not blocked, nor is a capture without a fetch
    time. Repeated captures each keep their row; other columns are not read.
    """
    captures = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    interval = F.struct("list_name", "valid_from", "valid_to")
    listed = validity(entries).groupBy("domain").agg(F.collect_list(interval).alias("intervals"))
    by_host = (captures.select("host").dropna().distinct().withColumn("domain", F.explode(above))
               .join(listed, "domain").groupBy("host").agg(F.flatten(F.collect_list("intervals")).alias("intervals")))
    active = F.filter("intervals", lambda x: (x["valid_from"] <= F.col("fetched_at"))
                      & (x["valid_to"].isNull() | (F.col("fetched_at") < x["valid_to"])))
    lists = F.coalesce(F.array_sort(F.array_distinct(F.transform(active, lambda x: x["list_name"]))),
                       F.array().cast("array<string>"))
    return (captures.join(by_host, "host", "left").withColumn("lists", lists)
            .select("page_id", "url", "fetched_at", "host", (F.size("lists") > 0).alias("blocked"), "lists"))
