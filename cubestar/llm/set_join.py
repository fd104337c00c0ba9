"""Similarity join of texts on word shingles, by chosen paths.

Two texts are linked if the sets of their five-word shingles have a Jaccard similarity of
at least 0.8. To find links without comparing all pairs, the texts are split again and
again on shared shingles: a seeded hash picks one shingle of each set, texts with the
same pick stay together, and a group that is still large is split on the next pick. Small
groups are compared by brute force. A similar pair may be torn apart by an unlucky pick,
so the whole is repeated with other hashes until the chance to miss a link is small.

Texts with equal shingle sets are one class from the start and are compared as one. A
group of classes that several runs find again is compared once, and a pair that meets
in several groups counts in the first only. Groups that no split makes small, thousands
of near copies of one text, are compared block by block in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from cubestar.llm.components import connected
from cubestar.llm.hashing import mix, text_slices, word_hashes
from cubestar.session import run_folder
from cubestar.sources.tables import read_table

WORDS, SIMILARITY = 5, 0.8
RUNS, DEPTH = 10, 3  # a pair at the threshold is missed in 0.2**10 of small groups, 0.49**10 of the deepest
SECOND_DIGEST = 0x2545F4914F6CDD1D
SMALL = 1000  # classes in a group that one task compares


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of five neighbouring words; a shorter text is one shingle."""
    n = max(len(words) - WORDS + 1, 1) if len(words) else 0
    out = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(words))):
        out = mix(out + words[k:k + n])
    return np.unique(out)


def picks(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every set and every step of every run, the shingle with the least seeded hash."""
    out = np.empty((len(first), RUNS * DEPTH), np.uint64)
    for k in range(RUNS * DEPTH):
        seed = mix(np.array([k + 1], np.uint64))
        out[:, k] = np.minimum.reduceat((sets ^ seed) * np.uint64(0xD6E8FEB86659FD93) ^ sets >> np.uint64(31), first)
    return out


def paths(picked: np.ndarray) -> np.ndarray:
    """Group keys: for each run the hash of its first pick, first two picks, and so on."""
    keys = picked.reshape(len(picked), RUNS, DEPTH).copy()
    keys[:, :, 0] = mix(keys[:, :, 0] + np.arange(1, RUNS + 1, dtype=np.uint64))
    for depth in range(1, DEPTH):
        keys[:, :, depth] = mix(keys[:, :, depth - 1] * np.uint64(3) ^ keys[:, :, depth])
    return keys.reshape(len(picked), -1).view(np.int64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, class (a 128-bit digest of the shingle set), its shingles and group keys.

    ``row`` numbers the rows uniquely; it is only stable once the result is written.

    Shingles travel as 32-bit hashes, which within one comparison practically never meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, raw, offsets in text_slices(batch["text"]):
                words, first = word_hashes(raw, offsets)
                sets = [shingles(words[a:b]) for a, b in zip(first, first[1:])]
                some = [i for i, s in enumerate(sets) if len(s)]
                keys = paths(picks(np.concatenate([sets[i] for i in some]),
                                   np.cumsum([0] + [len(sets[i]) for i in some[:-1]]))) if some else []
                with np.errstate(over="ignore"):
                    digest = [f"{int(mix(s).sum()):016x}{int(mix(s ^ np.uint64(SECOND_DIGEST)).sum()):016x}" for s in sets]
                of_row = dict(zip(some, keys))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sets)), pa.array(np.arange(number, number + len(sets))), pa.array(digest),
                     pa.array([np.unique((s >> np.uint64(32)).astype("<u4")).tobytes() for s in sets], pa.binary()),
                     pa.array([of_row.get(i) for i in range(len(sets))], pa.list_(pa.int64()))],
                    names=["doc_id", "row", "class", "shingles", "keys"])
                number += len(sets)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, row long, class string, shingles binary, keys array<long>")


def groups(classes: DataFrame) -> DataFrame:
    """(class, group, run): the groups to compare, each with two classes at least.

    A path is split further while more than ``SMALL`` classes share it. Groups with the
    same members as one of an earlier run are left out.
    """
    steps = classes.select(F.xxhash64("class").alias("member"), "class", F.posexplode("keys").alias("step", "group"))
    sizes = steps.groupBy("group").agg(F.count("*").alias("n"), F.bit_xor("member").alias("members"),
                                       F.min("step").alias("step")).filter("n > 1")
    folder = run_folder(classes.sparkSession, "set-join-groups")
    sizes.write.parquet(folder)
    sizes = classes.sparkSession.read.parquet(folder)
    large = sizes.filter(F.col("n") > SMALL).select("group")
    last = F.col("step") % DEPTH == DEPTH - 1
    small = sizes.filter((F.col("n") <= SMALL) | last)
    chosen = small.groupBy("n", "members").agg(F.min(F.struct("step", "group")).alias("g")).select(
        F.col("g.group").alias("group"), "n")
    before = F.when(F.col("step") % DEPTH > 0, F.element_at("keys", F.col("step")))
    members = (classes.select("class", "keys", F.posexplode("keys").alias("step", "group"))
               .select("class", "group", (F.col("step") / DEPTH).cast("int").alias("run"), before.alias("before")))
    opened = members.filter("before is null").drop("before").unionByName(
        members.filter("before is not null").join(large.withColumnRenamed("group", "before"), "before", "left_semi")
        .drop("before"))
    return opened.join(chosen, "group")


def similar(sets: list[np.ndarray], others: list[np.ndarray] | None = None) -> np.ndarray:
    """Which of ``sets`` reach the similarity with which of ``others`` (default: themselves)."""
    both = sets if others is None else [*sets, *others]
    size = np.array([len(s) for s in both])
    values, column, times = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(both)), size)
    shared = times[column] > 1  # a shingle of one set only is in no intersection
    number = np.cumsum(times > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left = len(sets)
    common = np.zeros((left, len(both) - left if others is not None else left), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(both), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part[:left] @ (part[left:] if others is not None else part).T
    union = size[:left, None] + (size[left:] if others is not None else size)[None, :] - common
    return common >= SIMILARITY * union - 1e-6


def compare(rows: DataFrame) -> DataFrame:
    """Links within blocks of groups: (class, root, links).

    ``root`` is the first class that this one is linked with, directly or through others
    of the block; ``links`` counts the pairs that no earlier run's group holds.
    """

    def linked(block: dict[str, list]) -> list[tuple[str, str, int]]:
        side = np.array(block["side"])
        sets = [np.frombuffer(s, "<u4") for s in block["shingles"]]
        runs = np.array(block["groups"], np.int64).reshape(len(sets), -1)
        run, names = block["run"][0], np.array(block["class"])
        a, b = np.flatnonzero(side != 1), np.flatnonzero(side > 0)
        within = side[0] == 2 or not len(b)
        if within:
            a = b = np.arange(len(sets))
            link = similar(sets)
            np.fill_diagonal(link, False)
        elif not len(a):
            return []
        else:
            link = similar([sets[i] for i in a], [sets[i] for i in b])
        x, y = np.nonzero(link)
        first = ~((runs[a[x], :run] == runs[b[y], :run]) & (runs[a[x], :run] != 0)).any(axis=1)
        count = np.bincount(a[x[first]], minlength=len(sets))
        if not within:
            count += np.bincount(b[y[first]], minlength=len(sets))
        root = np.arange(len(sets))
        while True:  # the least number among neighbours, until none changes
            nxt = root.copy()
            np.minimum.at(nxt, a[x], root[b[y]])
            np.minimum.at(nxt, b[y], root[a[x]])
            nxt = nxt[nxt]
            if (nxt == root).all():
                break
            root = nxt
        touched = np.unique(np.concatenate([a[x], b[y]]))
        return [(names[i], names[root[i]], int(count[i])) for i in touched]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["class", "side", "run", "groups", "shingles"]
        key, block = None, {n: [] for n in names}
        out: list[tuple[str, str, int]] = []
        for batch in batches:
            columns = {n: batch[n].to_pylist() for n in names}
            keys = np.array(batch["block"])
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else [0]
            for start, stop in zip(cuts, cuts[1:]):
                if keys[start] != key:
                    if len(block["class"]) > 1:
                        out += linked(block)
                    key, block = keys[start], {n: [] for n in names}
                for n in names:
                    block[n] += columns[n][start:stop]
            yield as_batch(out)
            out = []
        if len(block["class"]) > 1:
            yield as_batch(linked(block))

    def as_batch(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                           pa.array(columns[2], pa.int64())], names=["class", "root", "links"])

    return (rows.repartition("block").sortWithinPartitions("block")
            .mapInArrow(run, "class string, root string, links long"))


def blocks(members: DataFrame, classes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Rows to compare, each with a block that one task can hold.

    ``classes`` names a row of ``shingle_sets`` for each class; only these sets travel.

    A group of up to ``SMALL`` classes is one block. A larger one is dealt into parts by
    hash, and every two parts meet in one block (side 0 against side 1; side 2 is a part
    against itself).
    """
    parts = F.ceil(F.col("n") / SMALL).cast("int")
    own = F.pmod(F.xxhash64("class", F.lit("part")), parts).cast("int")
    places = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.xxhash64("group", F.least(own, other), F.greatest(own, other)).alias("block"),
        F.when(own == other, 2).when(own < other, 0).otherwise(1).alias("side")))
    by_run = members.groupBy("class").agg(F.map_from_entries(F.collect_list(F.struct("run", "group"))).alias("of_run"),
                                          F.collect_list(F.struct("group", "n", "run")).alias("members"))
    return (by_run.join(classes.select("class", "row"), "class").join(shingle_sets, "row")
            .withColumn("groups", F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)),
                                              lambda r: F.coalesce(F.col("of_run")[r], F.lit(0))))
            .select("class", "groups", "shingles", F.inline("members"))
            .select("class", "groups", "shingles", "run", F.inline(places)))


def join_similar(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and links for every row of ``docs``.

    ``class_id`` is the least doc_id among all documents linked with this one, directly
    or through others; equal shingle sets are always one class. ``links`` is the number
    of other shingle sets that reach the similarity with the document's own. Texts of
    fewer than five words are one shingle. Null, empty and blank texts have no shingles:
    each such document is its own class without links. Repeated rows get repeated results;
    other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "set-join")
    fingerprints(docs).write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    some = found.filter("keys is not null")
    some.select("class", "keys", "row").dropDuplicates(["class"]).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    compare(blocks(groups(classes), classes, some.select("row", "shingles"))).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = connected(links.filter("class != root").select(F.col("class").alias("a"), F.col("root").alias("b")))
    of_class = (links.groupBy("class").agg(F.sum("links").alias("links"))
                .join(roots.select(F.col("node").alias("class"), "root"), "class", "left"))
    named = (some.select("doc_id", "class").join(of_class, "class", "left")
             .select("doc_id", F.coalesce("root", "class").alias("root"), F.coalesce("links", F.lit(0)).alias("links")))
    least = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    lone = found.filter("keys is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return named.join(least, "root").select("doc_id", "class_id", "links").unionByName(lone)


def join_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return join_similar(read_table(spark, sf_dir, "documents"))
