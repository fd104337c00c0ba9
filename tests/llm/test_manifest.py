"""The Merkle manifest against a tree built level by level in Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from cubestar.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_n_chars long, size string, idx string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """Root, and the siblings of each leaf from the bottom up."""
    level, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for k, i in enumerate(at):
            siblings[k] += level[i ^ 1:(i ^ 1) + 1]
        level, at = [h(*level[i:i + 2]) for i in range(0, len(level), 2)], [i // 2 for i in at]
    return level[0], siblings


def rows_of(sizes):
    """Made-up documents: some repeated, without an id, or with a changed copy of ``n_chars``."""
    rows = []
    for lang, size in sizes.items():
        for i in range(size):
            doc_id = None if i == 0 and size > 5 else i // 2 * 7 + (lang or "x").__len__()
            n = None if i % 11 == 3 else i
            rows.append((doc_id, None if i % 5 else "é", lang, n, None if i % 7 == 6 else f"text {i // 3}" * (i % 4),
                         n + 1 if n is not None and i % 3 == 1 else n, "clash", "clash"))
    return rows


@pytest.mark.parametrize("sizes, block_levels", [({None: 5, "": 1, "en": 77, "é": 16, "z": 3}, 2), ({"en": 33}, 12), ({"en": 1}, 12)])
def test_equals_a_plain_tree(spark, monkeypatch, sizes, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    rows = rows_of(sizes)
    groups = {}
    for r in rows:
        good, copy = leaf(*r[:5]), leaf(*r[:3], r[5], r[4])
        groups.setdefault(r[2], []).append(((r[0] is not None, r[0] or 0), good, copy, r[0]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g]), *tree([x[1] for x in sorted(groups[g])])) for g in order}
    root, above = tree([trees[g][1] for g in order])
    want = []
    for g, up in zip(order, above):
        leaves, subroot, siblings = trees[g]
        want += [(doc_id, good, subroot, root, h(*beside, *up), good == copy) for (_, good, copy, doc_id), beside in zip(leaves, siblings)]

    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.prove(docs, {"n_chars": "received_n_chars"}).collect()
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all((r["folded_root"] == root) == r["verified"] for r in found)


def test_part_of_the_leaves_needs_few_nodes():
    # Leaves 2 and 3 of 7: their cousin 0-1, the half 4-6, and nothing else.
    assert list(manifest.missing(7, [2, 3])) == [(1, 0), (2, 1)]
    assert list(manifest.missing(7, [6])) == [(1, 2), (2, 0)]
    assert list(manifest.missing(1, [0])) == []


def test_empty_table(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).count() == 0
