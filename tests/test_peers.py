"""Peer regions against all pairs of regions."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from cubestar.plans.peers import find_peers, peer_regions
from conftest import data_dir


def all_pairs(profiles, peers=5):
    keys = sorted(profiles)
    x = np.array([profiles[k] for k in keys])
    out = {}
    for i, k in enumerate(keys):
        apart = np.abs(x - x[i]).sum(axis=1) / 2
        out[k] = sorted((float(d), o) for d, o in zip(apart, keys) if o != k)[:peers]
    return out


def by_region(df):
    found = {}
    for r in df.orderBy("region_key", "position").collect():
        found.setdefault(r["region_key"], []).append((r["distance"], r["peer_key"]))
        assert r["position"] == len(found[r["region_key"]])
    return found


def same(found, want):
    assert found.keys() == {k for k, v in want.items() if v}
    for k, peers in found.items():
        assert [p for _, p in peers] == [p for _, p in want[k]]
        assert [d for d, _ in peers] == pytest.approx([d for d, _ in want[k]])


def test_made_up_profiles_over_many_cells(spark):
    rng = np.random.default_rng(2)
    shares = rng.dirichlet(np.full(4, 0.6), 700)
    shares[500:650] = shares[3]  # many regions with one profile
    profiles = {f"R{i:04d}": row.tolist() for i, row in enumerate(shares)}
    frame = spark.createDataFrame(list(profiles.items()), "region_key string, profile array<double>")
    same(by_region(find_peers(frame, cell_points=40)), all_pairs(profiles))
    few = dict(list(profiles.items())[:3])
    same(by_region(find_peers(frame.where("region_key < 'R0003'"))), all_pairs(few))
    assert find_peers(frame.limit(0)).count() == 0


def test_given_tables(spark):
    base = data_dir("sf0.01")
    rows = duckdb.sql(f"""
        SELECT region_key, travel_mode_key, CAST(sum(distance_yearly) AS DOUBLE) FROM '{base}/fact_store.parquet' f
        JOIN '{base}/dim_margins.parquet' g ON f.margin_key = g.key AND g.title = 'Value'
        JOIN '{base}/dim_travel_motives.parquet' m ON f.travel_motive_key = m.key AND NOT starts_with(m.title, 'Total')
        JOIN '{base}/dim_travel_modes.parquet' t ON f.travel_mode_key = t.key AND NOT starts_with(t.title, 'Total')
        WHERE distance_yearly IS NOT NULL GROUP BY ALL""").fetchall()
    modes, sums = sorted({r[1] for r in rows}), {}
    for region, mode, km in rows:
        sums.setdefault(region, np.zeros(len(modes)))[modes.index(mode)] = km
    want = all_pairs({k: v / v.sum() for k, v in sums.items() if v.sum() > 0})
    found = by_region(peer_regions(spark, base))
    assert found.keys() == want.keys()
    for k, peers in found.items():
        assert [d for d, _ in peers] == pytest.approx([d for d, _ in want[k]])
