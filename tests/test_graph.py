"""Connected-component jobs against union-find over brute-force edges."""

import datetime as dt
import os
import random
from difflib import SequenceMatcher

import duckdb
from tidewatch.functions.similarity import alike
from tidewatch.operators import graph
from tidewatch.operators.fuzzy import linked_texts
from tidewatch.operators.graph import bloom_tracks, connected_components
from tidewatch.plans import jobs
from tidewatch.session import dealt


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_long_chain_with_low_ids_at_both_ends(spark):
    order = [*range(0, 2000, 2), *range(1999, 0, -2)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = connected_components(spark.range(2001), edges)
    assert {r["label"] for r in got.where("id < 2000").collect()} == {0}
    assert got.where("id = 2000").first()["label"] == 2000


def test_random_graphs(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    got = connected_components(spark.range(400), spark.createDataFrame(edges, "src long, dst long"))
    assert {r["id"]: r["label"] for r in got.collect()} == components(range(400), edges)


def test_bloom_tracks(spark):
    # made-up daily cells on a small grid, often above the threshold
    rng = random.Random(7)
    start = dt.datetime(2024, 3, 1)
    places = [(day, i, j) for day in range(9) for i in range(9) for j in range(9) if rng.random() < 0.2]
    hot = {k: (*place, 11.0 + rng.random()) for k, place in enumerate(places)}
    rows = [(k, start + dt.timedelta(days=d), 51 + i / 32, -9 + j / 32, c) for k, (d, i, j, c) in hot.items()]
    rows += [(9000 + i, start, 51 + i / 32, -9.0, 3.0) for i in range(9)]
    near = [(a, b) for a in hot for b in hot if a < b and hot[a][0] == hot[b][0]
            and abs(hot[a][1] - hot[b][1]) <= 1 and abs(hot[a][2] - hot[b][2]) <= 1]
    patch = components(hot, near)
    follow = [(patch[a], patch[b]) for a in hot for b in hot if hot[b][0] == hot[a][0] + 1 and hot[a][1:3] == hot[b][1:3]]
    event = components(set(patch.values()), follow)
    want = {}
    for key in set(event.values()):
        cells = [k for k in hot if event[patch[k]] == key]
        days = [hot[k][0] for k in cells]
        want[key] = (min(days), max(days), len({patch[k] for k in cells}), len(cells), max(map(days.count, days)), max(hot[k][3] for k in cells))
    table = spark.createDataFrame(rows, "obs_seq long, time timestamp_ntz, latitude double, longitude double, chl double")
    got = {r[0]: ((r[1] - start.date()).days, (r[2] - start.date()).days, *r[3:]) for r in bloom_tracks(table, reach=1 / 32).collect()}
    assert got == want and max(v[2] for v in want.values()) > 3


def test_location_groups(spark, data_root):
    d = os.path.join(data_root, "odd")
    locs = sorted({r[0] for r in duckdb.sql(
        f"SELECT locationText FROM '{d}/hab_incidents.parquet' WHERE locationText IS NOT NULL").fetchall()})

    def s(a, b):
        return SequenceMatcher(None, a, b, autojunk=False).ratio()
    edges = [(a, b) for i, a in enumerate(locs) for b in locs[i + 1:] if max(s(a, b), s(b, a)) >= 0.8]
    comp = components(locs, edges)
    size = {}
    for v in comp.values():
        size[v] = size.get(v, 0) + 1
    got = {r[0]: (r[1], r[2]) for r in jobs.incident_location_groups(spark, d).collect()}
    assert got == {x: (comp[x], size[comp[x]]) for x in locs}


def test_long_texts_are_linked_in_blocks(spark):
    # made-up texts around the sizes at which their places need another number
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdé 😀", k=n)) for n in (5, 62, 63, 64, 126, 127, 300) for _ in range(4)]
    change = lambda t: "".join(c for c in t if rng.random() > 0.1) + rng.choice(["", "x", "yz"])
    texts = sorted({*base, *map(change, base), *map(change, base), "", "a"})
    ratio = lambda a, b: SequenceMatcher(None, a, b, autojunk=False).ratio()
    want = {(a, b) for a in texts for b in texts if a < b and max(ratio(a, b), ratio(b, a)) >= 0.8}
    assert {tuple(sorted(p)) for p in alike(texts, texts, 0.8)} == want and len(want) > 40
    more = [f"{k:x}" * 9 for k in range(10**6, 10**6 + 600)]  # unlike the others
    found = linked_texts(spark.createDataFrame([(t,) for t in [*texts, *more]], "location_text string"), 0.8)
    assert found.rdd.getNumPartitions() > 1
    assert {tuple(sorted(p)) for p in found.where("NOT (src RLIKE '^f4' OR dst RLIKE '^f4')").collect()} == want


def test_neighbours_of_many_cells_are_found_in_parts(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_CELLS", 50)
    rng = random.Random(4)
    hot = {k: place for k, place in enumerate((i, j) for i in range(-12, 12) for j in range(-12, 12) if rng.random() < 0.35)}
    rows = [(k, dt.datetime(2024, 3, 1), i / 32, j / 32, 11.0) for k, (i, j) in hot.items()]
    table = spark.createDataFrame(rows, "obs_seq long, time timestamp_ntz, latitude double, longitude double, chl double").coalesce(1)
    near = [(a, b) for a in hot for b in hot if a < b and max(abs(x - y) for x, y in zip(hot[a], hot[b])) <= 1]
    parts = []
    monkeypatch.setattr(graph, "dealt", lambda *args: parts.append(dealt(*args)) or parts[-1])
    assert {r["obs_seq"]: r["patch_key"] for r in graph.patch_cells(table, reach=1 / 32).collect()} == components(hot, near)
    assert parts[0].rdd.getNumPartitions() == max(-(-len(hot) // 50), spark.sparkContext.defaultParallelism)
