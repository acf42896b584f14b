"""Tree operators against brute force on small trees the tests build."""

import random

from pyspark.sql import functions as F

from tableshift.operators.hierarchy import containment_pairs, nested_set_from_parents, parent_chains
from tableshift.operators.intervals import stabbing_join
from tableshift.plans import areas


def _areas(spark, rows):
    return spark.createDataFrame(rows, "id long, parent_id long, lft int, rgt int, name string, active tinyint")


def test_stabbing_join_equals_brute_force(spark):
    rnd = random.Random(7)
    pts = [(i, rnd.randint(-40, 200)) for i in range(300)] + [(999, None)]
    ivs = []
    for j in range(120):
        lo = rnd.randint(-50, 210)
        ivs.append((j, lo, lo + rnd.choice([-3, 0, 1, 2, 5, 17, 64, 250])))
    ivs.append((500, None, 3))
    p = spark.createDataFrame(pts, "pid long, p int")
    i = spark.createDataFrame(ivs, "iid long, lo int, hi int")
    got = sorted((r.pid, r.iid) for r in stabbing_join(p, "p", i, "lo", "hi").collect())
    want = sorted(
        (a, b) for a, x in pts for b, lo, hi in ivs
        if x is not None and lo is not None and hi is not None and lo <= x <= hi
    )
    assert got == want


def test_containment_with_malformed_rows(spark):
    rows = [
        (1, None, 1, 10, "root", 0),
        (2, 1, 2, 5, "A", 1),
        (3, 2, 3, 4, "A1", 1),
        (4, 1, 6, 7, "B", 1),
        (5, 1, 8, 9, "C", 0),
        (6, 1, 9, 3, "inverted", 1),
        (7, 1, None, 4, "unnumbered", 1),
        (8, 1, 3, 3, "empty", 1),
    ]
    df = _areas(spark, rows)
    got = sorted((r.area_id, r.ancestor_id) for r in containment_pairs(df).collect())
    full = [r for r in rows if r[2] is not None and r[3] is not None]
    want = sorted((a[0], b[0]) for a in full for b in full if b[2] <= a[2] and b[3] >= a[3])
    assert got == want
    audit = areas.childless_second_level(
        df.select(F.col("id").alias("area_id"), "lft", "rgt", F.col("name").alias("area_name"), "active")
    )
    assert [r.area_name for r in audit.collect()] == ["B"]


def _brute_chains(rows):
    parent = {r[0]: r[1] for r in rows}
    out = {}
    for x in parent:
        seen, cur = [], x
        while True:
            if cur in seen:
                seen = None
                break
            seen.append(cur)
            p = parent[cur]
            if p is None or p == 0:
                break
            if p not in parent:
                seen = None
                break
            cur = p
        out[x] = None if seen is None else list(reversed(seen))
    return out


def test_parent_chains_equal_brute_force(spark):
    rnd = random.Random(3)
    rows = [(1, None), (2, 0), (3, 1), (4, 3), (5, 4), (6, 99), (7, 6), (8, 9), (9, 8), (10, 8), (11, 11)]
    rows += [(i, rnd.choice([1, 2, 3, 4, 5]) if i % 5 else rnd.randint(12, i - 1)) for i in range(12, 80)]
    df = spark.createDataFrame([(a, b, f"n{a}") for a, b in rows], "id long, parent_id long, name string")
    got = {r.area_id: r for r in parent_chains(df, name_col="name").collect()}
    want = _brute_chains(rows)
    for x, path in want.items():
        r = got[x]
        if path is None:
            assert r.depth is None and r.root_id is None and r.id_path is None, x
        else:
            assert (r.depth, r.root_id, list(r.id_path)) == (len(path), path[0], path), x
            assert list(r.name_path) == [f"n{i}" for i in path]


def test_rebuilt_intervals_are_a_depth_first_numbering(spark):
    rows = [(5, None), (2, 0), (9, 5), (7, 5), (3, 7), (4, 2), (8, 77)]
    df = spark.createDataFrame(rows, "id long, parent_id long")
    got = {r.area_id: (r.parent_id, r.lft, r.rgt, r.depth) for r in nested_set_from_parents(parent_chains(df), df).collect()}
    # Roots 2 then 5; children in ascending id; 8 has a dangling parent.
    assert got == {
        2: (0, 1, 4, 1),
        4: (2, 2, 3, 2),
        5: (0, 5, 12, 1),
        7: (5, 6, 9, 2),
        3: (7, 7, 8, 3),
        9: (5, 10, 11, 2),
    }


def test_rebuilt_intervals_on_the_area_table(spark, sf_dir):
    df = areas.rebuild_area_intervals(spark, sf_dir)
    rows = df.collect()
    bounds = sorted([r.lft for r in rows] + [r.rgt for r in rows])
    assert bounds == list(range(1, 2 * len(rows) + 1))
    rebuilt = df.select(F.col("area_id").alias("id"), "lft", "rgt")
    depth = {r.area_id: r.depth for r in areas.nested_set_depth(rebuilt).collect()}
    assert all(depth[r.area_id] == r.depth for r in rows)
    paths = {r.area_id: r for r in areas.area_paths(spark, sf_dir).collect()}
    by_parent = {r.area_id: r for r in areas.area_depth_by_parent(spark, sf_dir).collect()}
    for r in rows:
        assert len(paths[r.area_id].id_path) == by_parent[r.area_id].depth == r.depth
