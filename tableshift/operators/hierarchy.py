"""Tree operators for area hierarchies stored two ways at once.

Areas carry both a nested-set interval ``[lft, rgt]`` and a parent pointer.
Nested-set questions (depth, ancestors, descendant counts) are answered from
the intervals with the dyadic ``stabbing_join`` -- no nested-loop join and no
per-row query. Parent-pointer questions (depth, root, path) are answered by
pointer jumping: every round each unresolved node jumps to its anchor's
anchor, so chains of length ``d`` resolve in ``log2(d)`` rounds of one join
each; the state is checkpointed between rounds to cut lineage. Neither
approach assumes the data is a well-formed tree: NULL bounds, inverted
intervals, dangling parents and cycles all have defined answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.functions.columns import floor_half
from tableshift.operators.intervals import stabbing_join
from tableshift.operators.joins import skew_join
from tableshift.operators.keys import dense_index
from tableshift.session import reliable_checkpoint


# ----------------------------------------------------------------- nested sets
def descendant_count(lft: str = "lft", rgt: str = "rgt"):
    """``floor((rgt - lft - 1) / 2)`` with NULL bounds read as 0.

    This is the descendant count a nested-set interval implies; it is -1 for
    an empty interval and rounds toward negative infinity.
    """
    return floor_half(F.coalesce(F.col(rgt), F.lit(0)) - F.coalesce(F.col(lft), F.lit(0)) - 1)


def containment_pairs(
    nodes: DataFrame, id_col: str = "id", lft: str = "lft", rgt: str = "rgt"
) -> DataFrame:
    """``(area_id, ancestor_id)`` for rows ``a``, ``b`` with ``b.lft <= a.lft`` and
    ``b.rgt >= a.rgt``, both with non-NULL bounds; each row pairs with itself.

    For an area with ``lft <= rgt`` every ancestor is a well-formed interval
    holding the point ``a.lft``. For an inverted area (``lft > rgt``) the
    ancestors are those well-formed intervals, plus every row whose ``rgt``
    falls in ``[a.rgt, a.lft - 1]`` and whose ``lft <= a.lft``. The two sets
    are disjoint, so both are stabbing joins and no pair is produced twice.
    """
    base = nodes.where(F.col(lft).isNotNull() & F.col(rgt).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lft).alias("_l"), F.col(rgt).alias("_r")
    )
    a = base.select(F.col("_id").alias("area_id"), F.col("_l").alias("a_l"), F.col("_r").alias("a_r"))
    b = base.select(F.col("_id").alias("ancestor_id"), F.col("_l").alias("b_l"), F.col("_r").alias("b_r"))

    holding = stabbing_join(a, "a_l", b.where(F.col("b_l") <= F.col("b_r")), "b_l", "b_r").where(
        F.col("b_r") >= F.col("a_r")
    )
    inverted = a.where(F.col("a_l") > F.col("a_r")).withColumn("a_top", F.col("a_l") - 1)
    below = stabbing_join(b, "b_r", inverted, "a_r", "a_top").where(F.col("b_l") <= F.col("a_l"))
    return holding.select("area_id", "ancestor_id").unionByName(below.select("area_id", "ancestor_id"))


def nested_set_depth(
    nodes: DataFrame, id_col: str = "id", lft: str = "lft", rgt: str = "rgt"
) -> DataFrame:
    """``(area_id, depth)``: how many rows' intervals contain each row's, itself
    included; 0 when its own bounds are NULL. Activity plays no part."""
    counts = containment_pairs(nodes, id_col, lft, rgt).groupBy("area_id").agg(
        F.count(F.lit(1)).alias("depth")
    )
    ids = nodes.select(F.col(id_col).alias("area_id"))
    return ids.join(counts, "area_id", "left").select(
        "area_id", F.coalesce(F.col("depth"), F.lit(0)).cast("long").alias("depth")
    )


# ------------------------------------------------------------- parent pointers
_PENDING, _DONE, _BROKEN = "pending", "done", "broken"


def parent_chains(
    nodes: DataFrame,
    id_col: str = "id",
    parent_col: str = "parent_id",
    name_col: str | None = None,
) -> DataFrame:
    """Follow parent pointers from every row to its root.

    A root is a row whose parent is NULL or 0. A chain that reaches a parent id
    matching no row, or revisits a row, is broken, and so is every chain that
    runs into a broken one. Returns one row per input row: ``area_id``,
    ``depth`` (rows on the chain, root and self included), ``root_id``,
    ``id_path`` (root first) and, with ``name_col``, ``name_path`` -- all NULL
    on a broken chain.

    Pointer jumping: a pending row knows the segment from itself up to (not
    including) its anchor. Each round joins pending rows with their anchors'
    state: a resolved anchor resolves the row, a broken one breaks it, a
    pending one doubles the segment. A segment that holds a row twice, or is
    about to return to a row it holds, has found a cycle; so a chain of length
    ``d`` (tail plus cycle) is settled after about ``log2(d)`` rounds. Segments
    are carried as id arrays, so the state is ``O(rows x depth)``, which suits
    the shallow trees of geography and catalogues.
    """
    names = F.col(name_col) if name_col else F.lit(None).cast("string")
    base = nodes.select(
        F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), names.alias("name")
    )
    total = base.count()
    exists = base.select(F.col("id").alias("parent"), F.lit(True).alias("_found"))
    linked = skew_join(base, exists, ["parent"], "left", salt_by=["id"])
    is_root = F.col("parent").isNull() | (F.col("parent") == 0)
    state = linked.select(
        "id",
        F.when(is_root, _DONE).when(F.col("_found"), _PENDING).otherwise(_BROKEN).alias("status"),
        F.when(is_root | ~F.coalesce(F.col("_found"), F.lit(False)), None)
        .otherwise(F.col("parent"))
        .alias("anc"),
        F.lit(1).cast("long").alias("len"),
        F.array("id").alias("seg_ids"),
        F.array("name").alias("seg_names"),
        F.when(is_root, F.lit(1)).cast("long").alias("depth"),
        F.when(is_root, F.col("id")).alias("root_id"),
        F.when(is_root, F.array("id")).alias("path_ids"),
        F.when(is_root, F.array("name")).alias("path_names"),
    )
    state = reliable_checkpoint(state)

    while state.where(F.col("status") == _PENDING).limit(1).count() > 0:
        anchors = state.select(
            F.col("id").alias("anc"),
            *[F.col(c).alias(f"a_{c}") for c in state.columns if c != "id"],
        )
        pending = state.where(F.col("status") == _PENDING)
        settled = state.where(F.col("status") != _PENDING)
        j = skew_join(pending, anchors, ["anc"], "left", salt_by=["id"])
        a_status = F.col("a_status")
        new_len = F.col("len") + F.col("a_len")
        done, broke = a_status == _DONE, (a_status == _BROKEN) | a_status.isNull()
        new_seg = F.concat("seg_ids", "a_seg_ids")
        revisits = (
            (new_len > total)
            | F.array_contains(new_seg, F.col("a_anc"))
            | (F.size(F.array_distinct(new_seg)) < F.size(new_seg))
        )
        stop = done | broke | (~done & revisits)
        jumped = j.select(
            "id",
            F.when(done, _DONE).when(stop, _BROKEN).otherwise(_PENDING).alias("status"),
            F.when(stop, None).otherwise(F.col("a_anc")).alias("anc"),
            new_len.alias("len"),
            F.concat("seg_ids", "a_seg_ids").alias("seg_ids"),
            F.concat("seg_names", "a_seg_names").alias("seg_names"),
            F.when(done, F.col("len") + F.col("a_depth")).alias("depth"),
            F.when(done, F.col("a_root_id")).alias("root_id"),
            F.when(done, F.concat("seg_ids", "a_path_ids")).alias("path_ids"),
            F.when(done, F.concat("seg_names", "a_path_names")).alias("path_names"),
        )
        state = reliable_checkpoint(settled.unionByName(jumped))

    out = [
        F.col("id").alias("area_id"),
        F.col("depth").cast("int").alias("depth"),
        "root_id",
        F.reverse("path_ids").alias("id_path"),
    ]
    if name_col:
        out.append(F.reverse("path_names").alias("name_path"))
    return state.select(*out)


def nested_set_from_parents(chains: DataFrame, nodes: DataFrame, id_col="id", parent_col="parent_id"):
    """Number an unbroken forest as nested sets by a depth-first walk.

    Roots are visited in ascending id and, under each node, its children in
    ascending id; one counter gives ``lft`` on entering and ``rgt`` on leaving.
    That walk visits nodes in the lexicographic order of their root-first id
    paths, so a node's pre-order position ``p`` (1-based) is its rank by path,
    computed with ``dense_index`` (no single-task window). Then
    ``lft = 2p - depth`` and ``rgt = lft + 2 * size - 1``, where ``size`` counts
    the node and its descendants: the nodes whose path passes through it.
    """
    forest = chains.where(F.col("id_path").isNotNull())
    sizes = (
        forest.select(F.explode("id_path").alias("area_id"))
        .groupBy("area_id")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    ranked = dense_index(forest.select("area_id", "id_path", "depth"), [F.col("id_path").asc()], "pos")
    parents = nodes.select(F.col(id_col).alias("area_id"), F.col(parent_col).alias("parent_id"))
    lft = 2 * F.col("pos") - F.col("depth")
    return (
        ranked.join(sizes, "area_id")
        .join(parents, "area_id")
        .select(
            "area_id",
            F.when(F.col("depth") == 1, F.lit(0)).otherwise(F.col("parent_id")).cast("long").alias("parent_id"),
            lft.cast("int").alias("lft"),
            (lft + 2 * F.col("size") - 1).cast("int").alias("rgt"),
            F.col("depth").cast("int").alias("depth"),
        )
    )
