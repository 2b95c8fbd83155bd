"""Asset forests as adjacency lists: roots, depths, orphans, cycles and synchronisation.

Walking parent links is done by pointer jumping: every node keeps a pointer
to an ancestor and the number of steps to it, and each round replaces the
pointer by the pointer's pointer, so a chain of length L is resolved in about
log2(L) rounds of one join each.  Each round's state is written to the shared
checkpoint folder and read back, which cuts the lineage and lets a lost
executor resume from the last round.  The loop ends when a round settles no
node; the nodes left are on a cycle or below one.  There is no depth limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import tables
from millrace.functions import metadata as M
from millrace.session import checkpoint_root, new_warehouse

EMPTY_STRINGS = "array<string>"


def _empty():
    return F.array().cast(EMPTY_STRINGS)


def _stored_round(state: DataFrame, folder: str) -> DataFrame:
    """``state`` written as the next round in ``folder`` and read back, its size unknown to the planner.

    A checkpoint keeps the planner's size estimate.  Each join multiplies the
    estimates of both sides, so over rounds of self-joins the number doubles
    its digits every time, until it fills the driver's memory.  Files are
    estimated anew, but by their compressed size, which would get large forests
    broadcast.  The empty frame has no estimate, so that joins go by the sizes
    measured while they run.
    """
    spark = state.sparkSession
    unknown_size = spark.createDataFrame(spark.sparkContext.emptyRDD(), state.schema)
    return tables.add_run(state, folder).unionByName(unknown_size)


def walk(nodes: DataFrame, label: str | None = None, paths: bool = True) -> DataFrame:
    """Resolve every node of ``nodes`` (``node``, ``parent`` [, ``label``]) to the top of its chain.

    Returns ``node, top, depth, status, missing, ancestors, names``:

    * ``status`` is ``ok`` when the chain ends at a root (NULL parent),
      ``orphan`` when it reaches a parent that is not a node, ``cycle`` when
      it never ends.
    * ``top`` is the root for ``ok``, the topmost existing node for
      ``orphan``, NULL for ``cycle``; ``depth`` the steps to ``top``.
    * ``missing`` is the absent parent of an orphan chain.
    * ``ancestors`` (ids) and ``names`` (labels) run from ``top`` down to the
      node's parent.

    ``paths=False`` leaves ``ancestors`` and ``names`` empty, so callers that
    need only tops, depths and statuses do not move per-node arrays through
    every round.  ``node`` must be unique.
    """
    rounds = new_warehouse(nodes.sparkSession, "forest-walk")
    lab = F.col(label) if label else F.lit(None).cast("string")
    n = nodes.select(F.col("node"), F.col("parent"), lab.alias("label"))
    parents = n.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
    j = n.join(parents, n["parent"] == parents["p_node"], "left")
    is_root = F.col("parent").isNull()
    is_orphan = F.col("parent").isNotNull() & F.col("p_node").isNull()
    linked = F.col("p_node").isNotNull()
    start = j.select(
        "node",
        F.when(linked, F.col("parent")).otherwise(F.col("node")).alias("ptr"),
        F.when(linked, F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.when(is_root, F.lit("ok")).when(is_orphan, F.lit("orphan")).alias("term"),
        F.when(is_orphan, F.col("parent")).alias("missing"),
        (F.when(linked, F.array(F.col("parent"))).otherwise(_empty()) if paths else _empty()).alias("ancestors"),
        (F.when(linked, F.array(F.col("p_label"))).otherwise(_empty()) if paths else _empty()).alias("names"),
    )
    state = _stored_round(start, rounds)
    settled = state.filter(F.col("term").isNotNull()).count()
    while True:
        active = state.filter(F.col("term").isNull())
        target = state.select(
            F.col("node").alias("s_node"),
            F.col("ptr").alias("s_ptr"),
            F.col("dist").alias("s_dist"),
            F.col("term").alias("s_term"),
            F.col("missing").alias("s_missing"),
            F.col("ancestors").alias("s_ancestors"),
            F.col("names").alias("s_names"),
        )
        stepped = active.join(target, active["ptr"] == target["s_node"], "inner").select(
            "node",
            F.col("s_ptr").alias("ptr"),
            (F.col("dist") + F.col("s_dist")).alias("dist"),
            F.col("s_term").alias("term"),
            F.col("s_missing").alias("missing"),
            F.concat("s_ancestors", "ancestors").alias("ancestors"),
            F.concat("s_names", "names").alias("names"),
        )
        nxt = _stored_round(state.filter(F.col("term").isNotNull()).unionByName(stepped), rounds)
        now = nxt.filter(F.col("term").isNotNull()).count()
        state = nxt
        if now == settled:
            break
        settled = now
    done = F.col("term").isNotNull()
    return state.select(
        "node",
        F.when(done, F.col("ptr")).alias("top"),
        F.when(done, F.col("dist")).cast("int").alias("depth"),
        F.coalesce(F.col("term"), F.lit("cycle")).alias("status"),
        "missing",
        F.when(done, F.col("ancestors")).alias("ancestors"),
        F.when(done, F.col("names")).alias("names"),
    )


def upward_reach(nodes: DataFrame) -> DataFrame:
    """``(node, reached)``: every node of ``nodes(node, parent)`` with itself and all nodes above it, each once.

    Parents that aren't nodes end the way; a cycle is gone round once.  Each
    round doubles the steps looked up, until no node reaches any further.
    """
    checkpoint_root(nodes.sparkSession)
    known = nodes.select(F.col("node").alias("ptr")).distinct()
    state = nodes.select("node", F.col("parent").alias("ptr")).join(known, "ptr", "left_semi")
    tops = nodes.join(state.select("node"), "node", "left_anti").select("node", F.lit(None).cast("string").alias("ptr"))
    state = state.select("node", "ptr").unionByName(tops).withColumn("reached", F.array("node")).checkpoint(eager=True)
    while True:
        above = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("next"), F.col("reached").alias("more"))
        climbing = state.filter(F.col("ptr").isNotNull()).join(above, "ptr").select(
            "node", F.col("next").alias("ptr"), F.array_union("reached", "more").alias("reached"),
            (F.size(F.array_except("more", "reached")) > 0).alias("grown"),
        )
        settled = state.filter(F.col("ptr").isNull()).withColumn("grown", F.lit(False))
        looked = settled.unionByName(climbing).checkpoint(eager=True)
        state = looked.drop("grown")
        if looked.filter("grown").isEmpty():
            return state.select("node", "reached")


def cycle_details(nodes: DataFrame, walked: DataFrame) -> DataFrame:
    """For nodes on or below a cycle: ``node, on_cycle, cycle_min, entry``.

    ``cycle_min`` is the smallest id on the node's cycle (for cycle members),
    ``entry`` the first cycle node met walking up (for nodes below a cycle).
    Pointer doubling with a running minimum finds both in log2(n) rounds over
    only the cycle-bound nodes.
    """
    bound = walked.filter(F.col("status") == "cycle").select("node").join(nodes.select("node", "parent"), "node")
    rounds = new_warehouse(nodes.sparkSession, "forest-cycles")
    bound = _stored_round(bound, rounds)
    n = bound.count()
    schema = "node string, on_cycle boolean, cycle_min string, entry string"
    if n == 0:
        return nodes.sparkSession.createDataFrame([], schema)
    state = bound.select("node", F.col("parent").alias("ptr"), F.col("node").alias("mn"))
    for _ in range(int(math.ceil(math.log2(n))) + 1):
        other = state.select(F.col("node").alias("o_node"), F.col("ptr").alias("o_ptr"), F.col("mn").alias("o_mn"))
        stepped = state.join(other, state["ptr"] == other["o_node"]).select(
            "node", F.col("o_ptr").alias("ptr"), F.least("mn", "o_mn").alias("mn")
        )
        state = _stored_round(stepped, rounds)
    members = state.select(F.col("ptr").alias("node")).distinct().withColumn("on_cycle", F.lit(True))
    flagged = bound.join(members, "node", "left").withColumn("on_cycle", F.coalesce("on_cycle", F.lit(False)))
    cut = flagged.select("node", F.when(F.col("on_cycle"), F.lit(None)).otherwise(F.col("parent")).alias("parent"))
    entries = walk(cut, paths=False).select("node", F.col("top").alias("entry"))
    return (
        flagged.join(state.select("node", "mn"), "node")
        .join(entries, "node", "left")
        .select(
            "node",
            "on_cycle",
            F.when(F.col("on_cycle"), F.col("mn")).alias("cycle_min"),
            F.when(~F.col("on_cycle"), F.col("entry")).alias("entry"),
        )
    )


def rejects(nodes: DataFrame, walked: DataFrame) -> DataFrame:
    """Nodes that no root reaches, with ``reason`` and ``bad_ancestor``.

    ``unknown_parent``: the node's own parent is absent (bad ancestor: that id).
    ``cycle``: the node is on a cycle (bad ancestor: the smallest id on it).
    ``below_rejected``: the node hangs below one of those (bad ancestor: the
    nearest such node).
    """
    orphans = walked.filter(F.col("status") == "orphan").select(
        F.col("node").alias("external_id"),
        F.when(F.col("depth") == 0, F.lit("unknown_parent")).otherwise(F.lit("below_rejected")).alias("reason"),
        F.when(F.col("depth") == 0, F.col("missing")).otherwise(F.col("top")).alias("bad_ancestor"),
    )
    cyc = cycle_details(nodes, walked).select(
        F.col("node").alias("external_id"),
        F.when(F.col("on_cycle"), F.lit("cycle")).otherwise(F.lit("below_rejected")).alias("reason"),
        F.coalesce("cycle_min", "entry").alias("bad_ancestor"),
    )
    return orphans.unionByName(cyc)


def tree_paths(assets: DataFrame) -> DataFrame:
    """Root, depth and status of every stored asset with an external id."""
    nodes = assets.filter(F.col("external_id").isNotNull()).select(
        F.col("external_id").alias("node"), F.col("parent_external_id").alias("parent")
    )
    w = walk(nodes, paths=False)
    return w.select(
        F.col("node").alias("external_id"),
        F.when(F.col("status") == "ok", F.col("top")).alias("root_external_id"),
        F.when(F.col("status") != "cycle", F.col("depth")).alias("depth"),
        "status",
    )


ASSET_COLUMNS = ["external_id", "parent_external_id", "name", "description", "source", "labels", "metadata"]


def _label_set(c):
    return F.array_sort(F.array_distinct(F.coalesce(c, _empty())))


def sync_plan(desired: DataFrame, stored: DataFrame, desired_walk: DataFrame | None = None) -> DataFrame:
    """Per asset, the action that makes the stored trees match the desired forest.

    Desired nodes no desired root reaches are ``rejected``.  The stored scope
    is every stored asset whose topmost ancestor is a desired root; stored
    assets outside it are left alone.  ``desired_walk`` is :func:`walk` of the
    desired forest when the caller already has it.
    """
    if desired_walk is None:
        d_nodes = desired.select(F.col("external_id").alias("node"), F.col("parent_external_id").alias("parent"))
        desired_walk = walk(d_nodes, paths=False)
    d_walk = desired_walk.select(F.col("node").alias("external_id"), F.col("status").alias("d_status"))
    roots = desired.filter(F.col("parent_external_id").isNull()).select(F.col("external_id").alias("scope_top"))
    s_nodes = stored.filter(F.col("external_id").isNotNull()).select(
        F.col("external_id").alias("node"), F.col("parent_external_id").alias("parent")
    )
    s_walk = walk(s_nodes, paths=False).select(F.col("node").alias("external_id"), F.col("top").alias("scope_top"))
    in_scope = s_walk.join(roots, "scope_top", "left_semi").select("external_id").withColumn("in_scope", F.lit(True))
    d = desired.join(d_walk, "external_id").select(*[F.col(c).alias(f"d_{c}") for c in ASSET_COLUMNS], "d_status")
    s = stored.filter(F.col("external_id").isNotNull()).select(*[F.col(c).alias(f"s_{c}") for c in ASSET_COLUMNS])
    s = s.join(in_scope, s["s_external_id"] == in_scope["external_id"], "left").drop("external_id")
    j = d.join(s, d["d_external_id"] == s["s_external_id"], "full_outer")
    stored_here = F.col("s_external_id").isNotNull()
    wanted = F.col("d_external_id").isNotNull()
    accepted = wanted & (F.col("d_status") == "ok")
    action = (
        F.when(wanted & (F.col("d_status") != "ok"), F.lit("rejected"))
        .when(accepted & ~stored_here, F.lit("insert"))
        .when(accepted & _differs(), F.lit("update"))
        .when(accepted, F.lit("unchanged"))
        .when(F.coalesce(F.col("in_scope"), F.lit(False)), F.lit("delete"))
    )
    out = j.withColumn("action", action).filter(F.col("action").isNotNull())
    pick = [
        F.when(F.col("action") == "delete", F.col(f"s_{c}")).otherwise(F.col(f"d_{c}")).alias(c) for c in ASSET_COLUMNS
    ]
    return out.select(*pick, "action")


def _differs() -> Column:
    """Whether the asset in the columns ``d_...`` differs from that in ``s_...``."""
    return (
        ~F.col("d_parent_external_id").eqNullSafe(F.col("s_parent_external_id"))
        | ~F.col("d_name").eqNullSafe(F.col("s_name"))
        | ~F.col("d_description").eqNullSafe(F.col("s_description"))
        | ~F.col("d_source").eqNullSafe(F.col("s_source"))
        | (_label_set(F.col("d_labels")) != _label_set(F.col("s_labels")))
        | ~M.sorted_entries(F.col("d_metadata")).eqNullSafe(M.sorted_entries(F.col("s_metadata")))
    )


def reachable(forest: DataFrame) -> DataFrame:
    """The assets of ``forest`` that lead to a root through their parents."""
    nodes = forest.select(F.col("external_id").alias("node"), F.col("parent_external_id").alias("parent"))
    rooted = walk(nodes, paths=False).filter("status = 'ok'").select(F.col("node").alias("external_id"))
    return forest.join(rooted, "external_id", "left_semi").select(*ASSET_COLUMNS)


def forest_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the reachable assets of one forest into those of another: one row with an ``action`` per changed asset.

    An asset whose parents no longer lead to a root goes, and everything below
    it too; if they lead to one again, all come back.  Deleted assets keep
    their old values.
    """
    d = reachable(new).select(*[F.col(c).alias(f"d_{c}") for c in ASSET_COLUMNS])
    s = reachable(old).select(*[F.col(c).alias(f"s_{c}") for c in ASSET_COLUMNS])
    both = d.join(s, F.col("d_external_id") == F.col("s_external_id"), "full_outer")
    deleted = F.col("d_external_id").isNull()
    action = F.when(deleted, "delete").when(F.col("s_external_id").isNull(), "insert").when(_differs(), "update")
    values = [F.when(deleted, F.col(f"s_{c}")).otherwise(F.col(f"d_{c}")).alias(c) for c in ASSET_COLUMNS]
    return both.withColumn("action", action).filter("action IS NOT NULL").select(*values, "action")


class IdCollision(ValueError):
    """Raised when a new asset's derived id is already used by another stored asset."""


def changed_assets(stored: DataFrame, plan: DataFrame, run_time_ms: int) -> DataFrame:
    """The rows of the stored table that a plan changes, with ``_deleted`` true for those to remove.

    Inserts and updates get ``run_time_ms`` as their update time.  Updated
    assets keep their ids; inserted ones get ``xxhash64(external_id)``, checked
    against the stored ids and each other (the check reads at most one row).
    """
    changed = plan.filter(F.col("action").isin("insert", "update", "delete"))
    current = stored.select("external_id", "id", "data_set_id")
    enriched = changed.join(current, "external_id", "left").select(
        F.coalesce(F.col("id"), F.xxhash64("external_id")).alias("id"),
        *ASSET_COLUMNS,
        "data_set_id",
        F.lit(run_time_ms).cast("bigint").alias("last_updated_time"),
        (F.col("action") == "delete").alias("_deleted"),
    )
    inserted = enriched.filter("NOT _deleted").join(current.select("external_id"), "external_id", "left_anti").select("id", "external_id")
    taken = stored.select("id").unionByName(inserted.groupBy("id").count().filter("count > 1").select("id"))
    clash = inserted.join(taken, "id", "left_semi").limit(1).collect()
    if clash:
        raise IdCollision(f"derived id {clash[0]['id']} of {clash[0]['external_id']!r} is already in use")
    return enriched


def apply_sync(stored: DataFrame, plan: DataFrame, run_time_ms: int) -> DataFrame:
    """The stored table after applying a plan: inserts and updates written, deletes removed (:func:`changed_assets`)."""
    changed = changed_assets(stored, plan, run_time_ms)
    kept = stored.join(changed.select("external_id"), "external_id", "left_anti")
    return kept.unionByName(changed.filter("NOT _deleted").select(*stored.columns))
