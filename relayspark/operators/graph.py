"""Iterative graph operators on DataFrames: components, parent chains, subtree sizes.

Each algorithm runs a logarithmic number of rounds (in the graph's size or
depth) of joins and aggregations. Every round's state is checkpointed to the
shared checkpoint folder so lineage stays short and a lost executor only
recomputes the current round. No step limit applies: loops run until the
state stops changing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.session import Scratch, checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it with short lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _digest(edges: DataFrame) -> tuple:
    """A count and two order-free hash sums that tell whether an edge set changed."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.shiftright(h, 24))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component`` where ``component`` is the smallest id in the connected
    component, for undirected ``edges(src, dst)`` over ``vertices(id)``.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until the edge set is stable.
    Edges are kept once, larger id first. The smallest neighbour per node is
    written out before it is joined, so that both join sides are shuffled and
    adaptive execution can split the edges of a hub.
    """
    scratch = Scratch(edges.sparkSession, "components")
    current = scratch.store(
        edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("u") != F.col("v"))).distinct())
    before = _digest(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = scratch.store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = scratch.store(
            both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = scratch.store(large.groupBy("u").agg(F.min("v").alias("m")))
        small = scratch.store(
            large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())
        scratch.drop(current, low, large, least)
        current, after = small, _digest(small)
        if after == before:
            break
        before = after
    label = current.groupBy("u").agg(F.min("v").alias("component"))
    return vertices.select("id").distinct().join(label, vertices["id"] == label["u"], "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def _resolve(state: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pointer jumping until no unresolved node can reach a resolved one.

    ``state(id, ptr, dist)``: ``ptr`` is an ancestor ``dist`` steps up.
    ``resolved(id, root_id, depth)``. Returns the grown ``resolved`` and the
    nodes that can never resolve (their chains end in a cycle). Every round
    resolves at least one node of any finite chain, and pointers double in
    length, so finite chains of depth d finish in O(log d) rounds. A pointer to a
    resolved node is followed in the very next round, so a round only reads and
    writes the nodes that the one before has resolved.
    """
    found = [resolved]
    while True:
        hit = state.join(found[-1].select(F.col("id").alias("ptr"), F.col("root_id").alias("_r"),
                                         F.col("depth").alias("_d")), "ptr")
        newly = hit.select("id", F.col("_r").alias("root_id"), (F.col("dist") + F.col("_d")).alias("depth"))
        newly = cut_lineage(newly)
        if newly.limit(1).count() == 0:
            return reduce(DataFrame.unionByName, found), state
        found.append(newly)
        rest = state.join(newly.select("id"), "id", "left_anti")
        jumped = rest.join(
            rest.select(F.col("id").alias("pid"), F.col("ptr").alias("pptr"), F.col("dist").alias("pdist")),
            F.col("ptr") == F.col("pid"), "left")
        state = cut_lineage(jumped.select(
            "id",
            F.when(F.col("pid").isNull(), F.col("ptr")).otherwise(F.col("pptr")).alias("ptr"),
            F.when(F.col("pid").isNull(), F.col("dist")).otherwise(F.col("dist") + F.col("pdist")).alias("dist")))


def chase_parents(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links to the start of each chain.

    ``nodes(id, parent)`` with unique ids; ``parent`` is NULL or an id of
    ``nodes``. Returns ``id, root_id, depth, on_cycle``: a node whose chain
    ends at a node without parent gets that node and the number of steps. If
    the chain enters a cycle, ``root_id`` is the smallest id on the cycle and
    ``depth`` the steps to the first cycle node (0 on the cycle).
    """
    roots = nodes.where(F.col("parent").isNull()).select("id", F.col("id").alias("root_id"),
                                                          F.lit(0).cast("long").alias("depth"))
    state = nodes.where(F.col("parent").isNotNull()).select(
        "id", F.col("parent").alias("ptr"), F.lit(1).cast("long").alias("dist"))
    resolved, stuck = _resolve(cut_lineage(state), cut_lineage(roots))
    n_stuck = stuck.count()
    if n_stuck == 0:
        return resolved.select("id", "root_id", F.col("depth").cast("int").alias("depth"),
                               F.lit(False).alias("on_cycle"))
    # Nodes left are on a cycle or lead into one. After 2^k >= n_stuck doubling
    # steps every pointer sits on a cycle and each cycle node's path minimum
    # covers its whole cycle.
    cyc = nodes.join(stuck.select("id"), "id").select(
        "id", F.col("parent").alias("ptr"), F.col("id").alias("segmin"))
    cyc = cut_lineage(cyc)
    steps = 1
    while steps < n_stuck:
        other = cyc.select(F.col("id").alias("pid"), F.col("ptr").alias("pptr"), F.col("segmin").alias("pmin"))
        cyc = cut_lineage(cyc.join(other, F.col("ptr") == F.col("pid")).select(
            "id", F.col("pptr").alias("ptr"), F.least("segmin", "pmin").alias("segmin")))
        steps *= 2
    on_cycle = cyc.select(F.col("ptr").alias("id")).distinct()
    cycle_min = on_cycle.join(cyc, "id").select("id", F.col("segmin").alias("root_id"))
    cycle_roots = cut_lineage(cycle_min.select("id", "root_id", F.lit(0).cast("long").alias("depth")))
    tails = nodes.join(stuck.select("id"), "id").join(on_cycle, "id", "left_anti").select(
        "id", F.col("parent").alias("ptr"), F.lit(1).cast("long").alias("dist"))
    tail_resolved, _ = _resolve(cut_lineage(tails), cycle_roots)
    out = resolved.select("id", "root_id", "depth", F.lit(False).alias("on_cycle")).unionByName(
        tail_resolved.join(on_cycle.withColumn("on_cycle", F.lit(True)), "id", "left").select(
            "id", "root_id", "depth", F.coalesce("on_cycle", F.lit(False)).alias("on_cycle")))
    return out.select("id", "root_id", F.col("depth").cast("int").alias("depth"), "on_cycle")


def descendant_counts(nodes: DataFrame, chains: DataFrame) -> DataFrame:
    """``id, n_descendants``: distinct nodes that reach ``id`` by following
    parents one or more steps, itself excluded even on a cycle.

    Cycle edges are cut so the rest is a forest; subtree sizes come from
    ancestor doubling: with ``A_k`` the 2^k-th ancestor and ``D_k(x)`` the
    nodes within 2^k - 1 steps below x (x included),
    ``D_{k+1}(x) = D_k(x) + sum(D_k(z) for z with A_k(z) = x)``. A node on a
    cycle is reached by every node of its component, so its count is the
    component size minus one.
    """
    on_cycle = chains.where("on_cycle").select("id")
    forest = nodes.join(on_cycle.withColumn("_c", F.lit(True)), "id", "left").select(
        "id", F.when(F.col("_c").isNull(), F.col("parent")).alias("anc"))
    state = cut_lineage(forest.select("id", "anc", F.lit(1).cast("long").alias("d")))
    while state.where(F.col("anc").isNotNull()).limit(1).count() > 0:
        contrib = state.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("id")).agg(
            F.sum("d").alias("add"))
        up = state.select(F.col("id").alias("_aid"), F.col("anc").alias("_aanc"))
        nxt = (state.join(contrib, "id", "left")
               .join(up, F.col("anc") == F.col("_aid"), "left")
               .select("id", F.col("_aanc").alias("anc"),
                       (F.col("d") + F.coalesce("add", F.lit(0))).alias("d")))
        state = cut_lineage(nxt)
    sizes = chains.groupBy("root_id").agg(F.count(F.lit(1)).alias("_size"))
    cyc = chains.where("on_cycle").join(sizes, "root_id").select("id", (F.col("_size") - 1).alias("_cn"))
    return state.join(cyc, "id", "left").select(
        "id", F.coalesce("_cn", F.col("d") - 1).cast("long").alias("n_descendants"))
