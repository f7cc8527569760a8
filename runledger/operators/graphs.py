"""Graph algorithms implemented as iterative joins.

Each takes an edge list, ``links``, with the columns ``node`` and ``parent``, and runs to convergence
regardless of graph depth. Every iteration is checkpointed to shared storage, which keeps query plans
short and limits the cost of a lost executor to one iteration. Only unresolved work is rewritten.
"""

from collections.abc import Callable
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.numbers import floor_div
from runledger.operators import ordered
from runledger.operators.joins import SkewedRows, join_lookup, key_filter
from runledger.sources import files
from runledger.sources.scratch import materialize, scratch_path, stores_result
from runledger.sources.sinks import write_table
from runledger.sources.tables import read_or_empty

_WORD_BITS = 64
_JUMPS_PER_PASS = 3


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of every non-root ``node`` in a forest.

    Uses pointer jumping with three jumps per iteration, so depth d takes log4(d) iterations.
    Ancestors are read directly from storage, which lets adaptive query execution (AQE) split hot keys.
    """
    spark = links.sparkSession
    path = scratch_path(links.sparkSession)
    init_cols = [
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("settled"),
    ]
    pointers = materialize(links.select("node", *init_cols))
    for iteration in count():
        ancestors = pointers.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "settled").alias("above"),
        )
        active = pointers.filter(~F.col("settled"))
        for _ in range(_JUMPS_PER_PASS):
            active = active.join(ancestors, "root", "left").select(
                "node",
                F.coalesce("above.root", "root").alias("root"),
                (F.col("depth") + F.zeroifnull("above.depth")).alias("depth"),
                F.coalesce("above.settled", F.lit(True)).alias("settled"),
            )
        write_table(active, f"{path}/pass={iteration}", ["settled"])
        checkpoints = read_or_empty(
            spark, path, active.withColumn("pass", F.lit(iteration)).schema
        )
        pointers = checkpoints.filter(F.col("settled") | (F.col("pass") == iteration))
        if not files.exists(spark, f"{path}/pass={iteration}/settled=false"):
            return pointers.select("node", "root", "depth")


@stores_result
def connected_components(links: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with its ``component``, identified by one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the nearby
    node with the lowest hash. Each iteration shrinks the graph by a constant fraction, regardless of
    topology, and never increases the edge count.
    """
    directed = links.filter(F.col("node") != F.col("parent")).select(
        "node", F.col("parent").alias("neighbour")
    )
    edges = materialize(directed.union(directed.select("neighbour", "node")))
    contractions = []
    while (remaining := SkewedRows.measure(edges, ["node"])).count:
        leaders = materialize(_elect_leaders(remaining, seed=len(contractions)))
        contractions.append(leaders)
        # Edges are stored in both directions, so relabel one endpoint, swap, and repeat to relabel both.
        swapped = remaining.join(leaders).select(
            F.col("neighbour").alias("node"), F.col("leader").alias("neighbour")
        )
        merged = (
            replace(remaining, rows=swapped)
            .join(leaders)
            .select(F.col("leader").alias("node"), "neighbour")
        )
        edges = materialize(
            merged.filter(F.col("node") != F.col("neighbour")).distinct()
        )

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for leaders in reversed(contractions):
        relabelled = join_lookup(
            leaders, materialize(labels).toDF("leader", "component"), ["leader"], "left"
        )
        labels = relabelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _elect_leaders(edges: SkewedRows, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node within two hops, so that a star graph contracts in one iteration."""

    def hash_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("holder"),
        )

    one_hop = edges.rows.groupBy("node").agg(
        F.min(F.least(hash_priority("node"), hash_priority("neighbour"))).alias("best")
    )
    two_hop = edges.join(one_hop).groupBy(F.col("neighbour").alias("node"))
    return two_hop.agg(F.min("best")["holder"].alias("leader"))


@stores_result
def best_paths(
    terms: DataFrame,
    extend: Callable[[Column, Column], Column],
    best: Callable[[Column], Column],
) -> DataFrame:
    """Return the ``value`` of the best path from each ``node`` back to a start node in a DAG.

    Each row of ``terms`` is a candidate path for a node. Its value is ``value`` if ``parent`` is null, or
    ``extend(value of the parent, value)`` otherwise. ``best`` is the aggregate that selects among candidates.
    ``extend`` must be associative and distribute over ``best``, and every parent needs its own row in ``terms``.

    Each iteration replaces a path through a parent with that parent's own paths, provided at most one of
    them is unresolved. The number of unresolved paths never grows, and chain lengths halve each iteration.
    Resolved paths stay in their checkpoint and are carried forward only while an unresolved path depends on them.
    """
    spark = terms.sparkSession
    base_dir = scratch_path(terms.sparkSession)
    iterations = count()
    is_unresolved = F.col("parent").isNotNull()
    best_value = best(F.col("value")).alias("value")

    def checkpoint_best(paths: DataFrame) -> DataFrame:
        best_df = paths.groupBy("node", "parent").agg(best_value)
        output_dir = f"{base_dir}/pass={next(iterations)}"
        write_table(best_df, output_dir)
        return read_or_empty(spark, output_dir, best_df.schema)

    terms = checkpoint_best(terms)
    while (
        unresolved := SkewedRows.measure(terms.filter(is_unresolved), ["parent"])
    ).count:
        branching_nodes = (
            terms.filter(is_unresolved)
            .groupBy("node")
            .count()
            .filter(F.col("count") > 1)
        )
        parent_paths = terms.join(branching_nodes, "node", "left_anti").select(
            F.col("node").alias("parent"), F.struct("parent", "value").alias("above")
        )
        is_unmatched = F.col("above").isNull()
        extended = unresolved.join(parent_paths, "left").select(
            "node",
            F.when(is_unmatched, F.col("parent"))
            .otherwise(F.col("above.parent"))
            .alias("parent"),
            F.when(is_unmatched, F.col("value"))
            .otherwise(extend(F.col("above.value"), F.col("value")))
            .alias("value"),
        )
        parents = unresolved.rows.select(F.col("parent").alias("node")).distinct()
        terms = checkpoint_best(
            terms.filter(~is_unresolved)
            .join(parents, "node", "left_semi")
            .unionByName(extended)
        )
    return (
        read_or_empty(spark, base_dir, terms.schema)
        .filter(~is_unresolved)
        .groupBy("node")
        .agg(best_value)
    )


@stores_result
def descendant_counts(links: DataFrame) -> DataFrame:
    """Count the ``descendants`` exactly ``hops`` edges away from each ``node`` that has children.

    Cycles are allowed, and a node is never its own descendant. Uses multi-source breadth-first search
    with 64 searches per bitmask word (Then et al., 2014), so searches that pass through the same hub
    share rows. Leaves with a single parent are counted at that parent instead of being traversed.
    """
    edges = materialize(
        links.filter(F.col("node") != F.col("parent"))
        .select("node", "parent")
        .distinct()
    )
    # Sources with a common child share all its descendants, so pack them into the same word.
    sources = edges.groupBy("parent").agg(F.min("node").alias("child"))
    sources = ordered.with_row_number(sources, ["child", "parent"], "number")
    row_number = F.col("number")
    position_cols = [
        floor_div(row_number, _WORD_BITS).alias("word"),
        (row_number % _WORD_BITS).cast("int").alias("bit"),
    ]
    sources = sources.select(F.col("parent").alias("node"), *position_cols)

    starts = sources.select(
        "node", "word", F.expr("shiftleft(1L, bit)").alias("searches")
    )
    in_degrees = edges.groupBy("node").agg(
        F.min("parent").alias("parent"), F.count("*").alias("parents")
    )
    single_parent = materialize(
        in_degrees.filter(F.col("parents") == 1).drop("parents")
    )
    multi_parent = edges.join(
        single_parent, ["node", "parent"], "left_anti"
    ).withColumn("may_recur", F.lit(True))
    internal = single_parent.join(sources, "node", "left_semi").withColumn(
        "may_recur", F.lit(False)
    )
    visits = _breadth_first_search(
        starts,
        SkewedRows.measure(materialize(multi_parent.unionByName(internal)), ["parent"]),
    )

    leaf_counts = (
        single_parent.join(sources, "node", "left_anti")
        .groupBy(F.col("parent").alias("node"))
        .count()
    )
    leaf_visits = join_lookup(visits, leaf_counts, ["node"]).withColumn(
        "hops", F.col("hops") + 1
    )
    visit_counts = (
        visits.filter(F.col("hops") > 0)
        .withColumn("count", F.lit(1))
        .unionByName(leaf_visits)
    )
    visit_counts = visit_counts.groupBy("word", "searches", "hops").agg(
        F.sum("count").alias("count")
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)),
        lambda bit: F.getbit("searches", bit) == 1,
    )
    counts = visit_counts.withColumn("bit", F.explode(set_bits)).groupBy(
        "word", "bit", "hops"
    )
    counts = counts.agg(F.sum("count").alias("descendants"))
    return counts.join(sources, ["word", "bit"]).select("node", "hops", "descendants")


def _breadth_first_search(starts: DataFrame, edges: SkewedRows) -> DataFrame:
    """Return, per ``node``, ``word`` and ``hops``, the bitmask of ``searches`` that first reach it at that distance.

    Only start nodes and nodes with multiple parents can be revisited (``may_recur``). All other visits
    are written to separate partitions, which later hops do not read.
    """
    spark = starts.sparkSession
    path = scratch_path(starts.sparkSession)
    first_visit_mask = F.bit_or("arriving").bitwiseAND(
        F.bitwise_not(F.zeroifnull(F.bit_or("searches")))
    )
    new_visits = starts.withColumn("may_recur", F.lit(True))
    for hops in count():
        write_table(new_visits, f"{path}/hops={hops}", ["may_recur"])
        visits = read_or_empty(
            spark, path, new_visits.withColumn("hops", F.lit(hops)).schema
        )
        if not files.list_names(spark, f"{path}/hops={hops}"):
            return visits.drop("may_recur")
        frontier = visits.filter(F.col("hops") == hops).selectExpr(
            "node AS parent", "word", "searches"
        )
        candidates = edges.join_many(frontier).groupBy("node", "word", "may_recur")
        candidates = materialize(candidates.agg(F.bit_or("searches").alias("arriving")))
        prior_visits = key_filter(candidates.select("node").distinct())(
            visits.filter("may_recur").drop("may_recur")
        )
        grouped_visits = prior_visits.unionByName(
            candidates, allowMissingColumns=True
        ).groupBy("node", "word")
        new_visits = grouped_visits.agg(
            first_visit_mask.alias("searches"), F.max("may_recur").alias("may_recur")
        )
        new_visits = new_visits.filter(F.col("searches") != 0)
