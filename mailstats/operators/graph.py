"""The correspondence graph: sender-to-recipient edges, co-recipient pairs,
connected groups and PageRank.

Iterative algorithms run as a sequence of DataFrame joins and aggregates.
Each round's result is checkpointed to the shared checkpoint folder
(``spark.checkpoint.dir``), which cuts the lineage so plans stay small and a
lost executor only costs the current round.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailstats.functions import text as T
from mailstats.operators import recipients as R
from mailstats.session import materialize


def sender_recipient_edges(messages: DataFrame) -> DataFrame:
    """Per (sender, address): summed weight and distinct messages.  Messages
    without a sender are skipped.  The distinct-message count rolls up from
    a (sender, address, msg_id) aggregate."""
    with_sender = messages.select("msg_id", "text", T.sender_of(F.col("text")).alias("sender")).where(
        F.col("sender").isNotNull())
    rec = R.all_recipients(with_sender, keep=["sender"])
    per_msg = rec.groupBy("sender", "address", "msg_id").agg(F.sum("weight").alias("w"))
    return per_msg.groupBy("sender", "address").agg(
        F.sum("w").alias("weight"), F.count(F.lit(1)).alias("n_messages"))


def co_recipient_pairs(messages: DataFrame, min_messages: int = 2) -> DataFrame:
    """Pairs of distinct addresses listed on the same message, with the
    number of messages, kept when found on at least ``min_messages``.

    Each message's distinct addresses are sorted; exploding the array with
    positions and then the slice after each position yields every pair
    a < b of the message in generated code, without a join.  The pair count
    is a partial-then-final aggregate."""
    addrs = F.array_sort(F.array_distinct(F.transform(
        F.filter(T.recipient_entry_array(F.col("text")), lambda e: T.is_valid_address(e["entry"])),
        lambda e: T.address_of(e["entry"]))))
    per_msg = messages.select(addrs.alias("a")).where(F.size("a") >= 2)
    firsts = per_msg.select("a", F.posexplode("a").alias("i", "address_a"))
    pairs = firsts.select(
        "address_a", F.explode(F.slice("a", F.col("i") + 2, F.size("a") - F.col("i") - 1)).alias("address_b"))
    return (
        pairs.groupBy("address_a", "address_b").agg(F.count(F.lit(1)).alias("n_messages"))
        .where(F.col("n_messages") >= min_messages)
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    return materialize(df)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than u to the smallest node of u's
    closed neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least(F.col("a"), F.col("m")).alias("m"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(
        F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and every neighbour smaller than u to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    linked = down.join(least, "a")
    return (
        linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(linked.select("a", F.col("m").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


# Edges that one task takes from a checkpoint.  Rounds over a small graph then
# shuffle a few files instead of one per configured partition.
EDGES_PER_TASK = 500_000


def _not_stars(edges: DataFrame) -> DataFrame:
    """Nodes that keep the edges (a < b) from being separate stars: those
    that are both a centre and a leaf, or a leaf of several centres."""
    ends = edges.select(F.col("a").alias("node"), F.lit(0).alias("leaf")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(1).alias("leaf")))
    return ends.groupBy("node").agg(F.min("leaf").alias("least"), F.sum("leaf").alias("centres")).where(
        ((F.col("least") == 0) & (F.col("centres") > 0)) | (F.col("centres") > 1))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its connected component
    (undirected), and the component's size.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) turn each component into a
    star around its smallest node in O(log^2 n) rounds, independent of the
    graph's diameter.  Every step is a partial-then-final min aggregate by
    node and a join back.  Each round's edge set is checkpointed once, and
    rounds go on until only stars are left."""

    def canonical(df):
        return df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def kept(df):
        df = _checkpointed(canonical(df))
        return df.coalesce(max(1, df.count() // EDGES_PER_TASK))

    e = kept(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b")))
    while not _not_stars(e).isEmpty():
        e = kept(_small_star(_large_star(e)))
    # Each component is now a star around its smallest node.
    centre = e.select(F.col("b").alias("node"), F.col("a").alias("component"))
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    labels = nodes.join(centre.groupBy("node").agg(F.min("component").alias("component")), "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    labels = _checkpointed(labels)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


# Members of a group are dealt into so many shares, each with its own centre.
STAR_SHARES = 64


def star_edges(members: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Edges (src, dst) that connect all nodes that share a group, about one
    per member.  ``members`` has distinct rows of ``group_cols`` and ``node``.

    Each node is joined with the smallest of its share of the group, and these
    with the smallest of the group.  A group that holds much of the data is so
    spread over tasks, and groups of one or two members need no join."""
    members = members.select(*group_cols, F.col(node).alias("dst"), F.pmod(F.xxhash64(node), F.lit(STAR_SHARES)).alias("share"))
    local = materialize(members.groupBy(*group_cols, "share").agg(
        F.min("dst").alias("src"), F.max("dst").alias("last"), F.count(F.lit(1)).alias("n")))
    across = local.groupBy(*group_cols).agg(F.min("src").alias("least"), F.count(F.lit(1)).alias("shares")).where("shares > 1")
    return (
        members.join(local.where("n > 2").select(*group_cols, "share", "src"), [*group_cols, "share"]).select("src", "dst")
        .unionByName(local.where("n = 2").select("src", F.col("last").alias("dst")))
        .unionByName(local.join(across, group_cols).select(F.col("least").alias("src"), F.col("src").alias("dst")))
        .where("src < dst").distinct())


# PageRank keeps its per-round results cached with their hash partitioning
# and writes a reliable checkpoint every this many rounds to bound lineage.
PAGERANK_CHECKPOINT_EVERY = 10


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank: a node passes ``damping`` of its rank to its
    targets in proportion to edge weight; nodes without out-edges spread
    theirs evenly over all nodes; every node also receives (1-damping)/N.

    Out-weights are normalised once.  Edges are hash-partitioned by source
    and ranks by node into the same partitions and kept cached (memory and
    disk), which preserves that partitioning: each round's join of edges
    with ranks and of ranks with contributions needs no shuffle, and only
    the contributions, summed partially per task, move to their targets.
    A reliable checkpoint every few rounds bounds the lineage that a lost
    executor would replay.  The dangling mass and the change since the last
    round come back as two scalars."""
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("d"), F.col(weight).cast("double").alias("w"))
    e = e.groupBy("s", "d").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("s").agg(F.sum("w").alias("out"))
    e = _checkpointed(e.join(out_w, "s").select("s", "d", (F.col("w") / F.col("out")).alias("p")))
    e = e.repartition(parts, "s").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = e.select(F.col("s").alias("node")).unionByName(e.select(F.col("d").alias("node"))).distinct()
    has_out = out_w.select(F.col("s").alias("node"), F.lit(False).alias("dangling"))
    nodes = _checkpointed(nodes.join(has_out, "node", "left").select(
        F.col("node").alias("s"), F.coalesce(F.col("dangling"), F.lit(True)).alias("dangling")))
    nodes = nodes.repartition(parts, "s").persist(StorageLevel.MEMORY_AND_DISK)
    n = nodes.count()
    if n == 0:
        e.unpersist()
        nodes.unpersist()
        return spark.createDataFrame([], "node string, rank double")
    ranks = nodes.select("s", "dangling", F.lit(1.0 / n).alias("rank")).persist(StorageLevel.MEMORY_AND_DISK)
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for i in count():
        # The previous ranks appear once in the new plan, so it grows by one
        # level per round until the next checkpoint.
        contrib = e.join(ranks.select("s", "rank"), "s").groupBy(F.col("d").alias("s")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("c"))
        fresh = F.lit(base + damping * dangling_mass / n) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))
        new = nodes.join(contrib, "s", "left").select("s", "dangling", fresh.alias("rank"))
        if (i + 1) % PAGERANK_CHECKPOINT_EVERY == 0:
            new = _checkpointed(new).repartition(parts, "s")
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = new.alias("n").join(ranks.alias("o"), "s").agg(
            F.sum(F.abs(F.col("n.rank") - F.col("o.rank"))).alias("delta"),
            F.sum(F.when(F.col("n.dangling"), F.col("n.rank"))).alias("dm")).first()
        ranks.unpersist()
        ranks = new
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    result = _checkpointed(ranks.select(F.col("s").alias("node"), "rank"))
    for cached in (ranks, nodes, e):
        cached.unpersist()
    return result


def top_senders(messages: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` senders with most messages (sender as in
    :func:`sender_recipient_edges`), with their distinct valid recipients.
    One scan: per sender, messages and distinct recipients come from the
    same two-level aggregate (see
    :func:`mailstats.operators.corpus.group_figures`), whose partial steps
    fold a prolific sender on each task."""
    from mailstats.operators.corpus import group_figures
    from mailstats.operators.recipients import ranked

    with_sender = messages.select("text", T.sender_of(F.col("text")).alias("sender")).where(
        F.col("sender").isNotNull())
    per_sender = group_figures(with_sender, ["sender"])
    top = ranked(per_sender.select("sender", F.col("n_messages").cast("long").alias("n_messages"),
                                   F.col("n_recipients").cast("long").alias("n_recipients")),
                 k, score_col="n_messages", key_col="sender", extra=["n_recipients"])
    return top.select("position", "sender", "n_messages", "n_recipients")
