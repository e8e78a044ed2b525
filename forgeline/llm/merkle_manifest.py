"""A Merkle tree over a dataset: one digest vouches for all rows, a short proof for each of them.

Rows are leaves, ordered by doc_id within their language.  Every eight nodes
in a row become one digest, level by level, until a language has a single one,
its subroot; the subroots are combined in the same way to the root.  Whoever
holds the root can check a single row with its proof alone.

Places in the order are split into octal digits.  Grouping away one digit after
the other nests eight nodes into their parent, and whole blocks of 512 leaves
fit into one row.  The tops of the blocks are the leaves of the next round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeline.llm.corpus import stored

#: Nodes that share a parent, and levels that are nested in one row.
FANOUT = 8
LEVELS = 3
BLOCK = FANOUT ** LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 (lowercase hex) of a row: per field its byte count, a colon and its value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``place`` in its tree (from 0) and the tree's ``size``.

    Nodes are dealt out by ranges of their order, and only the number of nodes
    per range and tree is summed up, so no task holds a whole tree.
    """
    row = F.monotonically_increasing_id()
    dealt = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .select("*", F.spark_partition_id().alias("part"), row.alias("row")), "merkle-order")
    ranges = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    ranges = ranges.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"),
                           (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return (dealt.join(ranges, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
            .withColumn("place", F.col("row") + F.col("shift"))
            .drop("_tree", "_part", "part", "row", "shift"))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block of up to 512 nodes: tree, place, size, digest, and ``nodes``, its nested nodes.

    Other columns of a node stay in the innermost structs.  A level that has a
    single node left is passed on as it is.
    """
    kept = [c for c in nodes.columns if c not in ("tree", "size")]
    digits = [f"digit{k}" for k in range(LEVELS)]
    rows = nodes.select("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"), F.struct(*kept).alias("node"), *[
        F.floor(F.col("place") / FANOUT ** k % FANOUT).cast("int").alias(d) for k, d in enumerate(digits)])
    rows = rows.repartition("tree", "block")
    for k, digit in enumerate(digits):
        rows = (rows.groupBy("tree", "size", "block", *digits[k + 1:])
                .agg(F.array_sort(F.collect_list(F.struct(digit, "node"))).alias("nodes"))
                .withColumn("nodes", F.col("nodes.node")))
        many = F.col("size") > FANOUT ** k
        digest = F.when(many, F.sha2(F.array_join("nodes.digest", ""), 256)).otherwise(F.col("nodes")[0]["digest"])
        rows = rows.withColumn("node", F.struct(digest.alias("digest"), "nodes"))
    return rows.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                       "node.digest", "nodes", F.col("size").alias("n"))


def _proven(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Unnest the nodes of blocks, each with its ``proof``: what to hash around its digest, level by level.

    ``above`` has the proof of each block's own digest and the columns that all its nodes inherit.
    """
    inherited = [c for c in above.columns if c not in ("tree", "place", "proof")]
    above = above.withColumnsRenamed({"tree": "_tree", "place": "_place"})
    rows = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("place") == F.col("_place")))

    def leaves(nodes: Column, proof: Column, level: int) -> Column:
        joined = F.array_join(nodes["digest"], "")

        def one(node: Column, at: Column) -> Column:
            step = F.struct(F.substring(joined, F.lit(1), 64 * at).alias("before"),
                            F.substring(joined, 64 * at + 65, F.length(joined)).alias("after"))
            steps = F.when(F.col("n") > FANOUT ** level, F.concat(F.array(step), proof)).otherwise(proof)
            return leaves(node["nodes"], steps, level - 1) if level else F.struct(node.alias("node"), steps.alias("proof"))

        found = F.transform(nodes, one)
        return F.flatten(found) if level else found

    return (rows.select("tree", *inherited, F.explode(leaves(F.col("nodes"), F.col("proof"), LEVELS - 1)).alias("leaf"))
            .select("tree", *inherited, "leaf.node.*", "leaf.proof"))


def _trees(nodes: DataFrame, order: list[str]) -> list[DataFrame]:
    """The blocks of all rounds, up to one that has a single block per tree."""
    nodes = _placed(nodes, order)
    rounds, size = [], nodes.agg(F.max("size")).first()[0] or 0
    while not rounds or size > 1:
        rounds.append(stored(_rolled_up(nodes), "merkle-blocks"))
        nodes, size = rounds[-1].select("tree", "place", "size", "digest"), -(-size // BLOCK)
    return rounds


def _all_proven(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the leaves of all trees, from the topmost round down."""
    for k, blocks in reversed(list(enumerate(rounds))):
        above = _proven(blocks, above)
        if k:  # its nodes are the blocks of the round below, found by their place
            above = above.drop("digest")
    return above


def merkle_proofs(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Digest, proof and roots of every row, and whether its copy at a receiver is the same.

    ``received`` names, for any field of :data:`FIELDS`, the column that holds it
    as it arrived; other fields count as arrived unchanged.  Returns doc_id,
    leaf, subroot, root, proof (per level the digests before and after the own
    one, joined), folded_root (the root that the received row leads to) and
    verified (whether it is the true one).

    Rows without a doc_id come first in their language; rows that share one
    follow by their digest.  A null language is a tree of its own.  Columns
    besides the fields and those named are ignored.  An empty table has no proofs.
    """
    arrived = [F.col((received or {}).get(f, f)) for f in FIELDS]
    leaves = docs.select(F.col("lang").alias("tree"), "doc_id", row_digest([F.col(f) for f in FIELDS]).alias("digest"),
                         row_digest(arrived).alias("arrived"))
    rounds = _trees(stored(leaves, "merkle-leaves"), ["doc_id", "digest"])
    tops = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest")
    upper = _trees(tops, ["lang"])
    start = upper[-1].select("tree", "place", F.col("digest").alias("root"),
                             F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    subroots = _all_proven(upper, start).select(F.col("lang").alias("tree"), F.lit(0).cast("long").alias("place"),
                                                "root", F.col("digest").alias("subroot"), "proof")
    folded = F.aggregate("proof", F.col("arrived"), lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]), 256))
    return (_all_proven(rounds, subroots).withColumn("folded_root", folded)
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
