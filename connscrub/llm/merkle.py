"""A Merkle tree over a table, with a proof for every row.

Rows are the leaves. In each group, runs of `fanout` nodes become one node, level
by level, until one is left: the group's subroot. The subroots are joined to the
root in the same way. A row's proof holds the digests beside its path to the root;
with it, anyone can check the row against the root without the rest of the table.

Proofs grow by pointer jumping: every inner node knows the digests up to some
ancestor, and a join of the nodes with themselves doubles that distance. A tree of
ten levels thus takes four joins, none of them over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connscrub.session import materialise, new_run_dir

# Levels of the tree above the subroots count from here, so that they are above all others.
TOP_LEVEL = 1000

# The children of a node, each with the digests before and after it.
WITH_SIBLINGS = """transform(kids, (kid, i) -> struct(kid, struct(
    array_join(transform(slice(kids, 1, i), k -> k.digest), '') AS before,
    array_join(transform(slice(kids, i + 2, size(kids)), k -> k.digest), '') AS after) AS siblings))"""


def row_digest(columns: dict[str, Column] | Sequence[str]) -> Column:
    """The SHA-256 of some values: each as its UTF-8 bytes' number, a colon and the text, or `-` for null."""
    values = columns.values() if isinstance(columns, dict) else map(F.col, columns)
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column | str, proof: Column | str = "proof") -> Column:
    """The root that follows from a row's digest and its proof."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda below, level: F.sha2(F.concat(level.before, below, level.after), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """The SHA-256 of all digests in a proof, from the row to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)


def in_place(rows: DataFrame, group: str, order: Sequence[str], path: str) -> DataFrame:
    """Add each row's `tree` (a number for its group), `n` (the group's rows) and `position` in its group.

    The rows are sorted by range over all tasks, so a group may span any number
    of them. Trees are numbered in the order of their groups.
    """
    key = [group, *order]
    held = materialise(
        rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("_at", F.monotonically_increasing_id()), path)
    part = F.shiftright("_at", 33).alias("_part")
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.groupBy(F.col(group).alias("_group"), part).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")).select(
        "_group", F.col("_part").alias("_in"), F.min("_first").over(whole).alias("tree"), F.sum("_rows").over(whole).alias("n"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_in"))
    return held.join(starts, same).withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_group", "_in", "_shift")


def runs(nodes: DataFrame, fanout: int, *carried: str) -> DataFrame:
    """Join every `fanout` consecutive nodes of a tree: (tree, n, run, kids in order)."""
    kids = F.array_sort(F.collect_list(F.struct("position", "digest", *carried)))
    return nodes.groupBy("tree", "n", F.expr(f"position DIV {fanout}").alias("run")).agg(kids.alias("kids"))


def node(tree: str | Column, level: int | Column, position: str | Column) -> Column:
    tree, position = (F.col(c) if isinstance(c, str) else c for c in (tree, position))
    level = F.lit(level) if isinstance(level, int) else level
    return F.struct(tree.alias("tree"), level.alias("level"), position.alias("position"))


def grow(first: DataFrame, most: int, fanout: int, level: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Build trees of at most `most` leaves on their first runs.

    Returns the links of the inner nodes below the trees' roots (node, its parent
    `up`, the digests beside it as a proof of one level), and the roots (node, digest).
    """
    links, roots, here = [], [], first
    roots.append(first.filter("n = 1").select("tree", node("tree", level, F.lit(0).cast("long")).alias("node"), F.expr("kids[0].digest").alias("digest")))
    while most > 1:
        level += 1
        parents = here.filter("n > 1").select(
            "tree", F.expr(f"(n + {fanout - 1}) DIV {fanout}").alias("n"), F.col("run").alias("position"),
            F.sha2(F.array_join(F.transform("kids", lambda k: k.digest), ""), 256).alias("digest"))
        most = -(-most // fanout)
        parents = materialise(parents, f"{folder}/{level}")
        roots.append(parents.filter("n = 1").select("tree", node("tree", level, "position").alias("node"), "digest"))
        here = runs(parents.filter("n > 1"), fanout)
        if most > 1:
            links.append(here.select("tree", "run", F.inline(F.expr(WITH_SIBLINGS))).select(
                node("tree", level, "kid.position").alias("node"), node("tree", level + 1, "run").alias("up"),
                F.array("siblings").alias("proof"), F.lit(None).cast("string").alias("subroot")))
    return links, reduce(DataFrame.unionByName, roots)


def prove(rows: DataFrame, group: str, order: Sequence[str], digest: str = "digest", fanout: int = 8) -> DataFrame:
    """Add `subroot`, `root` and `proof` to every row of a table with a column of row digests.

    Groups, and rows within a group, are ordered by value, nulls first and text by
    its bytes; rows with equal `order` follow by digest. `proof` lists the levels
    from the row to the root, each with the digests `before` and `after` the path
    (joined as text). Groups may be null, hold one row or most of the table.
    Existing columns of these three names are replaced. An empty table stays empty.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "merkle")
    names = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = materialise(rows.select(F.struct(*names).alias("row"), F.col(group).alias("group"), F.col(digest).alias("digest"), *[
        F.col(c).alias(f"order_{i}") for i, c in enumerate(order)]), f"{folder}/rows")
    placed = in_place(leaves, "group", [*(f"order_{i}" for i in range(len(order))), "digest"], f"{folder}/sorted")
    bottom = materialise(runs(placed, fanout, "row"), f"{folder}/runs")
    most = bottom.agg(F.max("n")).first()[0]
    if most is None:
        level = "struct<before: string, after: string>"
        return rows.select(*names, F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(f"array<{level}>").alias("proof"))
    links, subroots = grow(bottom, most, fanout, 0, f"{folder}/trees")

    # The subroots are the leaves of one more tree.
    subroots = in_place(subroots.withColumn("all", F.lit(0)).withColumnRenamed("tree", "group"), "all", ["group"], f"{folder}/subroots")
    top = materialise(runs(subroots, fanout, "node"), f"{folder}/top")
    trees = top.agg(F.max("n")).first()[0]
    above, root = grow(top, trees, fanout, TOP_LEVEL, f"{folder}/above")
    joints = top.select("tree", "n", "run", F.inline(F.expr(WITH_SIBLINGS))).select(
        F.col("kid.node").alias("node"), F.when(F.col("n") > 1, node("tree", TOP_LEVEL + 1, "run")).alias("up"),
        F.when(F.col("n") > 1, F.array("siblings")).otherwise(F.array().cast("array<struct<before: string, after: string>>")).alias("proof"),
        F.col("kid.digest").alias("subroot"))
    root = root.first()["digest"]

    paths = materialise(reduce(DataFrame.unionByName, [*links, joints, *above]), f"{folder}/paths-1")
    levels, distance = len(links) + 1 + len(above), 1
    while distance < levels:
        # Only nodes at least that far up can be reached; they are few, so a node that many paths meet is soon broadcast.
        ahead = paths.filter(F.col("node.level") > distance).select(
            F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("proof").alias("_proof"), F.col("subroot").alias("_subroot"))
        distance *= 2
        met = F.col("_node").isNotNull()
        paths = materialise(paths.join(ahead, F.col("up") == F.col("_node"), "left").select(
            "node", F.when(met, F.col("_up")).alias("up"),
            F.when(met, F.concat("proof", "_proof")).otherwise(F.col("proof")).alias("proof"),
            F.coalesce("subroot", "_subroot").alias("subroot")), f"{folder}/paths-{distance}")

    single = F.col("n") == 1
    start = node("tree", F.when(single, 0).otherwise(1), "run")
    proof = F.when(single, F.col("proof")).otherwise(F.concat(F.array("siblings"), F.col("proof")))
    return (
        bottom.withColumn("_start", start).join(paths, F.col("_start") == F.col("node"))
        .select("n", "proof", "subroot", F.inline(F.expr(WITH_SIBLINGS)))
        .select("kid.row.*", "subroot", F.lit(root).alias("root"), proof.alias("proof"))
    )
