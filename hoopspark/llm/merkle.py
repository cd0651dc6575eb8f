"""Merkle trees over the rows of a table: a manifest that proves which rows a dataset holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoopspark.llm.storage import broadcast_if_small, stored


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values as lowercase hex.

    A value counts with its length in UTF-8 bytes before it, so that no two rows share their
    input; a null is a dash. Numbers are written in decimal.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, from 0 within their ``tree`` in the given order, and ``size``, the rows of the tree.

    Sorts by ranges, so that a tree with most of the rows is spread over many tasks; what is
    counted per task and tree is then added up.
    """
    numbered = rows.orderBy("tree", *order).withColumn("place", F.monotonically_increasing_id())
    found = stored(numbered.withColumn("task", F.shiftright("place", 33)))
    counts = found.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    counts = counts.select("tree", "task", F.sum("n").over(tree).alias("size"), (before - F.col("first")).alias("shift"))
    return found.join(counts, ["tree", "task"]).withColumn("place", F.col("place") + F.col("shift")).drop("task", "shift")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with ``before`` and ``after``: the digests of the other children of their parent, left and right."""
    out = nodes.withColumns({"before": F.lit(""), "after": F.lit("")})
    slot = F.col("place") % fanout
    for offset in range(1, fanout):
        other = (slot + offset) % fanout
        place = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + other
        siblings = nodes.select("tree", F.col("place").alias("other_place"), F.col("digest").alias("other"))
        found, right = F.coalesce("other", F.lit("")), other > slot
        out = out.withColumn("other_place", place).join(siblings, ["tree", "other_place"], "left").withColumns({
            "before": F.when(right, F.col("before")).otherwise(F.concat("before", found)),
            "after": F.when(right, F.concat("after", found)).otherwise(F.col("after")),
        }).drop("other", "other_place")
    return out


def _with_paths(leaves: DataFrame, fanout: int) -> DataFrame:
    """``row, tree`` of ``leaves`` with the ``root`` of their tree and the ``path`` to it.

    Goes up one level at a time: every node meets its siblings in a join on computed places,
    and the first of them emits the parent. The paths are then handed down. Both ways take twice
    the work of the lowest level, because every level is a share of the one below.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 1
    levels = [leaves]
    while largest > 1:
        levels[-1] = stored(_with_siblings(levels[-1], fanout))
        levels.append(levels[-1].where((F.col("place") % fanout == 0) & (F.col("size") > 1)).select(
            "tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"),
        ))
        largest = -(-largest // fanout)
    none = F.array().cast("array<struct<before: string, after: string>>")
    found = levels.pop().withColumns({"root": F.col("digest"), "path": none})
    while levels:
        above = found.select("tree", F.col("place").alias("parent"), F.col("root").alias("top"), F.col("path").alias("rest"))
        found = levels.pop().withColumn("parent", F.floor(F.col("place") / fanout)).join(above, ["tree", "parent"], "left").withColumns({
            "root": F.coalesce("top", "digest"),
            "path": F.when(F.col("size") > 1, F.concat(F.array(F.struct("before", "after")), "rest")).otherwise(none),
        }).drop("parent", "top", "rest", "before", "after")
    return found


def with_proofs(leaves: DataFrame, tree: str, order: str, fanout: int = 2) -> DataFrame:
    """Hash the rows of a table up to one root, and give every row its proof.

    ``leaves`` needs the digest of each row in ``leaf``. Rows with the same ``tree`` value, null
    included, form a tree of their own in ascending ``order`` (nulls first, ties by digest); the
    roots of these trees, by tree value, form the tree above. A parent is the digest of ``fanout``
    consecutive nodes, of fewer at the end of a level. Repeated rows count as often as they occur.

    Returns all columns with ``subroot`` (the root of the row's tree), ``root`` (the same for all
    rows) and ``path``: for each level up to the root, what stands ``before`` and ``after`` the
    row's node. They replace columns of those names. An empty table has no root and gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("."), F.col(tree).cast("string")), F.lit(""))
    rows = leaves.select(F.struct("*").alias("row"), key.alias("tree"), F.col(order).alias("nth"), F.col("leaf").alias("digest"))
    # Stored first, because sorting looks at its input twice.
    lower = stored(_with_paths(_placed(stored(rows), "nth", "digest").drop("nth"), fanout))
    tops = lower.groupBy("tree").agg(F.first("root").alias("digest")).select(F.struct("tree").alias("row"), F.lit("").alias("tree"), "digest")
    upper = _with_paths(_placed(tops, "row.tree").drop("nth"), fanout)
    upper = upper.select("row.tree", F.col("root").alias("top"), F.col("path").alias("rest"))
    columns = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "path")]
    return lower.join(broadcast_if_small(upper), "tree").select(
        *(F.col("row")[c].alias(c) for c in columns), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "rest").alias("path")
    )


def proof_digest() -> Column:
    """One digest for the whole ``path`` of a row."""
    return F.sha2(F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), ""), 256)


def folded(leaf: str) -> Column:
    """The root that follows from a row's digest and its ``path``: the dataset's root if the row is part of it as it stands."""
    return F.aggregate("path", F.col(leaf), lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))
