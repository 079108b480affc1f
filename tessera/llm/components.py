"""Links between items that share a sketch entry, and the components that confirmed links make."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

BLOCK_NODES = 1024
BLOCK_CHARACTERS = 4_000_000


def shared_entries(entries: DataFrame) -> DataFrame:
    """The different rows (``node``, ``entry``) of entries that two or more nodes have. Most entries have one node only.

    The rows are shuffled by their entry once, for both sides of the join.
    """
    placed = entries.repartition("entry")
    ends = placed.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return placed.join(ends.hint("merge"), "entry", "left_semi").select("node", "entry").distinct()


def candidate_pairs(entries: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` of long nodes to compare first, from rows (``node``, ``entry``).

    Each node meets the smallest and the largest node of each of its entries, so the pairs grow with the rows and not
    with the square of an entry's nodes. ``similar_components`` compares the others where that is still needed.
    """
    ends = entries.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pairs = entries.join(ends, "entry").select("node", F.explode(F.array("low", "high")).alias("other")).where("node != other")
    return pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph given by rows (``a``, ``b``) of long node numbers.

    Returns ``node`` and ``root``, the smallest node of the component, for each node with a link to another. Each
    round replaces a node's links by links to its smallest neighbour, until only stars are left; nodes and links stay
    distributed, and rounds are cut by reliable checkpoints.
    """
    state = lambda rows: tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    # a is always the larger end
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # larger neighbours go to the smallest one
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("m"))
        # so do smaller neighbours and the node itself
        links = links.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*").where("a != b").distinct()
        links = cut_lineage(links)
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _untested(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows (``node``, ``entry``, ``root``, ``size``) of entries where nodes of different components were not compared.

    Both ends of an entry have met all others, so they are left out. ``size`` counts the entry's other nodes.
    """
    ends = entries.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("rows"))
    inner = entries.join(ends.where("rows > 3 and low < high"), "entry").where("node > low and node < high")
    inner = inner.select("node", "entry").distinct().join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = inner.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
    return cut_lineage(inner.join(mixed.where("low < high").select("entry", "size"), "entry").select("node", "entry", "root", "size"))


def _central_pairs(rest: DataFrame) -> DataFrame:
    """Pairs of each node with the node of its entry that shares entries with the most others.

    That is the original where many copies were each changed elsewhere: they resemble it, but not each other.
    """
    weights = rest.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = rest.join(weights, "node").groupBy("entry").agg(
        F.max(F.struct("weight", F.col("node").alias("other"), F.col("root").alias("other_root"))).alias("c")).select("entry", "c.*")
    pairs = rest.join(centres, "entry").where("root != other_root")
    return pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()


def joining_links(sets: Sequence[np.ndarray], roots: np.ndarray, similarity: float,
                  agrees: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Links between similar sets, as few as join all components that any of these links would join.

    ``sets`` are arrays of distinct numbers, none empty, and ``roots`` the components they are in. Each two sets of
    different components are compared; ``agrees`` has the last word on two whose Jaccard similarity is high enough.
    """
    sizes = np.array([len(s) for s in sets])
    begins, ids = np.cumsum(sizes) - sizes, np.unique(np.concatenate(sets), return_inverse=True)[1]
    part, marks, links = np.unique(roots, return_inverse=True)[1], np.zeros(ids.max() + 1, np.int32), []
    # two components have a set outside the largest one
    for i in np.flatnonzero(part != np.argmax(np.bincount(part))).tolist():
        own = ids[begins[i] : begins[i] + sizes[i]]
        marks[own] = 1
        shared = np.add.reduceat(marks[ids], begins)
        marks[own] = 0
        for j in np.flatnonzero((part != part[i]) & (shared >= similarity * (sizes[i] + sizes - shared))).tolist():
            if part[j] != part[i] and (agrees is None or agrees(i, j)):
                links.append((i, j))
                part[part == part[j]] = part[i]
    return links


def _block_links(rest: DataFrame, contents: DataFrame, link: Callable[[list[str], np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """Links (``a``, ``b``) between all nodes of an entry: it is cut into parts, and each two parts meet in a group."""
    lengths = contents.select("node", F.length("text").alias("length"))
    parts = rest.join(lengths, "node").groupBy("entry").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_NODES, F.sum("length") / BLOCK_CHARACTERS, F.lit(1))).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node", "entry"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    rows = rest.join(parts, "entry").withColumn("own", own).withColumn("other", F.explode(others)).where("parts = 1 or own != other")
    rows = rows.select("node", "root", "entry", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        links = np.array(link(table["text"].to_pylist(), table["root"].to_numpy()), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    return rows.join(contents, "node").groupBy("entry", "low", "high").applyInArrow(run, "a long, b long")


def similar_components(entries: DataFrame, pairs: DataFrame, contents: DataFrame,
                       confirm: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                       link: Callable[[list[str], np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """Components (``node``, ``root``) that links between similar nodes make, where similar nodes share an entry.

    ``pairs`` are the ``candidate_pairs`` of ``entries``, and ``contents`` has the ``text`` of each ``node`` in them.
    ``confirm`` passes on the similar ones of the rows (``a``, ``b``, ``text_a``, ``text_b``). Where an entry's nodes are
    then still in different components, they meet its most central node, and at last each other: ``link`` gets their
    texts and components and returns places of texts to join.
    """
    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(contents.toDF("a", "text_a"), "a").join(contents.toDF("b", "text_b"), "b")
        return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")

    roots = connected_components(confirmed(pairs))
    for more in (lambda rest: confirmed(_central_pairs(rest)), lambda rest: _block_links(rest, contents, link)):
        rest = _untested(entries, roots)
        if rest.isEmpty():
            break
        roots = connected_components(roots.toDF("a", "b").union(more(rest)))
    return roots
