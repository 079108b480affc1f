"""Gradient-boosted trees over word counts, grown for many settings at once.

A split asks whether a term occurs at least so many times in a text, so a text is held as the few items (a term with such a
number) that it has, never as a row over the whole vocabulary. The trees are those that MLlib's boosted classifier grows,
and they become one of its models. Sums of many items are made for every node; an item that few texts have is only counted
where it could still beat the best of those, which the spread of the node's targets tells.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

COMMON = 1024  # items whose sums are made for every node
BLOCK_ROWS, MOST_BLOCK_ROWS = 20_000, 200_000  # texts in a task: at least (when there are few), and about at most
PAIRS = 200_000  # pairs of text and rare item summed at once
GRAIN = 2.0**26  # targets are whole multiples of 1 / GRAIN, so that their sums don't depend on the order of the rows


class Fit(NamedTuple):
    """One boosted model: the fold that it doesn't see (-1 for none), depth and bins of its trees, and its step."""
    left_out: int
    depth: int
    bins: int
    step: float


class Items(NamedTuple):
    """All possible splits in the order of their terms: key, texts that have it, threshold, and those not used per number of bins."""
    keys: np.ndarray
    texts: np.ndarray
    thresholds: np.ndarray
    barred: dict[int, np.ndarray]


class Level(NamedTuple):
    """One level of a tree: each node's item (-1 in a leaf), gain, number of texts and mean target."""
    items: np.ndarray
    gains: np.ndarray
    sizes: np.ndarray
    means: np.ndarray


# --- texts as items -------------------------------------------------------------------

def text_block(rows: Iterator, weights: np.ndarray) -> Iterator[tuple]:
    """The texts of a task as arrays: sign of the label, fold, and the (text, item key) pairs."""
    signs, folds, terms, values = [], [], [], []
    for label, features, fold in rows:
        signs.append(2.0 * label - 1.0)
        folds.append(fold)
        terms.append(features.indices)
        values.append(features.values)
    if not signs:
        return
    row = np.repeat(np.arange(len(signs)), [len(t) for t in terms])
    term, value = np.concatenate(terms).astype(np.int64), np.concatenate(values)
    used = weights[term] > 0  # a term of every text weighs nothing and splits nothing
    row, term = row[used], term[used]
    times = np.rint(value[used] / weights[term]).astype(np.int64)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
    yield np.array(signs), np.array(folds), np.repeat(row, times), np.repeat(term, times) << 32 | nth


def merged(a: tuple, b: tuple) -> tuple:
    keys, where = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([a[1], b[1]]), minlength=len(keys)).astype(np.int64)


def cuts(texts: np.ndarray, total: int, bins: int) -> list[int]:
    """Which splits of one term are used if it has more than ``bins`` different counts: those nearest to equal shares of the texts."""
    below = total - texts  # texts under each split
    used, target = [], total / bins
    for i, here in enumerate(below):
        after = below[i + 1] if i + 1 < len(below) else total
        if abs(here - target) < abs(after - target):
            used.append(i)
            target += total / bins
    return used


def find_items(blocks: RDD, weights: np.ndarray, texts_with: np.ndarray, total: int, bins: Sequence[int]) -> Items:
    def repeated(block: tuple) -> tuple:
        keys = block[3]
        return np.unique(keys[(keys & 0xFFFFFFFF) > 1], return_counts=True)

    more, n_more = blocks.map(repeated).treeReduce(merged)
    known = np.flatnonzero(weights > 0)
    keys = np.concatenate([known << 32 | 1, more])
    texts = np.concatenate([texts_with[known], n_more])
    order = np.argsort(keys)
    keys, texts = keys[order], texts[order]
    same = np.append(keys[1:] >> 32 == keys[:-1] >> 32, False)  # the next item is of the same term
    taken = texts > np.where(same, np.append(texts[1:], 0), 0)  # some text has exactly this count
    keys, texts = keys[taken], texts[taken]
    term, count = keys >> 32, keys & 0xFFFFFFFF
    before = np.where(np.append(False, term[1:] == term[:-1]), np.append(0, count[:-1]), 0)
    starts = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else term
    sizes = np.diff(np.append(starts, len(term)))
    barred = {b: [] for b in bins}
    for b in bins:
        for start, size in zip(starts[sizes >= b], sizes[sizes >= b]):
            barred[b] += sorted(set(range(start, start + size)) - {start + i for i in cuts(texts[start:start + size], total, b)})
    return Items(keys, texts, (before + count) / 2.0 * weights[term], {b: np.array(i, np.int64) for b, i in barred.items()})


# --- sums of a level --------------------------------------------------------------------

def nodes(block: tuple, levels: list[np.ndarray]) -> np.ndarray:
    """The node that each text has reached; texts with a node's item go right."""
    signs, _, rows, items = block
    node = np.zeros(len(signs), np.int64)
    for splits in levels:
        right = np.zeros(len(node), bool)
        for parent in np.flatnonzero(splits >= 0):
            first, last = np.searchsorted(items, np.array([splits[parent], splits[parent] + 1], items.dtype))
            having = rows[first:last]
            right[having[node[having] == parent]] = True
        node = 2 * node + right
    return node


def targets(signs: np.ndarray, margins: np.ndarray, first: bool) -> np.ndarray:
    """What the next tree learns: the labels at first, then the downward slope of the log loss."""
    if first:
        return signs
    return np.rint(4.0 * GRAIN * signs / (1.0 + np.exp(np.minimum(2.0 * signs * margins, 700.0)))) / GRAIN


def open_nodes(state: tuple, fit: Fit, f: int, levels: list[np.ndarray], live: np.ndarray, first: bool) -> tuple:
    """Each text's place among the ``live`` nodes (their number, if in none or left out), and its target."""
    block, margins = state
    place = np.full(2 ** len(levels), len(live))
    place[live] = np.arange(len(live))
    return np.where(block[1] == fit.left_out, len(live), place[nodes(block, levels)]), targets(block[0], margins[f], first)


def common_sums(state: tuple, fits: list[Fit], growing: dict, common: int, first: bool) -> Iterator[tuple]:
    _, _, rows, items = state[0]
    end = np.searchsorted(items, items.dtype.type(common))
    rows, items = rows[:end], items[:end]
    for f, (levels, live) in growing.items():
        group, target = open_nodes(state, fits[f], f, levels, live, first)
        k, key = len(live), group[rows] * common + items
        texts = np.bincount(key, minlength=(k + 1) * common)[:k * common].reshape(k, common)
        sums = np.bincount(key, target[rows], minlength=(k + 1) * common)[:k * common].reshape(k, common)
        low, high = np.full(k + 1, np.inf), np.full(k + 1, -np.inf)
        np.minimum.at(low, group, target)
        np.maximum.at(high, group, target)
        yield f, (texts, sums, np.bincount(group, minlength=k + 1)[:k], np.bincount(group, target, minlength=k + 1)[:k], low[:k], high[:k])


def added(a: tuple, b: tuple) -> tuple:
    return *(x + y for x, y in zip(a[:4], b[:4])), np.minimum(a[4], b[4]), np.maximum(a[5], b[5])


def gains(texts: np.ndarray, sums: np.ndarray, size: np.ndarray, total: np.ndarray) -> np.ndarray:
    """By how much splits lower a node's sum of squared distances from the mean; 0 if one side is empty."""
    rest = size - texts
    apart = sums / np.maximum(texts, 1) - (total - sums) / np.maximum(rest, 1)
    return apart * apart * texts * rest / np.maximum(size, 1)


def best_common(sums: tuple, barred: np.ndarray) -> tuple:
    texts, parts, size, total, low, high = sums
    gain = gains(texts, parts, size[:, None], total[:, None])
    gain[:, barred[barred < gain.shape[1]]] = 0.0
    item, node = gain.argmax(axis=1), np.arange(len(gain))
    return gain[node, item], item, texts[node, item], parts[node, item], size, total, low, high


def rare_sums(state: tuple, fits: list[Fit], asked: dict, common: int, first: bool, parts: int) -> Iterator[tuple]:
    _, _, rows, items = state[0]
    for f, (levels, live, limits) in asked.items():
        group, target = open_nodes(state, fits[f], f, levels, live, first)
        start, end = np.searchsorted(items, np.array([common, limits.max()], items.dtype))
        row, item = rows[start:end], items[start:end]
        asks = item < np.append(limits, 0)[group[row]]
        row, item = row[asks], item[asks].astype(np.int64)
        for at in range(0, len(row), PAIRS):
            own, having = item[at:at + PAIRS], row[at:at + PAIRS]
            new = np.append(True, own[1:] != own[:-1])  # pairs are in the order of their items
            cell = (np.cumsum(new) - 1) * len(live) + group[having]
            texts, sums = np.bincount(cell), np.bincount(cell, target[having])
            cell = np.flatnonzero(texts)
            keys = own[new][cell // len(live)] * len(live) + cell % len(live)
            share = keys // len(live) % parts
            for part in np.unique(share):
                mine = share == part
                yield (f, int(part)), (keys[mine], texts[cell[mine]], sums[cell[mine]])


def best_rare(found: list[tuple], size: np.ndarray, total: np.ndarray, barred: np.ndarray) -> tuple:
    keys, where = np.unique(np.concatenate([k for k, _, _ in found]), return_inverse=True)
    texts = np.bincount(where, np.concatenate([n for _, n, _ in found])).astype(np.int64)
    sums = np.bincount(where, np.concatenate([s for _, _, s in found]))
    item, node = keys // len(size), keys % len(size)
    gain = np.where(np.isin(item, barred), 0.0, gains(texts, sums, size[node], total[node]))
    order = np.lexsort((item, -gain, node))
    best = order[np.append(True, node[order][1:] != node[order][:-1])]
    return node[best], gain[best], item[best], texts[best], sums[best]


# --- trees ----------------------------------------------------------------------------

def grow(state: RDD, fits: list[Fit], items: Items, first: bool) -> list[list[Level]]:
    """The next tree of every fit, one level of all of them at a time."""
    common = max(1, min(COMMON, len(items.keys)))
    reach = np.maximum.accumulate(items.texts[::-1])[::-1]  # no later item is in more texts
    barred, parts = items.barred, state.getNumPartitions()
    trees: list[list[Level]] = [[] for _ in fits]
    live = [np.zeros(1, np.int64) for _ in fits]
    means = [np.zeros(1) for _ in fits]
    sizes = [np.zeros(1, np.int64) for _ in fits]
    for depth in range(max(fit.depth for fit in fits)):
        growing = {f: ([level.items for level in trees[f]], live[f]) for f, fit in enumerate(fits) if depth < fit.depth and len(live[f])}
        if not growing:
            break
        found = (state.flatMap(lambda s: common_sums(s, fits, growing, common, first)).reduceByKey(added, min(parts, len(growing)))
                 .map(lambda kv: (kv[0], best_common(kv[1], barred[fits[kv[0]].bins]))).collectAsMap())
        asked = {}
        for f, (gain, _, _, _, size, total, low, high) in found.items():
            mean = total / np.maximum(size, 1)
            spread = np.maximum(high - mean, mean - low) ** 2
            spread[size < 2] = 0.0
            # n texts gain at most spread * n * size / (size - n)
            least = gain * size / np.maximum(spread * size + gain, 1e-300) * (1 - 1e-9)
            limits = np.where(spread > 0, np.searchsorted(-reach, -least, side="right"), 0)
            if limits.max() > common:
                asked[f] = (*growing[f], limits)
        if asked:
            whole = {f: found[f][4:6] for f in asked}
            rare = (state.flatMap(lambda s: rare_sums(s, fits, asked, common, first, parts)).groupByKey(parts)
                    .map(lambda kv: (kv[0][0], best_rare(list(kv[1]), *whole[kv[0][0]], barred[fits[kv[0][0]].bins]))).collect())
            for f, (node, *others) in rare:
                best = found[f][:4]
                better = (others[0] > best[0][node]) | ((others[0] == best[0][node]) & (others[1] < best[1][node]))
                for old, new in zip(best, others):
                    old[node[better]] = new[better]
        for f, (gain, item, texts, sums, size, total, _, _) in found.items():
            if depth == 0:
                means[f], sizes[f] = total / np.maximum(size, 1), size
            split, gained = np.full(2**depth, -1), np.zeros(2**depth)
            on = gain > 0
            node = live[f][on]
            split[node], gained[node] = item[on], gain[on] / size[on]
            trees[f].append(Level(split, gained, sizes[f], means[f]))
            means[f], sizes[f] = np.repeat(means[f], 2), np.repeat(sizes[f], 2)
            means[f][2 * node + 1], sizes[f][2 * node + 1] = sums[on] / texts[on], texts[on]
            means[f][2 * node], sizes[f][2 * node] = (total - sums)[on] / (size - texts)[on], (size - texts)[on]
            live[f] = np.sort(np.concatenate([2 * node, 2 * node + 1]))
    for f, tree in enumerate(trees):
        tree.append(Level(np.full(len(means[f]), -1), np.zeros(len(means[f])), sizes[f], means[f]))
    return trees


def areas(state: RDD, fits: list[Fit]) -> dict[int, float]:
    """ROC area of every fit over the fold that it didn't see."""
    def ranked(s: tuple) -> Iterator[tuple]:
        (signs, folds, _, _), margins = s
        for f, fit in enumerate(fits):
            seen = folds == fit.left_out
            values, where = np.unique(margins[f][seen], return_inverse=True)
            ones = np.bincount(where, signs[seen] > 0, minlength=len(values))
            zeros = np.bincount(where, signs[seen] < 0, minlength=len(values))
            band = np.floor(4 * values)
            for b in np.unique(band):
                yield (f, float(b)), (values[band == b], ones[band == b], zeros[band == b])

    def counted(found: list[tuple]) -> tuple[float, float, float]:
        values, ones, zeros = (np.concatenate(column) for column in zip(*found))
        _, where = np.unique(values, return_inverse=True)
        ones, zeros = np.bincount(where, ones), np.bincount(where, zeros)
        return float(ones.sum()), float(zeros.sum()), float((ones * (np.cumsum(zeros) - zeros / 2)).sum())

    bands = state.flatMap(ranked).groupByKey(state.getNumPartitions()).mapValues(lambda found: counted(list(found))).collect()
    sums: dict[int, tuple] = {}
    for (f, _), (ones, zeros, pairs) in sorted(bands):
        n1, n0, above = sums.get(f, (0.0, 0.0, 0.0))
        sums[f] = n1 + ones, n0 + zeros, above + pairs + ones * n0
    return {f: above / (n1 * n0) if n1 and n0 else 0.0 for f, (n1, n0, above) in sums.items()}


def boost(texts: DataFrame, total: int, weights: np.ndarray, texts_with: np.ndarray, fits: list[Fit], rounds: int,
          judged: Sequence[int] = ()) -> tuple[list[list[list[Level]]], Items, dict[tuple[int, int], float]]:
    """Grow ``rounds`` trees for every fit over ``total`` texts with columns label, features and fold.

    Features are word counts times ``weights``, and ``texts_with`` tells how many of the texts have each term. Returns each
    fit's trees, the items that they split on, and the ROC area of each fit after the ``judged`` numbers of rounds.
    """
    context = SparkSession.active().sparkContext
    slots = context.defaultParallelism
    tasks = min(total // BLOCK_ROWS + 1, slots * (total // (MOST_BLOCK_ROWS * slots) + 1))  # no slot waits for a last few tasks
    shared = context.broadcast(weights)
    blocks = texts.select("label", "features", "fold").rdd.coalesce(tasks).mapPartitions(lambda rows: text_block(rows, shared.value))
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = sorted({fit.bins for fit in fits})
    items = find_items(blocks, weights, texts_with, total, sizes)
    keys = context.broadcast(items.keys)
    alike = {b: next(a for a in sizes if np.array_equal(items.barred[a], items.barred[b])) for b in sizes}
    wanted = [fit._replace(bins=alike[fit.bins]) for fit in fits]  # bins that use the same splits give the same trees
    fits = sorted(set(wanted))

    def numbered(block: tuple) -> tuple:
        signs, folds, rows, own = block
        item = np.searchsorted(keys.value, own)
        known = np.append(keys.value, -1)[item] == own
        rows, item = rows[known], item[known]
        order = np.argsort(item, kind="stable")
        return (signs, folds, rows[order].astype(np.int32), item[order].astype(np.int32)), np.zeros((len(fits), len(signs)))

    def moved(s: tuple, trees: list, first: bool) -> tuple:
        block, margins = s
        for f, (levels, means) in enumerate(trees):
            margins[f] += (1.0 if first else fits[f].step) * means[nodes(block, levels)]
        return block, margins

    state = blocks.map(numbered).persist(StorageLevel.MEMORY_AND_DISK)
    old, grown, found = blocks, [[] for _ in fits], {}
    for n in range(1, rounds + 1):
        trees = grow(state, fits, items, n == 1)
        old.unpersist()
        for f, tree in enumerate(trees):
            grown[f].append(tree)
        small = [([level.items for level in tree[:-1]], tree[-1].means) for tree in trees]
        old, state = state, state.map(lambda s, small=small, first=n == 1: moved(s, small, first)).persist(StorageLevel.MEMORY_AND_DISK)
        if n in judged:
            found |= {(f, n): area for f, area in areas(state, fits).items()}
    old.unpersist()
    state.unpersist()
    places = [fits.index(fit) for fit in wanted]
    return [grown[p] for p in places], items, {(f, n): found[p, n] for f, p in enumerate(places) for n in judged if (p, n) in found}


def boosted_model(trees: list[list[Level]], fit: Fit, items: Items, features: int):
    """MLlib's classification model made of these trees. It has no impurities of nodes, as growing needs none."""
    from pyspark.ml.classification import GBTClassificationModel

    gateway = SparkSession.active().sparkContext._gateway
    ml, impurity = gateway.jvm.org.apache.spark.ml, gateway.jvm.org.apache.spark.mllib.tree.impurity

    def node(tree: list[Level], depth: int, i: int):
        level = tree[depth]
        mean, size, item = float(level.means[i]), int(level.sizes[i]), int(level.items[i])
        stats = gateway.new_array(gateway.jvm.double, 3)
        stats[0], stats[1], stats[2] = float(size), mean * size, float("nan")
        spread = impurity.VarianceCalculator(stats, size)
        if item < 0:
            return ml.tree.LeafNode(mean, float("nan"), spread)
        split = ml.tree.ContinuousSplit(int(items.keys[item] >> 32), float(items.thresholds[item]))
        return ml.tree.InternalNode(mean, float("nan"), float(level.gains[i]), node(tree, depth + 1, 2 * i), node(tree, depth + 1, 2 * i + 1),
                                    split, spread)

    made = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    steps = gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        made[i] = ml.regression.DecisionTreeRegressionModel(f"dtr_{i}", node(tree, 0, 0), features)
        steps[i] = fit.step if i else 1.0
    model = GBTClassificationModel(ml.classification.GBTClassificationModel("gbtc_words", made, steps, features, 2))
    return model._set(maxDepth=fit.depth, maxBins=fit.bins, stepSize=fit.step, maxIter=len(trees))
