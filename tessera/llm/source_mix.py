"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks of words.

Each source's documents are laid end to end in a shuffled order and cut into blocks of equal length. The slots of the
mix go to sources by golden-ratio points mapped through the cumulative targets, so every stretch of the mix has the
sources near their weights. A source's slots and blocks are numbered and joined by number, and only blocks with a slot are
taken; a source that must give more than it has goes through its blocks again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table

BLOCK_WORDS = 1024
MOST_PASSES = 3
CELLS = 1024
LATTICE = 2**31
GOLDEN = 1_327_217_885  # 2**31 divided by the golden ratio, made odd
CHUNK_ROWS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def total_before(rows: DataFrame, group: str, chunk: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over a group's earlier rows, in order of chunk and then of ``order``.

    Chunks are summed first, so that no task has to sort a whole group.
    """
    rows = rows.withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(group, chunk).agg(F.sum("_value").alias("_sum"))
    chunks = chunks.select(group, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(chunks, [group, chunk]).withColumn(
        name, F.col("_base") + F.coalesce(F.sum("_value").over(within), F.lit(0))).drop("_value", "_base")


def source_targets(sized: DataFrame, source: str = "source") -> DataFrame:
    """Words that each source should give, from rows with ``size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the sum of all sizes. No target exceeds
    three times its source's size; what is over goes to the other sources by weight.
    """
    sums = sized.groupBy(source).agg(F.sum("size").alias("source_size"))
    # These windows order one row for each source.
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    named = sums.withColumn("number", F.row_number().over(by_name)).withColumns({
        "weight": (F.col("number") - 1) % 3 + 1, "most": F.col("source_size") * MOST_PASSES})
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, rest = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = named.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
                              / F.sum("weight").over(rest))
    open_ = F.when(F.col("most") / F.col("weight") > F.col("level"), F.col("level"))
    level = F.first(open_, ignorenulls=True).over(by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return filled.select(source, "number", "source_size", F.least(F.col("most").cast("double"), F.coalesce(
        level * F.col("weight"), F.col("most").cast("double"))).alias("target"))


def _slots(targets: DataFrame, count: int) -> DataFrame:
    """The schedule: slot ``position`` of the mix is number ``turn`` of source ``number``.

    Golden-ratio points give a source its share of the slots but for a few. A source that is short of some when the points
    end gets them after the others (where sources may share a place), so each has as many as its target has blocks.
    """
    upto = Window.orderBy("number")
    whole = F.greatest(F.sum("target").over(Window.partitionBy()), F.lit(1.0))
    edges = targets.select("number", "target", (F.sum("target").over(upto) / whole * LATTICE).cast("long").alias("high"))
    edges = edges.withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0))).where("high > low")
    width = LATTICE // CELLS
    cells = edges.select("number", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("cell"))
    points = targets.sparkSession.range(count).select(
        F.col("id").alias("position"), (F.col("id") % LATTICE * GOLDEN % LATTICE).alias("point"))
    points = points.withColumns({"cell": F.floor(F.col("point") / width), "_chunk": F.floor(F.col("position") / CHUNK_ROWS)})
    found = points.join(cells, "cell").where("point >= low and point < high").select("position", "number", "_chunk")
    found = cut_lineage(total_before(found, "number", "_chunk", ["position"], F.lit(1), "turn").drop("_chunk"))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    wanted = passes * F.ceil(F.col("source_size") / BLOCK_WORDS) + F.ceil((F.round("target") - passes * F.col("source_size")) / BLOCK_WORDS)
    short = targets.select("number", wanted.alias("wanted")).join(found.groupBy("number").agg(F.count("*").alias("given")), "number", "left")
    short = short.withColumn("given", F.coalesce("given", F.lit(0))).where("given < wanted")
    closing = short.select("number", F.explode(F.sequence(F.col("given"), F.col("wanted") - 1)).alias("turn"))
    return found.unionByName(closing.withColumn("position", count + F.col("turn")))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix as pieces of documents.

    Returns for each document and block it touches, once for each pass over its source: the key, ``size``,
    ``source_size``, ``target``, ``start`` (place of the document in its source's order), ``pass``, ``words`` (taken
    from this piece; 0 if none), ``begins`` (whether its first word is taken) and ``position`` (slot in the mix; null if
    none is taken). An empty table gives no rows, and other columns are ignored. Documents without words have one piece of 0 words. A null source is
    a source of its own. Repeated rows are separate documents. The order comes from hashes, so reruns agree.
    """
    sized = cut_lineage(docs.select(F.col(key).alias("_key"), F.col(source).alias("_source"), word_count(F.col(text)).alias("size")))
    targets = cut_lineage(source_targets(sized, "_source"))
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    placed = sized.join(targets, sized["_source"].eqNullSafe(targets["_source"])).drop("_source")
    placed = placed.withColumn("_order", F.xxhash64("_key", "size")).withColumn(
        "_chunk", F.pmod("_order", F.lit(rows // CHUNK_ROWS + 1)))
    placed = total_before(placed, "number", "_chunk", ["_order", "_key", "size"], F.col("size"), "start")
    blocks = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS))
    pieces = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, blocks)))
    first = F.greatest("start", F.col("block") * BLOCK_WORDS)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    pieces = pieces.withColumns({"_first": first, "_last": last, "pass": F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)))})
    # words of the source that this pass may take, from the first on: the last block is cut at the target
    taken = F.least(F.round("target").cast("long") - F.col("pass") * F.col("source_size"), F.col("source_size"))
    pieces = pieces.withColumns({
        "words": F.greatest(F.coalesce(F.least("_last", taken) - F.col("_first"), F.lit(0)), F.lit(0)),
        "turn": F.col("pass") * F.ceil(F.col("source_size") / BLOCK_WORDS) + F.col("block")})
    pieces = pieces.where("pass = 0 or words > 0")
    slots = _slots(targets, total // BLOCK_WORDS + 1)
    joined = pieces.join(slots, ["number", "turn"], "left").withColumn("words", F.when(F.col("position").isNull(), 0).otherwise(F.col("words")))
    joined = joined.withColumn("begins", (F.col("words") > 0) & (F.col("_first") == F.col("start")))
    return joined.select(F.col("_key").alias(key), "size", "source_size", "target", "number", "start", "pass", "words", "begins",
                         F.when(F.col("words") > 0, F.col("position")).alias("position"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Whole documents as the mix takes them: each comes as often as its first word does, which may be never.

    Rows with equal keys and word counts all come as often as the most frequent of them.
    """
    times = mix_sources(docs, key, source, text).where("begins").groupBy(F.col(key).alias("_key"), "size", "start", "number").count()
    times = times.groupBy("_key", "size").agg(F.max("count").cast("int").alias("_times"))
    rows = docs.withColumn("_size", word_count(F.col(text)))
    rows = rows.join(times, rows[key].eqNullSafe(times["_key"]) & (F.col("_size") == F.col("size")))
    return rows.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*(docs[c] for c in docs.columns))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of every document."""
    pieces = mix_sources(read_table(spark, base, "documents"))
    # documents without words may share a place, so they are counted there
    found = pieces.groupBy("doc_id", "size", "source_size", "target", "number", "start").agg(
        F.sum("words").alias("taken"), F.when(F.col("size") == 0, F.count("*")).otherwise(1).alias("_rows"))
    return found.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows")))).select(
        "doc_id", "size", "source_size", "target", "taken")
