"""Quality rules: length and repetition limits, and a likelihood ratio between trusted text and the whole corpus.

The ratio compares two multinomials over hashed pairs of neighbouring word shapes. A shape is the word with its
letters and digits folded (``Then,`` is ``a,`` and ``TIEALY!!`` is ``A!!``), so a text is judged by how it is written,
in any language, and not by how often its words were copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

BUCKETS = 4096
LEAST_RATIO = -1.0
SPACE = r"\x20\x09-\x0D"


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), lambda w: w != "")


def _next(items: str, skip: int = 1) -> Column:
    """The array column ``items`` without its first ones."""
    return F.slice(items, skip + 1, F.greatest(F.size(items) - skip, F.lit(0)))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _with_shape_pairs(rows: DataFrame, text: str) -> DataFrame:
    """Adds ``_pairs``: the bucket of each word's shape together with the next word's."""
    shapes = F.regexp_replace(F.regexp_replace(text, r"\p{Lu}?\p{Ll}+", "a"), r"\p{Lu}+", "A")
    rows = rows.withColumn("_shapes", _hashes(words_of(F.regexp_replace(shapes, r"\p{N}+", "0"))))
    both = F.zip_with(F.slice("_shapes", 1, F.greatest(F.size("_shapes") - 1, F.lit(0))), _next("_shapes"),
                      lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)).cast("int"))
    return rows.withColumn("_pairs", both).drop("_shapes")


def _with_runs(rows: DataFrame) -> DataFrame:
    """Adds ``_runs``: a hash for each three neighbouring words of ``_words``, in text order."""
    rows = rows.withColumn("_own", _hashes(F.col("_words")))
    count = F.greatest(F.size("_own") - 2, F.lit(0))
    two = F.zip_with(F.slice("_own", 1, count), F.slice("_own", 2, count), lambda a, b: F.xxhash64(a, b))
    return rows.withColumn("_runs", F.zip_with(two, _next("_own", 2), lambda a, b: F.xxhash64(a, b))).drop("_own")


def _with_covered(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside those of the ``_runs`` that occur twice or more."""
    ordered = F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    rows = rows.withColumn("_sorted", F.when(repeats, ordered).otherwise(F.array()))
    # a run that equals its neighbour in sorted order is repeated, and so is that neighbour
    pairs = F.zip_with(F.slice("_sorted", 1, F.greatest(F.size("_sorted") - 1, F.lit(0))), _next("_sorted"),
                       lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    rows = rows.withColumn("_at", F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    gaps = F.zip_with("_at", _next("_at"), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return rows.withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0).cast("long"), lambda n, gap: n + gap)).drop("_sorted", "_at")


def shape_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row whose array ``ratios`` has each bucket's log-likelihood ratio of trusted text to all text.

    All documents count for the corpus, and all whose keys are in ``trusted`` for the trusted text.
    """
    keys = trusted.select(F.col(key).alias("_key")).where("_key is not null").distinct()
    # The join gets two bytes for each word instead of the texts, and is of the same kind at every size.
    shapes = _with_shape_pairs(docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text")), "_text")
    shapes = shapes.select("_doc", F.col("_pairs").cast("array<smallint>").alias("_pairs"))
    flagged = shapes.join(keys.hint("merge"), F.col("_doc") == F.col("_key"), "left")
    # explode() would add a filter that computes the pairs twice more; empty texts give a null bucket
    pairs = flagged.select(F.col("_key").isNotNull().cast("long").alias("good"), F.explode_outer("_pairs").alias("bucket")).where("bucket is not null")
    counts = pairs.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("good").alias("target"))
    totals = counts.agg(F.sum("raw").alias("all_raw"), F.sum("target").alias("all_target"))  # one row
    listed = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    part = lambda name: F.log((F.coalesce(name, F.lit(0)) + 1) / (F.coalesce(f"all_{name}", F.lit(0)) + BUCKETS))
    ratios = listed.crossJoin(totals).select(F.struct("bucket", (part("target") - part("raw")).alias("ratio")).alias("b"))
    return ratios.agg(F.array_sort(F.collect_list("b")).alias("b")).select(F.col("b.ratio").alias("ratios"))


def judge(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
          least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Adds to each row its text statistics, the mean log-likelihood ratio and whether the document is kept.

    A document fails with under 50 words or with over half of its words in repeated three-word runs; others are kept
    if ``ratio`` is at least ``least_ratio``. A null or empty text has no words and fails. Rows are judged one by
    one, so repeated rows and keys get equal verdicts. Columns named like a new one are replaced. An empty table gives no
    rows.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept"]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    ratios = shape_ratios(docs, trusted, key, text).scalar()
    rows = _with_shape_pairs(docs.drop(*new), text).withColumns({"_words": words_of(whole), "_lines": lines, "_ratios": ratios})
    rows = _with_covered(_with_runs(rows)).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.length(whole) - F.regexp_count(whole, F.lit(f"[{SPACE}]"))).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "ratio": F.aggregate("_pairs", F.lit(0.0), lambda s, b: s + F.element_at("_ratios", b + 1)) / F.greatest(F.size("_pairs"), F.lit(1))})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)).drop("_words", "_lines", "_pairs", "_ratios", "_runs")


def good_documents(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that ``judge`` keeps, with their own columns."""
    # A filter on the verdict would be moved below the steps that lead to it, and compute them many times over. It stays
    # where it is when it looks at an exploded array.
    rows = judge(docs, trusted, key, text)
    rows = rows.withColumn("_good", F.explode_outer(F.when(F.col("kept"), F.array(F.lit(True)))))
    return rows.where("_good is not null").select(docs.columns)


def trusted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Keys of the documents that were labelled as good."""
    return read_table(spark, base, "labels").where("quality = 1").select("doc_id")


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict for every document, with the documents labelled as good as the trusted text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return judge(docs, trusted_documents(spark, base)).drop("text")
