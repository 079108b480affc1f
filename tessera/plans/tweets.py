"""Labelled short posts: cleaning, splits, term statistics and a word-list baseline rule.

Term statistics explode (post, term) pairs and aggregate them; document
frequencies are joined back on the term, which adaptive execution splits when
one term (a very common word) dominates a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform
from tessera.functions.text import clean_post, cleaned_once, fold_accents_letters_only, space_tokens
from tessera.operators.positions import global_positions
from tessera.operators.relational import set_membership
from tessera.session import scratch_path
from tessera.sources.files import read_sparse_vectors, write_sparse_vectors
from tessera.sources.tables import read_table

# Word list of the hand-written offensive-language rule.
RULE_WORDS = ["idiot", "loser", "trash", "stupid", "moron", "clown"]
# A term: a run of letters, digits or underscores (Unicode), two or more long.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
SPLIT_WEIGHTS = (("train", 0.70), ("validation", 0.15), ("test", 0.15))


def tweets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tweets")


def split_parts(df: DataFrame, key: str, weights=SPLIT_WEIGHTS, seed: int = 42) -> DataFrame:
    """Assign each row to one named part by a seeded hash of its key (stable across reruns)."""
    u = uniform(seed, key)
    edges, acc = [], 0.0
    for name, w in weights:
        acc += w
        edges.append((name, acc))
    part = None
    for name, edge in edges[:-1]:
        part = F.when(u < edge, name) if part is None else part.when(u < edge, name)
    part = part.otherwise(edges[-1][0])
    return df.withColumn("part", part)


def tweet_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return split_parts(tweets(spark, base).select("row_id"), "row_id", seed=seed)


def training_rows(df: DataFrame) -> DataFrame:
    """Offensive (class 1, label 1) versus neutral (class 2, label 0) posts with cleaned text."""
    kept = df.where(F.col("class").isin(1, 2) & F.col("tweet").isNotNull())
    out = kept.select("row_id", cleaned_once("tweet").alias("text"),
                      F.when(F.col("class") == 1, 1).otherwise(0).cast("int").alias("label"))
    return out.where(F.col("text") != "")


def training_set(spark: SparkSession, base: str) -> DataFrame:
    return training_rows(tweets(spark, base))


def write_training_set(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "tweet-training-set")
    training_set(spark, base).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def corpus_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, vocabulary, words per post, a word-count histogram and empty raw cells, as metric rows."""
    raw = tweets(spark, base)
    words = space_tokens(clean_post("tweet"))
    vocab = raw.select(F.explode(words).alias("w")).agg(F.count_distinct("w").alias("distinct_words"))
    bins = [(f"bin_{lo}_{lo + 4}", lo, lo + 4) for lo in range(1, 32, 5)]
    empty = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        miss = c.isNull() | (c == "") if f.dataType.simpleString() == "string" else c.isNull()
        empty.append(F.count_if(miss))
    n = F.col("n")
    stats = raw.select(F.size(words).alias("n"), *[F.col(f.name) for f in raw.schema.fields]).agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.min(F.when(n > 0, n)).cast("double").alias("min_words"),
        F.max(F.when(n > 0, n)).cast("double").alias("max_words"),
        F.avg(F.when(n > 0, n)).alias("mean_words"),
        *[F.count_if((n >= lo) & (n <= hi)).cast("double").alias(name) for name, lo, hi in bins],
        F.count_if(n >= 36).cast("double").alias("bin_36_plus"),
        sum(empty[1:], empty[0]).cast("double").alias("empty_fields"),
    )
    wide = stats.crossJoin(vocab.select(F.col("distinct_words").cast("double")))
    names = ["rows", "distinct_words", "min_words", "max_words", "mean_words"] + [b[0] for b in bins] + \
        ["bin_36_plus", "empty_fields"]
    return wide.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                          for m in names])).alias("r")).select("r.*")


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    t = tweets(spark, base).where(F.col("tweet").isNotNull())
    n = t.agg(F.count(F.lit(1)).alias("__n"))
    terms = t.select(F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("tweet"), F.lit(TERM_PATTERN), 0))).alias("term"))
    df_ = terms.groupBy("term").agg(F.count(F.lit(1)).alias("posts"))
    return df_.crossJoin(F.broadcast(n)).select(
        "term", "posts", (F.col("posts") / F.col("__n")).alias("share"),
        (F.col("posts") / F.col("__n") > 0.8).alias("frequent"))


def tf_idf(spark: SparkSession, base: str) -> DataFrame:
    """Per post and token: tf, idf = ln((n+1)/(df+1)), tf*idf, and the L2-normalised tf*(idf+1)."""
    t = tweets(spark, base).where(F.col("tweet").isNotNull())
    n = t.agg(F.count(F.lit(1)).alias("__n"))
    toks = t.select("row_id", F.explode(space_tokens(clean_post("tweet"))).alias("term"))
    tf = toks.groupBy("row_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("__df"))
    idf = dfreq.crossJoin(F.broadcast(n)).select(
        "term", F.log((F.col("__n") + 1) / (F.col("__df") + 1)).alias("idf"))
    w = tf.join(idf, "term").withColumn("w_plain", F.col("tf") * F.col("idf"))
    smooth = F.col("tf") * (F.col("idf") + 1)
    norm = F.sqrt(F.sum(smooth * smooth).over(Window.partitionBy("row_id")))
    return w.select("row_id", "term", "tf", "idf", "w_plain", (smooth / norm).alias("w_smooth"))


def label_shares(spark: SparkSession, base: str) -> DataFrame:
    t = tweets(spark, base)
    total = t.agg(F.count(F.lit(1)).alias("__all"))
    votes = (F.when(F.col("class") == 0, F.col("hate_speech"))
             .when(F.col("class") == 1, F.col("offensive_language"))
             .when(F.col("class") == 2, F.col("neither")))
    per = t.groupBy("class").agg(F.count(F.lit(1)).alias("posts"),
                                 F.avg(F.try_divide(votes.cast("double"), F.col("count"))).alias("agreement"))
    return per.crossJoin(F.broadcast(total)).select(
        "class", "posts", (F.col("posts") / F.col("__all")).alias("share"), "agreement")


def letters_only(spark: SparkSession, base: str) -> DataFrame:
    t = tweets(spark, base)
    return t.select("row_id", F.when(F.col("tweet").isNotNull(),
                                     fold_accents_letters_only("tweet")).alias("text"))


def word_odds_classify(spark: SparkSession, base: str) -> DataFrame:
    """Naive Bayes over distinct words per post, fitted and applied on all training rows.

    score_c = ln(N_c / N) + sum over the post's words of ln((freq(w, c) + 1) / (N_c + V)).
    """
    rows = training_set(spark, base)
    words = rows.select("row_id", "label", F.explode(F.array_distinct(space_tokens("text"))).alias("w"))
    freq = words.groupBy("w").agg(F.count_if(F.col("label") == 0).alias("f0"),
                                  F.count_if(F.col("label") == 1).alias("f1"))
    totals = rows.agg(F.count(F.lit(1)).alias("N"), F.count_if(F.col("label") == 0).alias("N0"),
                      F.count_if(F.col("label") == 1).alias("N1")).crossJoin(
        freq.agg(F.count(F.lit(1)).alias("V")))
    contrib = (words.join(freq, "w").crossJoin(F.broadcast(totals))
               .groupBy("row_id").agg(
                   F.sum(F.log((F.col("f0") + 1) / (F.col("N0") + F.col("V")))).alias("l0"),
                   F.sum(F.log((F.col("f1") + 1) / (F.col("N1") + F.col("V")))).alias("l1")))
    scored = rows.select("row_id").join(contrib, "row_id", "left").crossJoin(F.broadcast(totals))
    s0 = F.log(F.col("N0") / F.col("N")) + F.coalesce("l0", F.lit(0.0))
    s1 = F.log(F.col("N1") / F.col("N")) + F.coalesce("l1", F.lit(0.0))
    return scored.select("row_id", s0.alias("score_0"), s1.alias("score_1"),
                         F.when(s1 > s0, 1).otherwise(0).cast("int").alias("prediction"))


# --- the word-list rule -------------------------------------------------------

def rule_scores(rows: DataFrame, words=RULE_WORDS) -> DataFrame:
    listed = F.array(*[F.lit(w) for w in words])
    score = F.size(F.filter(F.split("text", " "), lambda tok: F.array_contains(listed, tok))).cast("int")
    return rows.select("row_id", "label", score.alias("score"),
                       F.when(score >= 1, 1).otherwise(0).cast("int").alias("predicted"))


def _confusion(spark: SparkSession, base: str) -> DataFrame:
    s = rule_scores(training_set(spark, base))
    a, p = F.col("label"), F.col("predicted")
    return s.agg(F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
                 F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 1) & (p == 0)).alias("fn"))


def rule_confusion(spark: SparkSession, base: str) -> DataFrame:
    c = _confusion(spark, base)
    cells = [(1, 1, "tp"), (0, 1, "fp"), (0, 0, "tn"), (1, 0, "fn")]
    return c.select(F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                                                 F.col(k).cast("long").alias("rows")) for a, p, k in cells]))
                    .alias("r")).select("r.*")


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def rule_report(spark: SparkSession, base: str) -> DataFrame:
    c = _confusion(spark, base)
    tp, fp, tn, fn = (F.col(k) for k in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn

    def measures(tp_, fp_, tn_, fn_):
        prec, rec = _ratio(tp_, tp_ + fp_), _ratio(tp_, tp_ + fn_)
        spec = _ratio(tn_, tn_ + fp_)
        f1 = _ratio(2 * prec * rec, prec + rec)
        return prec, rec, spec, f1, (tp_ + fn_)

    m1 = measures(tp, fp, tn, fn)
    m0 = measures(tn, fn, tp, fp)
    acc = _ratio(tp + tn, total)

    def row(name, vals):
        p, r, s, f, sup = vals
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"),
                        s.alias("specificity"), f.alias("f1"), sup.cast("long").alias("support"))

    macro = tuple((a + b) / 2 for a, b in zip(m0[:4], m1[:4])) + (total,)
    weighted = tuple(_ratio(a * m0[4] + b * m1[4], total) for a, b in zip(m0[:4], m1[:4])) + (total,)
    rows = [row("0", m0), row("1", m1), row("macro", macro), row("weighted", weighted),
            row("accuracy", (acc, acc, acc, acc, total))]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def rule_roc(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of the rule score (one per distinct score, descending) plus (0, 0), and the AUC."""
    s = rule_scores(training_set(spark, base))
    per = s.groupBy("score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                 F.count_if(F.col("label") == 0).alias("neg"))
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    w = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    pts = (per.crossJoin(F.broadcast(tot))
           .select(F.col("score").alias("threshold"),
                   F.try_divide(F.sum("neg").over(w).cast("double"), F.col("N")).alias("fpr"),
                   F.try_divide(F.sum("pos").over(w).cast("double"), F.col("P")).alias("tpr")))
    origin = pts.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold int, fpr double, tpr double")
    allp = origin.unionByName(pts)
    order = Window.orderBy(F.col("threshold").desc_nulls_first())
    seg = allp.select("*", F.lag("fpr").over(order).alias("pf"), F.lag("tpr").over(order).alias("pt"))
    auc = seg.agg(F.sum((F.col("fpr") - F.col("pf")) * (F.col("tpr") + F.col("pt")) / 2).alias("auc"))
    return allp.crossJoin(F.broadcast(auc))


def rule_baseline(spark: SparkSession, base: str) -> DataFrame:
    s = rule_scores(training_set(spark, base))
    return s.agg(F.count(F.lit(1)).alias("posts"),
                 (F.count_if(F.col("label") == F.col("predicted")) / F.count(F.lit(1))).alias("rule_accuracy"),
                 (F.greatest(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1))
                  / F.count(F.lit(1))).alias("majority_accuracy"))


def hashed_terms(spark: SparkSession, base: str, num_features: int = 1 << 18) -> DataFrame:
    """Each post's cleaned tokens counted into ``num_features`` hashed buckets as one sparse vector.

    MLlib's HashingTF is a map-only transformer (Murmur3 of each token modulo
    the size), so no vocabulary is built or shuffled; ``terms`` counts the tokens.
    """
    from pyspark.ml.feature import HashingTF

    src = tweets(spark, base).select("row_id", space_tokens(clean_post("tweet")).alias("tokens"))
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features).transform(src)
    return hashed.select("row_id", F.size("tokens").alias("terms"), "features")


def stem_tokens(posts: DataFrame, stems: DataFrame, key: str = "row_id", text: str = "text") -> DataFrame:
    """Rewrite each post's space tokens through a (word, stem) table, keeping order and repeats.

    Tokens carry their position; the table is joined on the word (tokens without
    an entry stay as they are) and each post is reassembled by sorting its
    (position, stem) pairs, which are bounded by the post's length.
    """
    toks = posts.select(key, F.posexplode(space_tokens(text)).alias("pos", "word"))
    mapped = toks.join(stems, "word", "left").select(key, "pos", F.coalesce("stem", "word").alias("stem"))
    grouped = mapped.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "stem"))).alias("__s"))
    out = posts.select(key).join(grouped, key, "left")
    stems_col = F.coalesce(F.transform("__s", lambda x: x["stem"]), F.array().cast("array<string>"))
    return out.select(key, stems_col.alias("stems"), F.array_join(stems_col, " ").alias("stemmed"))


def vocabulary_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Each word of the training posts, and whether offensive posts, neutral ones or both hold it."""
    rows = training_set(spark, base)
    offensive, neutral = (rows.where(F.col("label") == label).select(F.explode(F.split("text", " ")).alias("word")) for label in (1, 0))
    return set_membership(offensive, neutral, ("offensive", "neutral", "both"))


def vector_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Writes the training posts as sparse term-count vectors in text form, and returns what reading them gives.

    The terms and their numbers, from 1 in ascending order, are written beside them.
    """
    out_dir = out_dir or scratch_path(spark, "tweet-vectors")
    posts = training_set(spark, base).withColumn("post", F.monotonically_increasing_id())
    words = posts.select("post", "label", F.explode(F.split("text", " ")).alias("term"))
    counts = words.groupBy("post", "label", "term").agg(F.count("*").alias("n"))
    terms = global_positions(counts.select("term").distinct(), [F.col("term")], "number")
    terms.select("term", (F.col("number") + 1).cast("int").alias("number")).write.mode("overwrite").parquet(f"{out_dir}/terms")
    numbered = counts.join(spark.read.parquet(f"{out_dir}/terms"), "term")
    vectors = numbered.groupBy("post", "label").agg(F.array_sort(F.collect_list(F.struct("number", "n"))).alias("v"))
    write_sparse_vectors(vectors.select("label", F.col("v.number").alias("i"), F.col("v.n").alias("n")), f"{out_dir}/vectors", "label", "i", "n")
    return read_sparse_vectors(spark, f"{out_dir}/vectors").select(
        F.col("label").cast("int").alias("label"), F.col("indices").alias("terms"), F.col("values").alias("counts"))


# --- the same results in SQL, run by the tests in DuckDB -----------------------

_CLEAN = r"""trim(regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  regexp_replace(regexp_replace(regexp_replace(tweet, 'http\S*', '', 'g'), '&amp;', 'and', 'g'), '@\S*', '', 'g'),
  '#[A-Za-z0-9_]*', '', 'g'), '\bRT\b', ' ', 'g'), '[^\x00-\x7F]', '', 'g'), '[^A-Za-z0-9]', ' ', 'g')),
  '\s+', ' ', 'g'))"""

TWEET_TRAINING_SET_SQL = f"""
SELECT row_id, text, label FROM (
  SELECT row_id, {_CLEAN} AS text, CASE WHEN class = 1 THEN 1 ELSE 0 END::INT AS label
  FROM tweets WHERE class IN (1, 2) AND tweet IS NOT NULL) WHERE text <> ''"""
_TS = f"WITH ts AS ({TWEET_TRAINING_SET_SQL}), " + """
s AS (SELECT row_id, label,
             len(list_filter(string_split(text, ' '),
                 lambda t: t IN ('idiot', 'loser', 'trash', 'stupid', 'moron', 'clown')))::INT AS score FROM ts),
p AS (SELECT *, CASE WHEN score >= 1 THEN 1 ELSE 0 END AS predicted FROM s) """
TWEET_RULE_CONFUSION_SQL = _TS + """
SELECT a.actual::INT AS actual, b.predicted::INT AS predicted,
       (SELECT count(*) FROM p WHERE p.label = a.actual AND p.predicted = b.predicted) AS rows
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted)"""
TWEET_RULE_BASELINE_SQL = _TS + """
SELECT count(*) AS posts, count_if(label = predicted) / count(*) AS rule_accuracy,
       greatest(count_if(label = 0), count_if(label = 1)) / count(*) AS majority_accuracy FROM p"""
TWEET_LABEL_SHARES_SQL = """
SELECT class, count(*) AS posts, count(*) / (SELECT count(*) FROM tweets) AS share,
       avg(CASE WHEN count = 0 THEN NULL
                ELSE (CASE class WHEN 0 THEN hate_speech WHEN 1 THEN offensive_language ELSE neither END)
                     / count END) AS agreement
FROM tweets GROUP BY class"""
TWEET_DOCUMENT_FREQUENCY_SQL = r"""
WITH t AS (SELECT row_id, lower(tweet) AS x FROM tweets WHERE tweet IS NOT NULL),
d AS (SELECT DISTINCT row_id, unnest(regexp_extract_all(x, '[\p{L}\p{N}_]{2,}')) AS term FROM t)
SELECT term, count(*) AS posts, count(*) / (SELECT count(*) FROM t) AS share,
       count(*) / (SELECT count(*) FROM t) > 0.8 AS frequent FROM d GROUP BY term"""
TWEET_TF_IDF_SQL = f"""
WITH t AS (SELECT row_id, {_CLEAN} AS c FROM tweets WHERE tweet IS NOT NULL),
k AS (SELECT row_id, unnest(string_split(c, ' ')) AS term FROM t WHERE c <> ''),
tf AS (SELECT row_id, term, count(*) AS tf FROM k GROUP BY ALL),
idf AS (SELECT term, ln(((SELECT count(*) FROM t) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY term),
w AS (SELECT row_id, term, tf, idf, tf * idf AS w_plain, tf * (idf + 1) AS s FROM tf JOIN idf USING (term))
SELECT row_id, term, tf, idf, w_plain, s / sqrt(sum(s * s) OVER (PARTITION BY row_id)) AS w_smooth FROM w"""
TWEET_WORD_ODDS_CLASSIFY_SQL = f"WITH ts AS ({TWEET_TRAINING_SET_SQL}), " + """
w AS (SELECT DISTINCT row_id, label, unnest(string_split(text, ' ')) AS w FROM ts),
f AS (SELECT w, count_if(label = 0) AS f0, count_if(label = 1) AS f1 FROM w GROUP BY w),
tot AS (SELECT count(*) AS n, count_if(label = 0) AS n0, count_if(label = 1) AS n1,
               (SELECT count(*) FROM f) AS v FROM ts),
c AS (SELECT row_id, sum(ln((f0 + 1) / (n0 + v))) AS l0, sum(ln((f1 + 1) / (n1 + v))) AS l1
      FROM w JOIN f USING (w) CROSS JOIN tot GROUP BY row_id)
SELECT row_id, ln(n0 / n) + coalesce(l0, 0) AS score_0, ln(n1 / n) + coalesce(l1, 0) AS score_1,
       CASE WHEN ln(n1 / n) + coalesce(l1, 0) > ln(n0 / n) + coalesce(l0, 0) THEN 1 ELSE 0 END::INT AS prediction
FROM ts LEFT JOIN c USING (row_id) CROSS JOIN tot"""
TWEET_CORPUS_PROFILE_SQL = f"""
WITH t AS (SELECT *, {_CLEAN} AS c FROM tweets),
n AS (SELECT CASE WHEN c IS NULL OR c = '' THEN 0 ELSE len(string_split(c, ' ')) END AS n FROM t),
v AS (SELECT count(DISTINCT w) AS dw FROM (SELECT unnest(string_split(c, ' ')) AS w FROM t WHERE c <> '')),
e AS (SELECT count_if(row_id IS NULL) + count_if(count IS NULL) + count_if(hate_speech IS NULL)
             + count_if(offensive_language IS NULL) + count_if(neither IS NULL) + count_if(class IS NULL)
             + count_if(tweet IS NULL OR tweet = '') AS ef FROM tweets),
m AS (SELECT count(*)::DOUBLE AS rows, (SELECT dw FROM v)::DOUBLE AS distinct_words,
             min(n) FILTER (WHERE n > 0)::DOUBLE AS min_words, max(n) FILTER (WHERE n > 0)::DOUBLE AS max_words,
             avg(n) FILTER (WHERE n > 0) AS mean_words,
             count_if(n BETWEEN 1 AND 5)::DOUBLE AS bin_1_5, count_if(n BETWEEN 6 AND 10)::DOUBLE AS bin_6_10,
             count_if(n BETWEEN 11 AND 15)::DOUBLE AS bin_11_15, count_if(n BETWEEN 16 AND 20)::DOUBLE AS bin_16_20,
             count_if(n BETWEEN 21 AND 25)::DOUBLE AS bin_21_25, count_if(n BETWEEN 26 AND 30)::DOUBLE AS bin_26_30,
             count_if(n BETWEEN 31 AND 35)::DOUBLE AS bin_31_35, count_if(n >= 36)::DOUBLE AS bin_36_plus,
             (SELECT ef FROM e)::DOUBLE AS empty_fields FROM n)
SELECT metric, value FROM (UNPIVOT m ON COLUMNS(*) INTO NAME metric VALUE value)"""
TWEET_VOCABULARY_BY_CLASS_SQL = f"WITH ts AS ({TWEET_TRAINING_SET_SQL}), " + """
w AS (SELECT DISTINCT label, unnest(string_split(text, ' ')) AS word FROM ts)
SELECT word, CASE WHEN count(*) = 2 THEN 'both' WHEN min(label) = 1 THEN 'offensive' ELSE 'neutral' END AS found_in
FROM w GROUP BY word"""
TWEET_VECTOR_EXPORT_SQL = f"WITH ts AS (SELECT row_number() OVER () AS post, label, text FROM ({TWEET_TRAINING_SET_SQL})), " + """
w AS (SELECT post, label, unnest(string_split(text, ' ')) AS word FROM ts),
t AS (SELECT word, row_number() OVER (ORDER BY word) AS number FROM (SELECT DISTINCT word FROM w)),
c AS (SELECT post, label, number, count(*) AS n FROM w JOIN t USING (word) GROUP BY ALL)
SELECT label, list(number::INT ORDER BY number) AS terms, list(n::DOUBLE ORDER BY number) AS counts FROM c GROUP BY post, label"""
