"""File-level sources and sinks: inventories, delimited text, JSON lines, key-value text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, path: str, block_size: int = 128 * 1024 * 1024) -> DataFrame:
    """Each file under ``path`` with its size and number of storage blocks of ``block_size`` bytes.

    The binary-file source lists files in parallel; only path and length are
    selected, so file contents are never read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path"), F.col("length").alias("bytes"),
                        F.ceil(F.col("length") / F.lit(block_size)).cast("long").alias("blocks"))


# Text that Spark's CSV reader takes for a missing value, besides a field without anything. With the usual empty text it
# would also take quoted empty texts for missing ones, so this is one that no table holds.
NO_VALUE = "\x00no value\x00"


def read_delimited(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
                   header: bool = True, quote: str = '"', escape: str = '"', line_breaks: bool = False) -> DataFrame:
    """CSV, TSV or other delimited files with doubled-quote escaping; a declared schema avoids inference.

    With ``line_breaks``, quoted fields may hold some; each file is then read by one task. A field without anything is
    missing, and a quoted one without anything is an empty text.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("quote", quote).option("escape", escape)
    reader = reader.option("nullValue", NO_VALUE)
    if line_breaks:
        reader = reader.option("multiLine", True).option("lineSep", "\n")
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str, header_prefix: str | None = None) -> DataFrame:
    """One row per text line; lines starting with ``header_prefix`` are dropped."""
    lines = spark.read.text(path)
    return lines.where(~F.col("value").startswith(header_prefix)) if header_prefix else lines


def read_json(spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False) -> DataFrame:
    reader = spark.read.option("multiLine", multiline)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", rows_per_file: int = 500_000) -> None:
    """Delimited text with a header line that keeps every value, for ``read_delimited`` with ``line_breaks`` and other tools.

    Outer spaces, backslashes and line breaks stay; quotes are doubled; an empty text is quoted and a missing value isn't.
    Files hold a bounded number of rows, as a file with line breaks in its fields can't be split among readers. A
    table needs two columns or more: one missing value alone would be an empty line, which readers skip.
    """
    (df.write.mode("overwrite").option("header", True).option("sep", sep).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", rows_per_file).csv(path))


def write_sparse_vectors(df: DataFrame, path: str, label: str, indices: str, values: str) -> None:
    """Lines ``label index:value index:value ...``, the text form of sparse vectors that ``read_libsvm`` takes too.

    ``indices`` are ascending and start at 1.
    """
    terms = F.zip_with(indices, values, lambda i, v: F.concat_ws(":", i.cast("string"), v.cast("string")))
    df.select(F.concat_ws(" ", F.col(label).cast("string"), terms).alias("value")).write.mode("overwrite").text(path)


def read_sparse_vectors(spark: SparkSession, path: str) -> DataFrame:
    """``label``, ``indices`` and ``values`` of each line that ``write_sparse_vectors`` or another tool wrote."""
    parts = F.split(F.trim("value"), " +")
    pairs = F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.split(p, ":"))
    return spark.read.text(path).where("trim(value) <> ''").select(
        parts[0].cast("double").alias("label"), F.transform(pairs, lambda p: p[0].cast("int")).alias("indices"),
        F.transform(pairs, lambda p: p[1].cast("double")).alias("values"))


def write_key_values(df: DataFrame, path: str, key: str, value: str, sep: str = "\t") -> None:
    """Job results as 'key<sep>value' text lines."""
    df.select(F.concat_ws(sep, F.col(key).cast("string"), F.col(value).cast("string")).alias("value")) \
        .write.mode("overwrite").text(path)


def read_after_preamble(spark: SparkSession, path: str, skip: int, schema: str, sep: str = ",") -> DataFrame:
    """Skip the first ``skip`` lines of each file, then parse the rest as delimited text with ``schema``.

    Files are read whole (one row per file, parallel by file), split into
    numbered lines and parsed with ``from_csv``.
    """
    files = spark.read.text(path, wholetext=True).withColumn("__file", F.input_file_name())
    lines = files.select("__file", F.posexplode(F.split("value", r"\r?\n")).alias("__n", "line"))
    kept = lines.where((F.col("__n") >= skip) & (F.col("line") != ""))
    return kept.select(F.from_csv("line", schema, {"sep": sep}).alias("r")).select("r.*")


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def read_zipped(spark: SparkSession, path: str, member_glob: str, schema: str, sep: str = ",",
                header: bool = True) -> DataFrame:
    """Delimited members of many zip archives: archives are spread over tasks and unpacked in each."""
    import fnmatch
    import io
    import zipfile

    import pandas as pd
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schema)
    names = [f.name for f in st.fields]

    def unpack(batches):
        for b in batches:
            frames = []
            for content in b["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for member in z.namelist():
                        if fnmatch.fnmatch(member, member_glob):
                            frames.append(pd.read_csv(z.open(member), sep=sep, header=0 if header else None,
                                                      names=names, dtype=str, keep_default_na=False))
            if frames:
                yield pd.concat(frames, ignore_index=True)

    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("content")
    text = raw.mapInPandas(unpack, ", ".join(f"`{n}` string" for n in names))
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in st.fields])


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """A relational table over JDBC, split into ``partitions`` range reads when a partition column is given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def read_libsvm(spark: SparkSession, path: str, n_features: int | None = None) -> DataFrame:
    reader = spark.read.format("libsvm")
    if n_features:
        reader = reader.option("numFeatures", n_features)
    return reader.load(path)


def read_images(spark: SparkSession, path: str, drop_invalid: bool = True) -> DataFrame:
    """Origin, height and width of each image in a folder."""
    img = spark.read.format("image").option("dropInvalid", drop_invalid).load(path)
    return img.select("image.origin", "image.height", "image.width")


def random_table(spark: SparkSession, n: int, k: int, seed: int = 42) -> DataFrame:
    """n rows of k uniform [0, 1) columns, each a hash of (id, column, seed): the same on every rerun."""
    from tessera.functions.hashing import uniform
    ids = spark.range(n)
    return ids.select("id", *[uniform(seed, "id", F.lit(j)).alias(f"c{j}") for j in range(k)])


def from_rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small literal or lookup table."""
    return spark.createDataFrame(rows, schema)


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame] | None = None, args: dict | None = None):
    """SQL over named frames with bound parameters (``:name`` markers)."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})


def write_keyed(df: DataFrame, path: str, partition: list[str], cluster: list[str]) -> None:
    """Lay a table out by partition columns, sorted by clustering columns inside each file.

    A range repartition on partition and clustering columns splits a large
    partition value over several tasks instead of one.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(parts, *partition, *cluster).sortWithinPartitions(*partition, *cluster)
     .write.mode("overwrite").partitionBy(*partition).parquet(path))
