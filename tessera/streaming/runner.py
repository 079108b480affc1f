"""Running a streaming plan to a durable sink and reading back its current result.

Every job writes to folders under one run directory: ``checkpoint`` for the
query's offsets and state, and a sink. Restarting with the same run
directory resumes from the checkpoint, so each input file is processed once.

Sinks:

* ``append``: rows are final when emitted (no aggregation, or joins); a file
  sink whose commit log makes writes exactly-once.
* ``update``: aggregations; each micro-batch's changed rows are written to a
  folder named by its batch id (overwritten if the batch is replayed), and the
  result is the latest row per key over all batches.
* ``per_batch``: a function of each micro-batch, written under its batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType


def _finish(writer: DataStreamWriter, checkpoint: str, trigger: dict | None):
    """Runs the query over all input that is there, whatever its trigger; started again, it goes on from its checkpoint."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if trigger and not trigger.keys() & {"availableNow", "once"}:
        try:
            query.processAllAvailable()
        finally:
            query.stop()  # a timed trigger would wait for more input for ever
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def run_append(stream: DataFrame, run_dir: str, fmt: str = "parquet", trigger: dict | None = None) -> DataFrame:
    """Append every emitted row to a file sink; return the sink read as a batch table."""
    sink = f"{run_dir}/sink"
    _finish(stream.writeStream.format(fmt).outputMode("append").option("path", sink), f"{run_dir}/checkpoint",
            trigger)
    return stream.sparkSession.read.schema(stream.schema).format(fmt).load(sink)


def run_update(stream: DataFrame, run_dir: str, keys: Sequence[str], trigger: dict | None = None) -> DataFrame:
    """Run an aggregation in update mode; return the latest value per key across all micro-batches."""
    sink = f"{run_dir}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("__batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}"))

    _finish(stream.writeStream.outputMode("update").foreachBatch(write), f"{run_dir}/checkpoint", trigger)
    spark = stream.sparkSession
    schema = StructType(list(stream.schema.fields) + [StructField("__batch", LongType())])
    try:
        rows = spark.read.schema(schema).parquet(f"{sink}/batch=*")
    except Exception:  # no batch produced any row
        return spark.createDataFrame([], stream.schema)
    latest = Window.partitionBy(*keys).orderBy(F.col("__batch").desc())
    return (rows.withColumn("__rn", F.row_number().over(latest)).where("__rn = 1")
            .select(*[f.name for f in stream.schema.fields]))


def run_per_batch(stream: DataFrame, run_dir: str, fn: Callable[[DataFrame], DataFrame],
                  trigger: dict | None = None) -> DataFrame:
    """Apply ``fn`` to each micro-batch and keep its rows tagged with ``batch_id``."""
    sink = f"{run_dir}/batches"
    out_schema = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        out = fn(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        out_schema["s"] = out.schema
        out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    _finish(stream.writeStream.foreachBatch(write), f"{run_dir}/checkpoint", trigger)
    spark = stream.sparkSession
    try:
        return spark.read.parquet(f"{sink}/batch=*").drop("batch")
    except Exception:  # an empty stream wrote nothing
        return spark.createDataFrame([], out_schema.get("s", "batch_id long"))
