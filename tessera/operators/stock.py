"""Orders against limited stock, decided one after another."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes on the orders that the stock covers; what is left passes from batch to batch."""
    item, left = None, 0.0
    for batch in batches:
        taken = []
        for other, wanted, stock in zip(*(batch.column(name).to_pylist() for name in ("_item", "_wanted", "_stock"))):
            if other != item:
                item, left = other, stock
            taken.append(wanted <= left)
            if taken[-1]:
                left -= wanted
        yield batch.filter(pa.array(taken, pa.bool_()))


def fulfil_orders(stock: DataFrame, orders: DataFrame, item: str, order_by: Sequence[str], quantity: str | None = None,
                  in_stock: str = "stock") -> tuple[DataFrame, DataFrame]:
    """Hands out each item's stock to its orders, taken in ``order_by`` order (nulls first).

    An order is accepted if what is left covers its whole ``quantity`` (default: one unit); otherwise it changes nothing, and
    a later, smaller one may still be accepted. Returns the orders with ``accepted``, and the stock with ``sold``,
    ``left`` and the numbers of ``accepted`` and ``refused`` orders.

    Stock never grows, so once an order is refused, so are all later ones of that quantity. Of equal quantities only
    the first few can therefore be accepted, as many as the whole stock covers. Only these are decided in turn; the others
    are refused at once, however many orders an item has. Of orders that are equal in quantity and place, any may be
    accepted. Items must be unique in ``stock``, and missing stock is none. Orders of unknown items and of missing or negative
    quantities are refused.
    """
    wanted = F.col(quantity).cast("double") if quantity else F.lit(1.0)
    asked = orders.withColumns({"_item": F.col(item), "_wanted": wanted, "_place": F.struct(*order_by)})
    held = stock.select(F.col(item).alias("_item"), F.coalesce(F.col(in_stock).cast("double"), F.lit(0.0)).alias("_stock"))

    most = held.agg(F.max("_stock")).first()[0] or 0.0
    least = asked.where("_wanted > 0").agg(F.min("_wanted")).first()[0] or 1.0
    turn = F.row_number().over(Window.partitionBy("_item", "_wanted").orderBy("_place"))
    first = asked.where("_wanted > 0").select("_item", "_wanted", "_place").withColumn("_turn", turn)
    first = first.where(F.col("_turn") <= int(min(most / least + 1, 2**31 - 2)))  # a constant limit is applied before the shuffle
    first = first.join(held, "_item").where("_turn <= _stock / _wanted + 1").drop("_turn")
    taken = first.repartition("_item").sortWithinPartitions("_item", "_place", "_wanted").mapInArrow(_decide, first.schema)
    taken = cut_lineage(taken.groupBy("_item", "_wanted", "_place").agg(F.count("*").alias("_taken")))

    # an order is accepted if it comes before the last accepted one of its quantity
    last = taken.groupBy("_item", "_wanted").agg(F.max(F.struct("_place", "_taken")).alias("_last"))
    last = last.unionByName(held.where("_stock >= 0").select("_item", F.lit(0.0).alias("_wanted"), F.lit(None).cast(last.schema["_last"].dataType).alias("_last")))
    judged = asked.join(last.withColumn("_known", F.lit(True)), ["_item", "_wanted"], "left")
    tied = F.coalesce(F.col("_place") == F.col("_last._place"), F.lit(False))
    clear = judged.where(~tied).withColumn("accepted", F.coalesce(F.col("_known") & ((F.col("_wanted") == 0) | (F.col("_place") < F.col("_last._place"))), F.lit(False)))
    number = F.row_number().over(Window.partitionBy("_item", "_wanted").orderBy(F.xxhash64(*orders.columns)))
    equal = judged.where(tied).withColumn("accepted", number <= F.col("_last._taken"))
    decided = clear.unionByName(equal).select(*orders.columns, "accepted")

    sold = taken.groupBy("_item").agg(F.sum(F.col("_wanted") * F.col("_taken")).alias("sold"), F.sum("_taken").alias("_taken"))
    total = asked.groupBy("_item").agg(F.count("*").alias("_orders"), F.count_if(F.col("_wanted") == 0).alias("_free"))
    after = stock.withColumn("_item", F.col(item)).join(sold, "_item", "left").join(total, "_item", "left").fillna(0, ["sold", "_taken", "_orders", "_free"])
    return decided, after.withColumns({
        "left": F.coalesce(F.col(in_stock).cast("double"), F.lit(0.0)) - F.col("sold"), "accepted": F.col("_taken") + F.col("_free"),
        "refused": F.col("_orders") - F.col("_taken") - F.col("_free")}).drop("_item", "_taken", "_orders", "_free")
