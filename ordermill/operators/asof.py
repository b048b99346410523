"""The price that held at a point in time, found in one sorted pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a frequent product's orders are split into, so that a product with a third of all orders isn't one task's work.
SPLITS = 32
#: Products with more orders than this are frequent.
FREQUENT = 100_000


def with_price_at(rows: DataFrame, at: str, history: DataFrame, splits: int = SPLITS, frequent: int = FREQUENT) -> DataFrame:
    """``rows`` with ``held``: the product's latest price change that is not after the time in column ``at``.

    ``held`` has the columns of ``history`` but ``product_id``. It is null for a
    row without such a change, without a product or without a time. Changes and
    rows of a product are sorted together by time, and the last change seen is
    carried along, so that no row is compared with other prices. The rows of a
    frequent product are split, and each part gets a copy of its changes.
    """
    change = F.struct(*(c for c in history.columns if c != "product_id"))
    # Few products have so many rows, whatever the number of rows.
    many = F.broadcast(rows.groupBy("product_id").count().where(F.col("count") > frequent).select("product_id", F.lit(splits).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    part = F.explode(F.sequence(F.lit(0), parts - 1))
    changes = history.join(many, "product_id", "left").select("product_id", F.col("valid_from").alias("_at"), change.alias("_change"), part.alias("_part"))
    asked = rows.join(many, "product_id", "left").select(
        "product_id",
        F.col(at).alias("_at"),
        F.pmod(F.xxhash64(*rows.columns), parts).cast("int").alias("_part"),
        F.struct(*rows.columns).alias("_row"),
    )
    # A change counts for rows of the same time: it has no row of its own, and nulls come first.
    in_time = Window.partitionBy("product_id", "_part").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = changes.unionByName(asked, allowMissingColumns=True).withColumn("held", F.last("_change", ignorenulls=True).over(in_time))
    return both.where(F.col("_row").isNotNull()).select("_row.*", "held")
