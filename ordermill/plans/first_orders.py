"""A stored table of every customer's first completed order, kept current by each nightly load.

A load can bring orders that are late, corrected or withdrawn, so a customer's
first order may move to any date, or go. Rereading all history every night would
settle that, but grows without end. Instead the table keeps a few of each
customer's earliest orders: if the first one is withdrawn, the next one is known.

What a load changes is written as one partition of a log, a row for each customer
whose earliest orders it changes. A customer who has enough of them gets no new
row for a later order, so the log grows with the customers, not with the orders.
The partition depends only on the loads before it, so loading a night again
writes the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from ordermill import schemas
from ordermill.functions.timeparse import as_date
from ordermill.operators.marts import first_order_rows, purchase_key, purchases
from ordermill.plans.late_loads import current_orders
from ordermill.session import checkpointed, new_workspace
from ordermill.sources.tables import read_order_loads

#: Earliest orders kept for each customer.
KEPT = 4
#: Numbers that ids are hashed to, to find few rows among many. It bounds what each executor is sent for that.
HASHES = 1 << 24


def _likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` can be among the ids of ``wanted``, and few others, told by a hash without a shuffle of ``rows``."""
    number = F.pmod(F.xxhash64(key), F.lit(HASHES)).cast("int")
    numbers = F.broadcast(wanted.select(number.alias("_number")).distinct())
    return rows.withColumn("_number", number).join(numbers, "_number", "left_semi").drop("_number")


def _used_up() -> Column:
    """Whether none of a customer's kept orders is left, though there were others beyond them."""
    return (F.size("earliest") == 0) & F.col("horizon").isNotNull()


class FirstOrders:
    """The table below ``path``, a log partitioned by ``loaded_on``.

    ``earliest`` are a customer's first ``kept`` completed orders, or fewer after
    withdrawals. All orders up to ``horizon`` are among them; it is null if the
    customer has no others. ``before`` is the first order before the load.
    """

    def __init__(self, spark: SparkSession, path: str, kept: int = KEPT):
        self.spark, self.path, self.kept = spark, path.rstrip("/"), kept
        order = spark.createDataFrame([], schemas.ORDERS).select(purchase_key().alias("order")).schema["order"].dataType
        fields = [StructField("user_id", StringType()), StructField("earliest", ArrayType(order)), StructField("horizon", order), StructField("before", order)]
        self.schema = StructType([*fields, StructField("loaded_on", DateType())])
        # An empty write makes the folder, so that the first load can read it.
        spark.createDataFrame([], self.schema).write.mode("append").partitionBy("loaded_on").parquet(self.path)

    def log(self) -> DataFrame:
        """All rows but those of customers whose kept orders were used up; :meth:`load` adds a full one for each of them."""
        return self.spark.read.schema(self.schema).parquet(self.path).where(~_used_up())

    def load(self, loads: DataFrame, night) -> None:
        """Take in the rows of ``loads`` that came on ``night``. Nights go in order; a repeated one changes nothing."""
        night = as_date(night)
        new = checkpointed(current_orders(loads.where(F.col("loaded_on") == F.lit(night))))
        rows = self._changed(new, self.log().where(F.col("loaded_on") < F.lit(night)))
        seen = Observation(f"first_orders_{uuid.uuid4().hex[:8]}")
        target = f"{self.path}/loaded_on={night.isoformat()}"
        rows.observe(seen, F.count_if(_used_up()).alias("used_up")).write.mode("overwrite").parquet(target)
        if seen.get["used_up"]:
            used_up = checkpointed(self.spark.read.parquet(target).where(_used_up()))
            self._from_history(used_up, loads.where(F.col("loaded_on") <= F.lit(night))).write.mode("append").parquet(target)

    def _changed(self, new: DataFrame, log: DataFrame) -> DataFrame:
        """Customers whose earliest orders the orders of a load change, with the orders as they are then."""
        bought = self._first_few(purchases(new).select("user_id", purchase_key().alias("order")))
        # Old rows of the log may name customers too many, who then turn out unchanged.
        resent = new.select(F.col("order_id").alias("resent"))
        held = checkpointed(_likely(log.select("user_id", F.explode("earliest.oid").alias("resent")), "resent", resent).join(resent, "resent", "left_semi"))
        touched = bought.unionByName(held, allowMissingColumns=True).groupBy("user_id").agg(F.collect_list("order").alias("bought"), F.collect_set("resent").alias("resent"))
        users = purchases(new).select("user_id").unionByName(held.select("user_id"))
        state = _likely(log, "user_id", users).groupBy("user_id").agg(F.max_by(F.struct("earliest", "horizon"), "loaded_on").alias("was"))
        horizon = F.col("was.horizon")
        still = F.filter(F.coalesce("was.earliest", self._none()), lambda o: ~F.array_contains("resent", o["oid"]))
        nearer = F.filter("bought", lambda o: horizon.isNull() | (o <= horizon))
        both = touched.join(state, "user_id", "left").select("user_id", "was", *self._kept(F.concat(still, nearer), horizon))
        same = F.col("earliest").eqNullSafe(F.col("was.earliest")) & F.col("horizon").eqNullSafe(horizon)
        return both.where(~same).select("user_id", "earliest", "horizon", F.get("was.earliest", F.lit(0)).alias("before"))

    def _none(self) -> Column:
        return F.array().cast(self.schema["earliest"].dataType)

    def _first_few(self, orders: DataFrame) -> DataFrame:
        """The earliest of each customer's ``orders``, one more than are kept. Tasks cut them to these before the shuffle."""
        place = F.row_number().over(Window.partitionBy("user_id").orderBy("order"))
        return orders.withColumn("place", place).where(F.col("place") <= self.kept + 1).drop("place")

    def _kept(self, orders: Column, horizon: Column) -> list[Column]:
        """``earliest`` and ``horizon`` from all known orders up to the old horizon."""
        in_order = F.array_sort(orders)
        last = F.when(F.size(orders) > self.kept, F.get(in_order, F.lit(self.kept - 1)))
        return [F.slice(in_order, 1, self.kept).alias("earliest"), F.coalesce(last, horizon).alias("horizon")]

    def _from_history(self, used_up: DataFrame, loads: DataFrame) -> DataFrame:
        """Customers all of whose kept orders were withdrawn, with their earliest orders from all loads.

        Only orders that ever were theirs are looked at, in the state that they have now.
        """
        theirs = checkpointed(_likely(loads, "user_id", used_up).join(used_up, "user_id", "left_semi").select("order_id").distinct())
        versions = _likely(loads, "order_id", theirs).join(theirs, "order_id", "left_semi")
        bought = purchases(current_orders(versions)).select("user_id", purchase_key().alias("order"))
        few = self._first_few(bought.join(used_up.select("user_id"), "user_id", "left_semi"))
        lists = few.groupBy("user_id").agg(F.collect_list("order").alias("orders"))
        none_beyond = F.lit(None).cast(self.schema["horizon"].dataType)
        return used_up.select("user_id", "before").join(lists, "user_id", "left").select(
            "user_id", *self._kept(F.coalesce("orders", self._none()), none_beyond), "before"
        )

    def current(self) -> DataFrame:
        """Every customer's first order as a full order row, as :func:`~ordermill.operators.marts.first_order_per_user` gives it."""
        latest = self.log().groupBy("user_id").agg(F.max_by(F.get("earliest", F.lit(0)), "loaded_on").alias("first"))
        return first_order_rows(latest.where(F.col("first").isNotNull()))

    def changes(self, nights: DataFrame) -> DataFrame:
        """What the loads of ``nights`` (``loaded_on``) changed, and the customers after each."""
        after, before = F.get("earliest", F.lit(0)), F.col("before")
        counts = self.log().groupBy("loaded_on").agg(
            F.count_if(before.isNull() & after.isNotNull()).alias("added"),
            F.count_if(before.isNotNull() & after.isNotNull() & (before != after)).alias("changed"),
            F.count_if(before.isNotNull() & after.isNull()).alias("removed"),
        )
        full = nights.select("loaded_on").distinct().join(counts, "loaded_on", "left").fillna(0)
        # One row per load: few enough for one task.
        total = F.sum(F.col("added") - F.col("removed")).over(Window.orderBy("loaded_on"))
        return full.select("loaded_on", "added", "changed", "removed", total.alias("customers"))


def stored_by_night(loads: DataFrame, path: str) -> DataFrame:
    """``loads``, stored in the new folder ``path`` with a partition for each ``loaded_on``, so that taking in a night reads only its own rows."""
    # Each night gets few files, however the rows came, and a large one is written by several tasks.
    loads.hint("rebalance", "loaded_on").write.partitionBy("loaded_on").parquet(path)
    return loads.sparkSession.read.schema(loads.schema).parquet(path).select(loads.columns)


def run_first_order_upkeep(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Take in all nightly loads, one after another, and report what each changed in the table of first orders."""
    loads = stored_by_night(read_order_loads(spark, data_dir), new_workspace(spark, "order-loads"))
    nights = checkpointed(loads.select("loaded_on").distinct())
    table = FirstOrders(spark, path or new_workspace(spark, "first-orders"))
    for row in nights.orderBy("loaded_on").collect():
        table.load(loads, row.loaded_on)
    return table.changes(nights)


FIRST_ORDER_UPKEEP_SQL = """
WITH nights AS (SELECT loaded_on AS night, LAG(loaded_on) OVER (ORDER BY loaded_on) AS last FROM (SELECT DISTINCT loaded_on FROM order_loads)),
versions AS (
  SELECT night, l.*, row_number() OVER (PARTITION BY night, order_id ORDER BY l.loaded_on DESC, load_seq DESC) AS rn
  FROM nights JOIN order_loads l ON l.loaded_on <= night),
firsts AS (
  SELECT night, user_id, order_id, order_timestamp, product_id, quantity,
         row_number() OVER (PARTITION BY night, user_id ORDER BY order_timestamp, order_id, product_id, quantity) AS rn
  FROM versions WHERE rn = 1 AND status = 'COMPLETE' AND order_timestamp IS NOT NULL AND user_id IS NOT NULL),
pairs AS (
  SELECT night, user_id, 1 AS now, 0 AS was, order_id, order_timestamp, product_id, quantity FROM firsts WHERE rn = 1
  UNION ALL
  SELECT n.night, user_id, 0, 1, order_id, order_timestamp, product_id, quantity FROM firsts f JOIN nights n ON n.last = f.night WHERE rn = 1),
users AS (
  SELECT night, user_id, MAX(now) AS now, MAX(was) AS was, COUNT(DISTINCT (order_id, order_timestamp, product_id, quantity)) AS states
  FROM pairs GROUP BY ALL)
SELECT n.night AS loaded_on, COUNT(*) FILTER (now = 1 AND was = 0) AS added, COUNT(*) FILTER (now = 1 AND was = 1 AND states > 1) AS changed,
       COUNT(*) FILTER (now = 0 AND was = 1) AS removed, COALESCE(SUM(now), 0)::BIGINT AS customers
FROM nights n LEFT JOIN users u ON u.night = n.night GROUP BY n.night
"""
