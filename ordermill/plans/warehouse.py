"""Tables the jobs maintain: the three daily marts and the writable source tables.

A warehouse is a folder of Parquet tables registered in the session catalog
under one database. Marts are partitioned by ``date`` and the order table by
``order_date``, so re-running a day rewrites one partition, a daily scan
reads one partition, and removing a day drops one partition.

Writes follow the usual Spark idioms:

* one date: ``INSERT OVERWRITE ... PARTITION (date = d)``, a static
  overwrite that also clears the date when the new rows are empty;
* a date range: dynamic partition overwrite for the dates that have rows,
  then a static overwrite (to nothing) of range dates that no longer have any;
* a whole table from itself: the new contents are first checkpointed to the
  shared checkpoint folder, which cuts the lineage back to the files about to
  be replaced.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ordermill import schemas
from ordermill.functions.timeparse import as_date

ORDER_TABLE = "orders"
PRODUCT_TABLE = "products"
CUSTOMER_SKETCHES = "daily_customer_sketches"
ORDER_TABLE_SCHEMA = StructType(list(schemas.ORDERS.fields) + [StructField("order_date", schemas.DateType())])

_PARTITION_COLUMN = {
    "daily_revenue": "date",
    "daily_category_orders": "date",
    "daily_new_customers": "date",
    ORDER_TABLE: "order_date",
    CUSTOMER_SKETCHES: "date",
}
_SCHEMAS = {
    **schemas.MARTS,
    ORDER_TABLE: ORDER_TABLE_SCHEMA,
    PRODUCT_TABLE: schemas.PRODUCTS,
    CUSTOMER_SKETCHES: schemas.CUSTOMER_SKETCHES,
}


def _insert_order(table: str) -> list[str]:
    """Column order of a registered table: partition column last, as ``insertInto`` expects."""
    part = _PARTITION_COLUMN.get(table)
    return [f.name for f in _SCHEMAS[table].fields if f.name != part] + ([part] if part else [])


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Parquet tables below ``root``, registered as ``<database>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "ordermill_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return os.path.join(self.root, table)

    def ensure(self, tables=tuple(schemas.MARTS)) -> None:
        """Create the database and tables if missing, and pick up partitions written earlier."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")
        for table in tables:
            part = _PARTITION_COLUMN.get(table)
            partitioned = f" PARTITIONED BY (`{part}`)" if part else ""
            exists = self.spark.catalog.tableExists(f"{self.database}.{table}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(_SCHEMAS[table])}) USING parquet"
                f"{partitioned} LOCATION '{self.location(table)}'"
            )
            if part and not exists:
                self._recover_partitions(table)

    def _recover_partitions(self, table: str) -> None:
        """Register partitions already on storage (a table written by an earlier session)."""
        try:
            self.spark.sql(f"REPAIR TABLE {self.name(table)}")
        except Exception as err:
            # A brand-new table has no folder yet, hence nothing to recover.
            if "does not exist" not in str(err):
                raise

    def ensure_marts(self) -> None:
        self.ensure(tuple(schemas.MARTS))

    def table(self, table: str) -> DataFrame:
        """A table with its columns in declared order."""
        return self.spark.table(f"{self.database}.{table}").select(*[f.name for f in _SCHEMAS[table].fields])

    def partitions(self, table: str) -> list[dt.date]:
        """Partition dates present in a date-partitioned table (catalog metadata only)."""
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect():
            value = row[0].split("=", 1)[1]
            if value != "__HIVE_DEFAULT_PARTITION__":
                out.append(dt.date.fromisoformat(value))
        return out

    # -- writes ---------------------------------------------------------------

    def _view(self, rows: DataFrame) -> str:
        view = "rows_" + uuid.uuid4().hex[:12]
        rows.createOrReplaceTempView(view)
        return view

    def overwrite_date(self, table: str, rows: DataFrame, day) -> None:
        """Replace one date's partition with ``rows`` (which may be empty, clearing it)."""
        part = _PARTITION_COLUMN[table]
        cols = [f.name for f in _SCHEMAS[table].fields if f.name != part]
        view = self._view(rows.select(*cols))
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (`{part}` = DATE'{as_date(day).isoformat()}') "
                f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def clear_date(self, table: str, day) -> None:
        """Remove every row of one date."""
        empty = self.spark.createDataFrame([], _SCHEMAS[table])
        self.overwrite_date(table, empty, day)

    @contextmanager
    def _overwrite_mode(self, mode: str):
        """Whether an overwrite replaces the whole table (static) or only the partitions it writes (dynamic)."""
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key, None)
        self.spark.conf.set(key, mode)
        try:
            yield
        finally:
            if before is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, before)

    def overwrite_dates(self, table: str, rows: DataFrame, start, end) -> dict[dt.date, int]:
        """Replace the partitions of an inclusive date range with ``rows``.

        The rows are checkpointed once (they are small aggregates), which
        gives their per-date counts without recomputing them. Dates with rows
        are written by one dynamic overwrite; range dates that had rows before
        but have none now are cleared. Returns the rows written per date.
        """
        part = _PARTITION_COLUMN[table]
        start, end = as_date(start), as_date(end)
        stable = rows.select(*_insert_order(table)).checkpoint(eager=True)
        counts = {
            r[0]: int(r[1]) for r in stable.groupBy(part).agg(F.count(F.lit(1))).collect() if r[0] is not None
        }
        outside = [d for d in counts if not start <= d <= end]
        if outside:
            raise ValueError(f"rows outside {start}..{end}: {sorted(outside)[:3]}")
        if counts:
            with self._overwrite_mode("dynamic"):
                self._clustered(table, stable).write.insertInto(f"{self.database}.{table}", overwrite=True)
        for day in self.partitions(table):
            if start <= day <= end and day not in counts:
                self.clear_date(table, day)
        return counts

    def overwrite_partitions(self, table: str, rows: DataFrame, cluster: bool = True) -> set:
        """Replace exactly the partitions present in ``rows`` (dynamic overwrite).

        The rows are checkpointed first, so they may be computed from the
        partitions they replace. ``cluster=False`` writes the rows as they
        are partitioned already, for small incremental rewrites where an
        extra shuffle (and the sampling of a range partitioning) costs more
        than it saves. Returns the partition values written.
        """
        part = _PARTITION_COLUMN[table]
        stable = rows.select(*_insert_order(table)).checkpoint(eager=True)
        written = {r[0] for r in stable.select(part).distinct().collect()}
        if written:
            out = self._clustered(table, stable) if cluster else stable
            with self._overwrite_mode("dynamic"):
                out.write.insertInto(f"{self.database}.{table}", overwrite=True)
        return written

    @staticmethod
    def _clustered(table: str, rows: DataFrame) -> DataFrame:
        """Rows arranged so each partition folder gets few, well-filled files.

        A mart holds a handful of rows per date, so one task writes each
        date. The order table is range-partitioned by time instead: tasks get balanced, contiguous time ranges (a busy day spreads over several
        tasks), and files come out sorted by time, which tightens the row-group
        statistics that time filters skip on.
        """
        part = _PARTITION_COLUMN.get(table)
        if part is None:
            return rows
        if table == ORDER_TABLE:
            return rows.repartitionByRange("order_date", "order_timestamp", "order_id")
        return rows.repartition(part)

    def append(self, table: str, rows: DataFrame) -> None:
        self._clustered(table, rows.select(*_insert_order(table))).write.insertInto(f"{self.database}.{table}", overwrite=False)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace a whole table; safe when ``rows`` is computed from the table itself."""
        self.fill(table, rows.select(*_insert_order(table)).checkpoint(eager=True))

    def fill(self, table: str, rows: DataFrame) -> None:
        """Replace a whole table with ``rows``, which must not be computed from it."""
        with self._overwrite_mode("static"):
            self._clustered(table, rows.select(*_insert_order(table))).write.insertInto(f"{self.database}.{table}", overwrite=True)

    # -- source tables ------------------------------------------------------------

    def orders(self) -> DataFrame:
        """The writable order table with the six order columns."""
        return self.table(ORDER_TABLE).select(*schemas.ORDER_COLUMNS)

    def products(self) -> DataFrame:
        return self.table(PRODUCT_TABLE).select(*schemas.PRODUCT_COLUMNS)

    @staticmethod
    def with_order_date(orders: DataFrame) -> DataFrame:
        return orders.select(*schemas.ORDER_COLUMNS, F.to_date("order_timestamp").alias("order_date"))
