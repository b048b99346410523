"""The shop's own CSV files: ``products.csv`` and ``orders.csv`` of a folder, loaded into tables or published.

Either name may be one file or a folder of part files, each with a header line.
Quoted fields may hold commas, quotes and line breaks; empty text counts as null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermill import schemas
from ordermill.functions.jsoncodec import encode_json_rows
from ordermill.functions.timeparse import EVENT_TIME_SHAPE
from ordermill.operators.quality import any_rule_broken, order_rules, product_rules
from ordermill.plans.warehouse import ORDER_TABLE, PRODUCT_TABLE, Warehouse
from ordermill.session import shared_dir

#: Per table: its columns, the rules that each record has to keep, and the id that may occur once.
FILES = {
    PRODUCT_TABLE: (schemas.PRODUCTS, product_rules, "product_id"),
    ORDER_TABLE: (schemas.ORDERS, order_rules, "order_id"),
}
_BROKEN = "_broken"


def _typed(name: str, kind) -> F.Column:
    text = F.col(name)
    if name == "order_timestamp":
        # A cast is much faster than a parse by format, and as strict on text of this shape, but for the year 0.
        return F.when(text.rlike(EVENT_TIME_SHAPE) & ~text.startswith("0000"), text.try_cast(kind))
    return text if isinstance(kind, StringType) else text.try_cast(kind)


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed records, with ``_broken`` set where the field count or a value's form is wrong."""
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields] + [StructField(_BROKEN, StringType())])
    options = {"header": True, "multiLine": True, "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN}
    raw = spark.read.schema(as_text).options(**options).csv(path)
    given = raw.select(*(F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) for f in schema.fields), F.col(_BROKEN).isNotNull().alias(_BROKEN))
    typed = {f.name: _typed(f.name, f.dataType) for f in schema.fields}
    lost = [F.col(n).isNotNull() & value.isNull() for n, value in typed.items()]
    broken = F.col(_BROKEN)
    for wrong in lost:
        broken = broken | wrong
    return given.select(*(value.alias(n) for n, value in typed.items()), broken.alias(_BROKEN))


def load_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Replace each table by its file, if every record of the file is good; else leave it as it was.

    Returns ``table``, ``loaded``, ``records`` and ``faulty`` of the file, and
    ``rows``, the table's rows afterwards.
    """
    shared_dir(warehouse.spark)
    report = []
    for table, (schema, rules, key) in FILES.items():
        warehouse.ensure((table,))
        # Records are judged and counted while their file is read.
        seen = Observation(f"records_{uuid.uuid4().hex[:8]}")
        faulty = F.count_if(F.col(_BROKEN) | any_rule_broken(rules()))
        given = read_records(warehouse.spark, f"{folder.rstrip('/')}/{table}.csv", schema)
        records = given.observe(seen, F.count("*").alias("records"), faulty.alias("faulty")).checkpoint()
        counts = seen.get
        repeated = records.groupBy(key).count().where(F.col("count") > 1).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        loaded = not counts["faulty"] and not repeated
        if loaded:
            rows = records.drop(_BROKEN)
            warehouse.fill(table, Warehouse.with_order_date(rows) if table == ORDER_TABLE else rows)
        # A loaded table has just the file's records.
        rows_after = counts["records"] if loaded else warehouse.table(table).count()
        report.append((table, loaded, counts["records"], max(counts["faulty"], repeated), rows_after))
    return warehouse.spark.createDataFrame(report, "table string, loaded boolean, records long, faulty long, rows long")


def file_messages(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One JSON message per record of a file, faulty ones included; times stay text."""
    schema = FILES[table][0]
    records = read_records(spark, f"{folder.rstrip('/')}/{table}.csv", schema).drop(_BROKEN)
    if table == ORDER_TABLE:
        records = records.withColumn("order_timestamp", F.substring(F.col("order_timestamp").cast("string"), 1, 19))
    return encode_json_rows(records)


def orders_with_products(warehouse: Warehouse) -> DataFrame:
    """The order table with name, price and category of each order's product; null for unknown products."""
    return warehouse.orders().join(warehouse.products(), "product_id", "left").select(
        *schemas.ORDER_COLUMNS, "product_name", "price", "category"
    )
