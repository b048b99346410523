"""Incoming CSV files: order batches and the full product list.

Two ways in. ``read_csv`` reads CSV files from storage with a declared
schema (Spark's CSV reader, failing fast on a malformed record). The
``*_lines`` parsers take files already split into records, one row per
record with file name and line number, and parse every record with column
expressions, so each line can be judged on its own: well-formed lines become
typed rows and the rest stay visible for quarantine reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.functions.csvtext import clean_record, is_blank_line, parsed_fields
from ordermill.functions.timeparse import EVENT_TIME_FORMAT, parse_event_time

ORDER_FILE_PREFIX = "incoming/orders_"
PRODUCT_FILE = "products.csv"
_INTEGER = r"^-?[0-9]+\z"
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def read_csv(spark: SparkSession, path: str, schema: StructType, mode: str = "FAILFAST") -> DataFrame:
    """CSV files with a header row, read against a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", mode)
        .option("timestampNTZFormat", EVENT_TIME_FORMAT)
        .csv(path)
    )


def data_records(lines: DataFrame) -> DataFrame:
    """Non-blank data records (header excluded) with their split field values.

    ``fields`` is null when the record's quotes do not balance.
    """
    data = lines.where((F.col("line_number") > 1) & ~is_blank_line(F.col("line")))
    cleaned = data.select("file_name", "line_number", "line", clean_record(F.col("line"), F.col("line_number")).alias("record"))
    return cleaned.withColumn("fields", parsed_fields(F.col("record")))


def order_records_of(lines: DataFrame) -> DataFrame:
    """Data records of the order files, each with a well-formed flag and typed values.

    Well-formed: six fields; the time null or exactly ``yyyy-MM-dd HH:mm:ss``
    (a real calendar time); the quantity null or an optional minus and
    digits within int range. Values of lines that are not well-formed are null.
    """
    recs = data_records(lines.where(F.col("file_name").startswith(ORDER_FILE_PREFIX)))
    f = F.col("fields")
    ts_text, qty_text = F.get(f, 1), F.get(f, 4)
    ts_ok = ts_text.isNull() | parse_event_time(ts_text).isNotNull()
    qty_ok = qty_text.isNull() | (qty_text.rlike(_INTEGER) & qty_text.try_cast("int").isNotNull())
    well_formed = F.coalesce(f.isNotNull() & (F.size(f) == 6) & ts_ok & qty_ok, F.lit(False))
    return recs.select(
        "file_name",
        "line_number",
        "line",
        "record",
        well_formed.alias("well_formed"),
        F.when(well_formed, F.get(f, 0)).alias("order_id"),
        F.when(well_formed & ts_text.isNotNull(), F.to_timestamp_ntz(ts_text, F.lit(EVENT_TIME_FORMAT))).alias("order_timestamp"),
        F.when(well_formed, F.get(f, 2)).alias("user_id"),
        F.when(well_formed, F.get(f, 3)).alias("product_id"),
        F.when(well_formed, qty_text.cast("int")).alias("quantity"),
        F.when(well_formed, F.get(f, 5)).alias("status"),
    )


def well_formed_rows(records: DataFrame, columns) -> DataFrame:
    """``columns`` of the well-formed records only.

    Written as a generator over a zero-or-one-element array instead of a
    filter: a filter on the flag would be pushed below the projection that
    splits the record, and every record would be split and unquoted twice.
    """
    row = F.struct(F.col("well_formed").alias("_ok"), *[F.col(c) for c in columns])
    kept = F.filter(F.array(row), lambda r: r["_ok"])
    return records.select(F.inline(kept)).select(*columns)


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Typed order rows, one per well-formed data line of the order files."""
    return well_formed_rows(order_records_of(lines), ["file_name", "line_number", *schemas.ORDER_COLUMNS])


def product_records_of(lines: DataFrame) -> DataFrame:
    """Data records of ``products.csv`` with a well-formed flag and typed values.

    Well-formed: four fields and a price that is null or a plain decimal
    (optional minus, digits, at most two decimals) fitting ``decimal(10,2)``.
    """
    recs = data_records(lines.where(F.col("file_name") == F.lit(PRODUCT_FILE)))
    f = F.col("fields")
    price_text = F.get(f, 2)
    price_ok = price_text.isNull() | (
        price_text.rlike(_PLAIN_DECIMAL) & price_text.try_cast(schemas.PRICE).isNotNull()
    )
    well_formed = F.coalesce(f.isNotNull() & (F.size(f) == 4) & price_ok, F.lit(False))
    return recs.select(
        "file_name",
        "line_number",
        "line",
        "record",
        well_formed.alias("well_formed"),
        F.when(well_formed, F.get(f, 0)).alias("product_id"),
        F.when(well_formed, F.get(f, 1)).alias("product_name"),
        F.when(well_formed, price_text.cast(schemas.PRICE)).alias("price"),
        F.when(well_formed, F.get(f, 3)).alias("category"),
    )


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Typed product rows, one per well-formed data line of ``products.csv``."""
    return well_formed_rows(product_records_of(lines), ["line_number", *schemas.PRODUCT_COLUMNS])


def duplicate_product_lines(lines: DataFrame) -> DataFrame:
    """Product ids on two or more well-formed lines of the product list."""
    parsed = parse_product_lines(lines).where(F.col("product_id").isNotNull())
    return (
        parsed.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("line_number").alias("first_line"),
            F.max("line_number").alias("last_line"),
        )
        .where(F.col("row_count") > 1)
    )
