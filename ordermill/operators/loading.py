"""Line-by-line judgement of incoming CSV files against the tables' constraints.

Each data line gets one outcome. The key check (an order id or product id
on two good lines) is a count per id, aggregated per task before its
shuffle and joined back to the lines; lines that cannot be loaded anyway
are keyed by their position instead of piling up under a null id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.quality import any_rule_broken, order_rules, product_rules
from ordermill.session import shared_dir
from ordermill.sources.csvfiles import order_records_of, product_records_of

LOADED = "loaded"
UNPARSABLE = "unparsable"
INVALID = "invalid"
DUPLICATE = "duplicate"


def _outcomes(records: DataFrame, key: str, rules, among_parsed: bool = False) -> DataFrame:
    """Outcome per line; the key check counts good lines, or every parsed line."""
    invalid = any_rule_broken(rules)
    judged = records.withColumn(
        "_stage", F.when(~F.col("well_formed"), F.lit(UNPARSABLE)).when(invalid, F.lit(INVALID)).otherwise(F.lit("good"))
    )
    # Only good lines are counted, so every other line may take a key of its
    # own: unparsable lines (null ids) then never pile up in one task.
    good = F.col("_stage") == "good"
    counted = (F.col("well_formed") & F.col(key).isNotNull()) if among_parsed else good
    position = F.concat(F.lit("\u0001"), F.col("file_name"), F.lit(":"), F.col("line_number").cast("string"))
    spread_key = F.coalesce(F.when(counted, F.col(key)).otherwise(position), F.lit("\u0001"))
    # Both sides of the join are checkpoints: every line is split once, and
    # Spark can divide the lines of one much-repeated id between tasks, which
    # it doesn't do for a side that comes straight from an aggregation.
    shared_dir(records.sparkSession)
    keyed = judged.withColumn("_key", spread_key).withColumn("_counted", F.coalesce(counted, F.lit(False))).checkpoint()
    repeated = keyed.where("_counted").groupBy("_key").count().where(F.col("count") > 1).select("_key", F.lit(True).alias("_repeated"))
    joined = keyed.join(repeated.checkpoint(), on="_key", how="left")
    return joined.withColumn(
        "outcome",
        F.when(F.col("_stage") != "good", F.col("_stage")).when(F.col("_repeated"), F.lit(DUPLICATE)).otherwise(F.lit(LOADED)),
    ).drop("_stage", "_key", "_counted", "_repeated")


def order_line_outcomes(lines: DataFrame) -> DataFrame:
    """Every non-blank data line of the order files with its outcome and typed values.

    ``unparsable`` if not well-formed; else ``invalid`` if a value is null,
    a text is over 20 characters or the quantity is not positive; else
    ``duplicate`` if its order id is on more than one such good line; else
    ``loaded``.
    """
    return _outcomes(order_records_of(lines), "order_id", order_rules())


def product_line_outcomes(lines: DataFrame) -> DataFrame:
    """Every non-blank data line of the product list with its outcome and typed values."""
    return _outcomes(product_records_of(lines), "product_id", product_rules())


def reload_order_outcomes(lines: DataFrame) -> DataFrame:
    """Order-file lines judged for a whole-table reload.

    As :func:`order_line_outcomes`, except that the key must be unique among
    all parsed lines: a good line sharing its order id with an invalid line
    is a duplicate too.
    """
    return _outcomes(order_records_of(lines), "order_id", order_rules(), among_parsed=True)


def reload_product_outcomes(lines: DataFrame) -> DataFrame:
    """Product-list lines judged for a whole-table reload (key unique among parsed lines)."""
    return _outcomes(product_records_of(lines), "product_id", product_rules(), among_parsed=True)


def load_validation(outcomes: DataFrame) -> DataFrame:
    """One row ``(loaded, data_lines, bad_lines)``: is an all-or-nothing load valid?"""
    return outcomes.agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("outcome") != F.lit(LOADED)).alias("bad_lines")
    ).select((F.col("bad_lines") == 0).alias("loaded"), "data_lines", "bad_lines")
