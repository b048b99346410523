"""Analyses that relate products, customers and prices to each other.

All count completed orders only. Rows are reduced to one per product, basket or
customer and month before they are joined or ranked, so a hot product or a
shared account never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.money import revenue
from ordermill.functions.timeparse import order_date
from ordermill.operators.asof import with_price_at
from ordermill.operators.enrich import join_products
from ordermill.operators.filters import completed_orders, orders_in_days
from ordermill.session import checkpointed

#: Orders for each task that tells customers apart in the sales cube: few enough to be sorted in memory.
CUBE_TASK_ORDERS = 1_000_000


def category_best_sellers(orders: DataFrame, products: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    """The ``k`` products with the highest revenue in each category as stored, at current prices.

    Without a date range, orders without a time count too. Ties go to the
    smaller product id; products without a known revenue come last.
    """
    kept = completed_orders(orders)
    if start is not None or end is not None:
        kept = orders_in_days(kept, start, end)
    sold = kept.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    priced = join_products(sold, products, ("product_name", "category", "price")).withColumn(
        "revenue", (F.col("units") * F.col("price")).cast("decimal(31,2)")
    )
    best_first = Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue"), "product_id")
    ranked = priced.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)
    return ranked.select("category", "position", "product_id", "product_name", "units", "revenue")


def customer_cohort_retention(orders: DataFrame, products: DataFrame) -> DataFrame:
    """By month of first purchase: customers who buy again in each later month, and what they spend.

    Every month up to the latest one with an order has a row, also where nobody
    bought. Orders of unknown products make a customer active but bring no revenue.
    """
    kept = completed_orders(orders).where(F.col("order_timestamp").isNotNull() & F.col("user_id").isNotNull())
    spent = (
        kept.join(products.select("product_id", "price"), "product_id", "left")
        .groupBy("user_id", F.trunc(order_date(), "month").alias("month"))
        .agg(F.sum(revenue()).alias("revenue"))
    )
    # A customer has one row a month by now, so this window stays small for any account.
    cohorts = spent.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    cells = checkpointed(
        cohorts.groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    latest = F.lit(cells.agg(F.max("month")).first()[0]).cast("date")

    def months_until(month):
        return (F.year(month) - F.year("cohort_month")) * 12 + F.month(month) - F.month("cohort_month")

    every_month = cells.where(F.col("month") == F.col("cohort_month")).select(
        "cohort_month",
        F.col("active_customers").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), months_until(latest))).alias("months_after"),
    )
    bought = cells.select("cohort_month", months_until(F.col("month")).alias("months_after"), "active_customers", "revenue")
    return every_month.join(bought, ["cohort_month", "months_after"], "left").select(
        "cohort_month",
        "months_after",
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("revenue", F.lit(0)).cast(schemas.MONEY).alias("revenue"),
    )


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products in one basket, with how much more often than chance they meet (``lift``).

    An order has one product, so a basket is what a customer ordered at exactly
    one time. Repeats and quantities within a basket don't count.
    """
    basket = ["user_id", "order_timestamp"]
    kept = completed_orders(orders).select(*basket, "product_id").dropna()
    items = checkpointed(kept.distinct())
    total = items.select(*basket).distinct().count()
    baskets = checkpointed(items.groupBy("product_id").agg(F.count("*").alias("n")))
    pairs = (
        items.withColumnRenamed("product_id", "product_a")
        .join(items.withColumnRenamed("product_id", "product_b"), basket)
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets_together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(baskets.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b").cast("double")
    lift = F.col("baskets_together").cast("double") * F.lit(float(total)) / by_chance
    return pairs.select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift"))


def revenue_at_sale_price(orders: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue per day at the prices that held when the orders were placed, beside that at current prices.

    An order without a price at its time stays in the counts and is reported in
    ``unpriced_orders``; no other price stands in.
    """
    kept = orders_in_days(completed_orders(orders)).select("order_timestamp", "product_id", "quantity")
    priced = with_price_at(join_products(kept, products, ("price",)), "order_timestamp", history.select("product_id", "valid_from", "price"))
    priced = priced.withColumn("sale_price", F.col("held.price"))
    return priced.groupBy(order_date().alias("date")).agg(
        F.count("*").cast("int").alias("total_orders"),
        F.sum(F.col("quantity") * F.col("sale_price")).cast(schemas.MONEY).alias("sale_revenue"),
        F.sum(revenue()).cast(schemas.MONEY).alias("current_revenue"),
        F.count_if(F.col("sale_price").isNull()).cast("int").alias("unpriced_orders"),
    )


def _customers_by_group(priced: DataFrame, by: tuple[str, ...], tasks: int) -> DataFrame:
    """Customers of each group of ``by``, in a column ``customers_<grouping id>`` for each way to choose among these columns.

    There a customer counts in just one of the groups that share the chosen columns'
    values, so that the customers of a subtotal are a sum over its groups. All rows of
    a customer meet in one of ``tasks`` tasks, but no more than one for each group.
    """
    rows = priced.where(F.col("user_id").isNotNull()).select("user_id", *by).distinct().repartition(tasks, "user_id")
    rows = rows.withColumn("customers_0", F.lit(1))
    for i in range(len(by)):
        # Rows in this order have those alike in the first few columns together, so three sorts are enough for all choices.
        order = by[i:] + by[:i]
        previous = Window.partitionBy("user_id").orderBy(*order)
        first, starts = {}, F.row_number().over(previous) == 1
        for k in range(len(by)):
            if k:
                starts = starts | ~F.lag(order[k - 1]).over(previous).eqNullSafe(F.col(order[k - 1]))
            grouping_id = sum(2 ** (len(by) - 1 - by.index(c)) for c in order[k:])
            first[f"customers_{grouping_id}"] = starts.cast("int")
        rows = rows.withColumns(first)
    return rows.groupBy(*by).agg(*(F.sum(f"customers_{n}").alias(f"customers_{n}") for n in range(2 ** len(by))))


def sales_cube(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, units and value by month, category and status, with all subtotals.

    ``by_month``, ``by_category`` and ``by_status`` tell which columns a row is
    split by; the others are null. In a column that it is split by, null stands
    for orders without that value. All figures of a row are sums over the finest groups.
    """
    by = ("month", "category", "status")
    value = (F.col("quantity") * F.col("price")).cast("decimal(21,2)")
    priced = join_products(orders, products).withColumn("month", F.trunc(order_date(), "month"))
    finest = checkpointed(
        priced.groupBy(*by).agg(F.count("*").alias("order_count"), F.sum("quantity").alias("quantity"), F.sum(value).alias("value"))
    )
    tasks = 1 + (finest.agg(F.sum("order_count")).first()[0] or 0) // CUBE_TASK_ORDERS
    figures = finest.unionByName(_customers_by_group(priced, by, tasks), allowMissingColumns=True)
    customers = F.coalesce(*(F.when(F.grouping_id() == n, F.sum(f"customers_{n}")) for n in range(2 ** len(by))), F.lit(0))
    cube = figures.cube(*by).agg(
        *((F.grouping(c) == 0).alias(f"by_{c}") for c in by),
        F.sum("order_count").alias("order_count"),
        customers.alias("customers"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("value").cast("decimal(31,2)").alias("total_value"),
    )
    return checkpointed(cube.select(*(f"by_{c}" for c in by), *by, "order_count", "customers", "total_quantity", "total_value"))
