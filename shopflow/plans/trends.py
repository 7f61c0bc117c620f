"""How orders, baskets, prices and loyalty tiers develop over time.

Each report first sums the large tables to one row per key and period, and
derives all periods from those sums in one pass; none builds the warehouse once
per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import month_start, spend_tier
from shopflow.operators.dedup import latest_per_key
from shopflow.operators.temporal import point_in_time_join
from shopflow.plans.staging import ORDERS_COLUMNS

AMOUNT = "decimal(38,2)"
MICROS_A_MINUTE = 60_000_000
MICROS_A_DAY = 86_400_000_000


def as_utc(time: str | Column) -> Column:
    """The instant of a time without zone, read as UTC whatever the session's zone."""
    return F.from_utc_timestamp(F.col(time).cast("timestamp") if isinstance(time, str) else time.cast("timestamp"), F.current_timezone())


def order_milestones(raw_orders: DataFrame) -> DataFrame:
    """When each order was first reported in each status, and the whole minutes to shipping and completion.

    Case and surrounding spaces of a status don't matter; unknown ones set
    nothing.  Buyer and date are those of the order's newest row.
    """
    status = F.upper(F.trim("order_status"))
    newest = [column for column in ORDERS_COLUMNS if column not in ("order_id", "loaded_at")]
    milestones = ("processing", "shipped", "completed", "cancelled", "returned")
    orders = raw_orders.where("order_id is not null").groupBy("order_id").agg(
        F.max(F.struct("loaded_at", *newest)).alias("newest"),
        *[F.min(F.when(status == name.upper(), F.col("loaded_at"))).alias(f"{name}_at") for name in milestones],
    )

    def minutes(start: str, end: str) -> Column:
        return F.floor((F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / MICROS_A_MINUTE)

    return orders.select(
        "order_id",
        "newest.user_id",
        "newest.order_date",
        *[f"{name}_at" for name in milestones],
        minutes("processing_at", "shipped_at").alias("minutes_to_ship"),
        minutes("shipped_at", "completed_at").alias("minutes_to_complete"),
    )


def tier_moves_monthly(orders_staged: DataFrame, users_dim: DataFrame) -> DataFrame:
    """How many buyers moved between tiers, or stayed, in each month that has orders.

    A buyer has a row only for months with orders of their own.  The months in
    between, in which they stay where they are, are counted by two changes: one
    more in the tier from then on, one fewer from the next such month.
    """
    known = users_dim.select("user_id").where("user_id is not null")
    spend = (
        orders_staged.where("order_date is not null")
        .join(known, "user_id", "left_semi")
        .groupBy("user_id", month_start("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("spend"))
    )
    by_month = Window.partitionBy("user_id").orderBy("month")
    so_far = F.sum("spend").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    active = spend.select(
        "month",
        F.lead("month").over(by_month).alias("next_month"),
        spend_tier(so_far).alias("from_tier"),
        spend_tier(F.sum("spend").over(by_month.rowsBetween(Window.unboundedPreceding, 0))).alias("to_tier"),
    )
    moves = active.groupBy("month", "next_month", "from_tier", "to_tier").agg(F.count("*").alias("users"))
    # From here on there is one row for each pair of months and of tiers at most.
    idle = F.array(
        F.struct(F.add_months("month", 1).alias("month"), F.col("users").alias("change")),
        F.struct(F.col("next_month").alias("month"), (-F.col("users")).alias("change")),
    )
    changes = moves.select(F.col("to_tier").alias("tier"), F.explode(idle).alias("idle")).select("tier", "idle.*")
    months = moves.select("month").distinct()
    # Every tier gets a change of nothing in every month with orders, so that each has a running total there.
    tiers = F.explode(F.array(*[F.lit(tier) for tier in ("GOLD", "SILVER", "BRONZE", "NEW MEMBER")]))
    marks = months.select(tiers.alias("tier"), "month", F.lit(0).cast("bigint").alias("change"), F.lit(True).alias("reported"))
    running = Window.partitionBy("tier").orderBy("month").rangeBetween(Window.unboundedPreceding, 0)
    stayed = (
        changes.where("month is not null")
        .withColumn("reported", F.lit(False))
        .unionByName(marks)
        .withColumn("users", F.sum("change").over(running))
        .where("reported")
        .select("month", F.col("tier").alias("from_tier"), F.col("tier").alias("to_tier"), "users")
    )
    both = moves.select("month", "from_tier", "to_tier", "users").unionByName(stayed)
    return both.groupBy("month", "from_tier", "to_tier").agg(F.sum("users").alias("users")).where("users > 0")


def monthly_sales_restatement(raw_orders: DataFrame) -> DataFrame:
    """The sales of each order month as they were known at the end of each load month.

    An order's newest row of a load month adds its amounts there and takes back
    those of its row before; running sums of these changes give every past view.
    """
    versions = latest_per_key(
        raw_orders.select(*ORDERS_COLUMNS).withColumn("known_month", month_start("loaded_at")), ["order_id", "known_month"], ["loaded_at"]
    )
    void = F.coalesce(F.trim(F.upper("order_status")).isin("CANCELLED", "RETURNED"), F.lit(False))
    amount = F.col("total_amount")
    figures = F.struct(
        month_start("order_date").alias("order_month"),
        F.lit(1).alias("orders"),
        F.coalesce(amount, F.lit(0)).alias("total"),
        amount.isNotNull().cast("int").alias("amounts"),
        F.when(void, F.coalesce(amount, F.lit(0))).otherwise(0).alias("void_total"),
        (void & amount.isNotNull()).cast("int").alias("void_amounts"),
    )
    sums = ("orders", "total", "amounts", "void_total", "void_amounts")
    by_month = Window.partitionBy("order_id").orderBy("known_month")
    changed = versions.select("known_month", figures.alias("now"), F.lag(figures).over(by_month).alias("before"))
    added = changed.select("known_month", "now.*")
    taken_back = changed.where("before is not null").select("known_month", "before.*")
    taken_back = taken_back.select("known_month", "order_month", *[(-F.col(name)).alias(name) for name in sums])
    changes = (
        added.unionByName(taken_back)
        .where("order_month is not null")
        .groupBy("known_month", "order_month")
        .agg(*[F.sum(name).alias(name) for name in sums])
    )
    # One entry for each month with loads: the only rows that reach the driver.
    months = [row[0] for row in raw_orders.select(month_start("loaded_at").alias("m")).where("m is not null").distinct().orderBy("m").collect()]
    if not months:
        months = [None]
    numbered = F.array(*[F.struct(F.lit(month).cast("date").alias("month"), F.lit(i).alias("number")) for i, month in enumerate(months)])
    later = F.filter(numbered, lambda known: known["month"] >= F.col("known_month"))
    views = (
        changes.select("order_month", *sums, F.explode(later).alias("known"))
        .groupBy("known", "order_month")
        .agg(*[F.sum(name).alias(name) for name in sums])
        .where("orders > 0")
        .select(
            F.col("known.month").alias("known_month"),
            F.col("known.number").alias("number"),
            "order_month",
            F.col("orders").cast("bigint").alias("orders"),
            F.when(F.col("amounts") > 0, F.col("total").cast(AMOUNT)).alias("total"),
            F.when(F.col("void_amounts") > 0, F.col("void_total").cast(AMOUNT)).alias("void_total"),
        )
    )
    in_order = Window.partitionBy("order_month").orderBy("number")
    follows = F.lag("number").over(in_order) == F.col("number") - 1
    change = F.when(follows, F.col("total") - F.lag("total").over(in_order)).cast(AMOUNT)
    return views.select("known_month", "order_month", "orders", "total", "void_total", change.alias("change"))


def price_periods(products_staged: DataFrame) -> DataFrame:
    """Each time a product had one list price without a break; a price that returns starts a new period."""
    versions = Window.partitionBy("product_id").orderBy("valid_from")
    starts = F.lag("valid_from").over(versions).isNull() | ~F.col("price").eqNullSafe(F.lag("price").over(versions))
    first = products_staged.where("product_id is not null").withColumn("starts", starts).where("starts")
    return first.select(
        "product_id",
        F.col("valid_from").alias("period_from"),
        F.lead("valid_from").over(versions).alias("period_to"),
        "price",
    )


def price_period_sales(products_staged: DataFrame, fact: DataFrame, raw_items: DataFrame) -> DataFrame:
    """What each product sold during every price period, unsold periods included; the last ones end with the newest load."""
    newest = raw_items.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    newest = F.timestamp_micros(F.lit(newest).cast("bigint"))
    periods = price_periods(products_staged)
    lines = fact.where("product_id is not null").select("product_id", as_utc("order_date").alias("ordered_at"), "quantity", "item_total")
    placed = point_in_time_join(
        lines.where(F.col("ordered_at") < newest),
        periods,
        "product_id",
        "ordered_at",
        ["period_from"],
        "period_from",
        "period_to",
        few_versions=True,
    )
    sales = placed.where("period_from is not null").groupBy("product_id", "period_from").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("item_total").cast(AMOUNT).alias("revenue")
    )
    days = (F.unix_micros(F.coalesce("period_to", newest)) - F.unix_micros("period_from")) / MICROS_A_DAY
    units = F.coalesce("units", F.lit(0))
    return periods.join(sales, ["product_id", "period_from"], "left").select(
        "product_id",
        "period_from",
        "period_to",
        "price",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        units.alias("units"),
        "revenue",
        F.when(days > 0, units / days).alias("units_per_day"),
    )


def product_margin_by_category(fact: DataFrame, products_staged: DataFrame) -> DataFrame:
    """Revenue against list price per month and category, at the version in force when a line was loaded.

    Lines without a price or a version are counted, not compared.
    """
    versions = products_staged.select("product_id", "valid_from", "valid_to", F.col("price").alias("list_price"), "product_category")
    lines = fact.where("order_date is not null").select("product_id", "loaded_at", "order_date", "quantity", "item_total")
    priced = point_in_time_join(lines, versions, "product_id", "loaded_at", ["list_price", "product_category"], few_versions=True)
    compared = F.col("item_total").isNotNull() & F.col("list_price").isNotNull()
    sums = priced.groupBy(month_start("order_date").alias("month"), "product_category").agg(
        F.count("*").alias("lines"),
        F.count_if(compared).alias("compared_lines"),
        F.sum(F.when(compared, F.col("item_total"))).cast(AMOUNT).alias("revenue"),
        F.sum(F.when(compared, F.col("list_price") * F.col("quantity"))).cast(AMOUNT).alias("list_value"),
    )
    margin = (F.col("revenue") - F.col("list_value")).cast(AMOUNT)
    rate = F.when(F.col("list_value") != 0, margin.cast("double") / F.col("list_value").cast("double"))
    return sums.withColumns({"margin": margin, "margin_rate": rate})


def basket_size_trend(fact: DataFrame, orders_staged: DataFrame, users_dim: DataFrame) -> DataFrame:
    """Lines and units per order by month and the buyer's tier, and each tier's share of the month's orders."""
    baskets = fact.where("order_id is not null").groupBy("order_id").agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    headers = orders_staged.where("order_date is not null").select("order_id", "user_id", month_start("order_date").alias("month"))
    tiers = users_dim.where("user_id is not null").select("user_id", "tier")
    # Buyers with many orders are summed before they meet their tier.
    by_buyer = baskets.join(headers, "order_id").groupBy("month", "user_id").agg(
        F.count("*").alias("orders"), F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )
    sums = by_buyer.join(tiers, "user_id", "left").groupBy("month", "tier").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("orders", "lines", "units")]
    )
    return sums.withColumns(
        {
            "lines_per_order": F.col("lines") / F.col("orders"),
            "units_per_order": F.col("units") / F.col("orders"),
            "order_share": F.col("orders") / F.sum("orders").over(Window.partitionBy("month")),
        }
    )
