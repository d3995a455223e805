"""Analytic reports over the star schema and the marts.

Each report aggregates before it joins, uses map-side partial aggregation for
every group-by, and bounds any per-group work (top-k uses a group limit that
runs before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.columns import rounded_mean_rating, safe_divide
from tidemart.functions.dates import dim_date_between
from tidemart.functions.text import loose_key

REVENUE = "decimal(26,2)"
DISCOUNT = "decimal(27,2)"


def top_products_per_category(product_performance: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products by revenue per category (ties by product_id).

    ``row_number() <= k`` lets Spark apply a per-partition group limit before
    the shuffle, so each task ships at most k rows per category.
    """
    w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
    return (
        product_performance.where(F.col("category").isNotNull())
        .select("category", "product_id", "product_name", "total_revenue")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "product_id", "product_name", "total_revenue")
    )


def supplier_sales_summary(suppliers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per supplier: distinct orders, items, units, revenue and distinct products sold.

    Items are first combined per (supplier, product), which gives the product
    count and the sums without a second distinct aggregate (two distinct
    aggregates in one pass would make Spark copy every fact row per distinct
    column). Orders are counted distinct in their own aggregation.
    """
    per_product = fact.groupBy("supplier_id", "product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").alias("units"),
        F.sum("discounted_subtotal").alias("revenue"),
    )
    sales = per_product.groupBy("supplier_id").agg(
        F.sum("items").alias("items"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.count("product_id").alias("products"),
    )
    orders = fact.groupBy("supplier_id").agg(F.count_distinct("order_id").alias("orders"))
    j = (
        suppliers.select("supplier_id", "supplier_name")
        .join(orders, "supplier_id", "left")
        .join(sales, "supplier_id", "left")
    )
    return j.select(
        "supplier_id", "supplier_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("orders", "items", "units")],
        F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
    )


def payment_method_mix_by_year(orders: DataFrame, methods: DataFrame) -> DataFrame:
    """Share of orders paid with each payment method, per year of order_date."""
    counts = (
        orders.select(F.year("order_date").cast("int").alias("year"), "payment_method_id")
        .groupBy("year", "payment_method_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    named = (
        counts.join(methods.select("payment_method_id", "payment_method"), "payment_method_id", "left")
        .groupBy("year", "payment_method")
        .agg(F.sum("orders").cast("bigint").alias("orders"))
    )
    # The window runs over the already aggregated (year, method) rows only.
    per_year = Window.partitionBy("year")
    return named.select(
        "year", "payment_method", "orders",
        (F.col("orders").cast("double") / F.sum("orders").over(per_year).cast("double")).alias("share"),
    )


def clean_reason(c) -> F.Column:
    """Trimmed, lower-cased reason; 'other: …' folds to 'other'; NULL becomes 'unknown'."""
    k = loose_key(c)
    return F.when(c.isNull(), "unknown").when(k.startswith("other:"), "other").otherwise(k)


def refunds_by_reason(returns: DataFrame) -> DataFrame:
    return (
        returns.groupBy(clean_reason(F.col("reason")).alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.coalesce(F.sum("amount_refunded"), F.lit(0)).cast(REVENUE).alias("refunded"),
            F.avg(F.col("days_to_return").cast("double")).alias("avg_days_to_return"),
        )
    )


RETURN_BUCKETS = ("negative", "0-7", "8-14", "15-30", "31-60", "over_60", "unknown")


def days_to_return_histogram(returns: DataFrame) -> DataFrame:
    """Returns per days-to-return bucket, all seven buckets, with their share of all returns.

    One pass of conditional counts gives a single row, which is then unpivoted
    into the seven buckets; no join or global window is needed.
    """
    d = F.col("days_to_return")
    conds = [d < 0, d.between(0, 7), d.between(8, 14), d.between(15, 30), d.between(31, 60), d > 60, d.isNull()]
    row = returns.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(c).alias(f"b{i}") for i, c in enumerate(conds)],
    )
    stack = ", ".join(f"'{name}', b{i}" for i, name in enumerate(RETURN_BUCKETS))
    return row.select(F.col("total"), F.expr(f"stack({len(RETURN_BUCKETS)}, {stack}) as (bucket, returns)")).select(
        "bucket",
        F.col("returns").cast("bigint").alias("returns"),
        safe_divide(F.col("returns"), F.col("total")).alias("share"),
    )


def rating_summary_by_category(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews, mean rating, tier counts and share of good sentiment per product category."""
    cat = products.select("product_id", "category")
    r = ratings.join(cat, "product_id", "left")
    good = F.col("sentiment") == "good"
    bad = F.col("sentiment") == "bad"
    return r.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        rounded_mean_rating("ratings").alias("avg_rating"),
        F.count_if(F.col("rating_tier") == "high").alias("high"),
        F.count_if(F.col("rating_tier") == "medium").alias("medium"),
        F.count_if(F.col("rating_tier") == "low").alias("low"),
        safe_divide(F.count_if(good), F.count_if(good | bad)).alias("good_share"),
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Monthly cohorts by first order month, and how many were active in each later month.

    The fact is first reduced to distinct (customer, month) pairs, which bounds
    any customer to one row per month before the cohort join.
    """
    active = (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    by_month = (
        active.join(cohorts, "customer_id")
        .select(
            "cohort_month",
            (
                (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
            ).cast("int").alias("months_since"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return by_month.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active", "cohort_size",
        (F.col("active").cast("double") / F.col("cohort_size").cast("double")).alias("retention"),
    )


def weekend_vs_weekday_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders, items and revenue per calendar year, weekend against weekday."""
    days = F.broadcast(calendar.select(F.col("date_day").alias("order_date"), "year", "is_weekend"))
    g = fact.join(days, "order_date", "left").groupBy("year", "is_weekend").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("discounted_subtotal").cast(REVENUE).alias("revenue"),
    )
    return g.select(
        "year", "is_weekend", "orders", "items", "revenue",
        safe_divide("revenue", "orders").alias("revenue_per_order"),
    )


def campaign_offer_week_sales(campaigns: DataFrame, fact: DataFrame) -> DataFrame:
    """Per campaign: revenue and items in its offer week (ISO week of order_date) versus other weeks."""
    c = campaigns.select("campaign_id", "campaign_name", "offer_week")
    sales = (
        fact.where(F.col("campaign_id").isNotNull() & F.col("order_date").isNotNull())
        .select("campaign_id", F.weekofyear("order_date").alias("week"), "discounted_subtotal")
        .join(c.select("campaign_id", "offer_week"), "campaign_id", "inner")
        .withColumn("in_week", F.coalesce(F.col("week") == F.col("offer_week"), F.lit(False)))
        .groupBy("campaign_id")
        .agg(
            F.count_if(F.col("in_week")).alias("offer_week_items"),
            F.count_if(~F.col("in_week")).alias("other_week_items"),
            F.sum(F.when(F.col("in_week"), F.col("discounted_subtotal"))).alias("offer_week_revenue"),
            F.sum(F.when(~F.col("in_week"), F.col("discounted_subtotal"))).alias("other_week_revenue"),
        )
    )
    j = c.join(sales, "campaign_id", "left")
    on = F.coalesce(F.col("offer_week_revenue"), F.lit(0)).cast(REVENUE)
    off = F.coalesce(F.col("other_week_revenue"), F.lit(0)).cast(REVENUE)
    return j.select(
        "campaign_id", "campaign_name", "offer_week",
        F.coalesce(F.col("offer_week_items"), F.lit(0)).cast("bigint").alias("offer_week_items"),
        F.coalesce(F.col("other_week_items"), F.lit(0)).cast("bigint").alias("other_week_items"),
        on.alias("offer_week_revenue"),
        off.alias("other_week_revenue"),
        safe_divide(on, on + off).alias("offer_week_share"),
    )


def revenue_by_month_region_category(overview: DataFrame) -> DataFrame:
    """Dashboard slice: items, units, revenue and discounts by order month, region and category."""
    return overview.groupBy(
        F.trunc("order_date", "month").alias("order_month"), "region", "category"
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("discounted_subtotal").cast(REVENUE).alias("revenue"),
        F.sum(F.col("subtotal") - F.col("discounted_subtotal")).cast(DISCOUNT).alias("discounts"),
    )


def sales_by_dimension(overview: DataFrame, dims: list[str]) -> DataFrame:
    """Revenue, discounts, items and units by any columns of the sales overview."""
    return overview.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("discounted_subtotal").cast(REVENUE).alias("revenue"),
        F.sum(F.col("subtotal") - F.col("discounted_subtotal")).cast(DISCOUNT).alias("discounts"),
    )


BASKET_PIECE = 1_000


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """Every two products of one order, once, as ``low`` and ``high``; ``baskets`` has no row twice.

    Products of an order with more than BASKET_PIECE of them are dealt to pieces,
    and every two pieces meet under a key of their own, so that the pairs of a
    huge order spread over many tasks.
    """
    large = baskets.groupBy("order_id").agg(F.count("*").alias("_n")).where(F.col("_n") > BASKET_PIECE)
    pieces = F.ceil(F.coalesce("_n", F.lit(1)) / BASKET_PIECE).cast("int")
    dealt = baskets.join(large, "order_id", "left").withColumn("_pieces", pieces)
    dealt = dealt.withColumn("_own", F.pmod(F.xxhash64("product_id"), "_pieces").cast("int"))
    left = dealt.select("order_id", F.col("product_id").alias("_a"), F.col("_own").alias("_first"), F.explode(F.sequence("_own", F.col("_pieces") - 1)).alias("_last"))
    right = dealt.select("order_id", F.col("product_id").alias("_b"), F.explode(F.sequence(F.lit(0), "_own")).alias("_first"), F.col("_own").alias("_last"))
    pairs = left.join(right, ["order_id", "_first", "_last"]).where("_first < _last or _a < _b")
    return pairs.select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high"))


def products_bought_together(items: DataFrame, companions: int = 5) -> DataFrame:
    """For each product, the products that share most orders with it; ties go to the smaller id."""
    baskets = items.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    counted = basket_pairs(baskets).groupBy("low", "high").agg(F.count(F.lit(1)).alias("orders_together"))
    ways = F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("companion_id")) for a, b in (("low", "high"), ("high", "low"))])
    pairs = counted.select("orders_together", F.inline(ways))
    order = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "companion_id")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= companions)
    return best.join(orders, "product_id").select(
        "product_id", "rank", "companion_id", "orders_together", (F.col("orders_together") / F.col("orders")).alias("share")
    )


def returns_reconciliation(returns: DataFrame, fact: DataFrame) -> DataFrame:
    """Refunds per (order, product) against the original sale, flagging missing or exceeded sales."""
    ret = returns.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("returns"),
        F.coalesce(F.sum("amount_refunded"), F.lit(0)).cast(REVENUE).alias("refunded"),
    )
    sold = fact.groupBy("order_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("discounted_subtotal"), F.lit(0)).cast(REVENUE).alias("sold_value"),
        F.lit(True).alias("_sold"),
    )
    j = ret.join(sold, ["order_id", "product_id"], "left")
    status = (
        F.when(F.col("_sold").isNull(), "no_sale")
        .when(F.col("refunded") > F.col("sold_value"), "over_refunded")
        .otherwise("ok")
    )
    return j.select("order_id", "product_id", "returns", "refunded", "units_sold", "sold_value", status.alias("status"))


def bridge_fanout_by_campaign(bridge: DataFrame) -> DataFrame:
    """Rows per campaign in the campaign-subcategory bridge and how many repeat a subcategory."""
    g = bridge.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("bridge_rows"),
        F.count_distinct("subcategory_id").alias("distinct_subcategories"),
    )
    return g.select(
        "campaign_id", "bridge_rows", "distinct_subcategories",
        (F.col("bridge_rows") - F.col("distinct_subcategories")).alias("repeated_pairs"),
    )


def dim_date_from_orders(orders: DataFrame) -> DataFrame:
    """Calendar from the first to the last non-NULL order date, both included."""
    bounds = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    return dim_date_between(bounds)


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of a table (an ad hoc ``count(*)``)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def order_amount_dollars(orders: DataFrame) -> DataFrame:
    from tidemart.functions.columns import cents_to_dollars

    return orders.select("order_id", "amount", cents_to_dollars("amount").alias("amount_dollars"))


def orders_outside_calendar(orders: DataFrame, first: str = "2016-01-01", last: str = "2023-12-31") -> DataFrame:
    """Orders with a NULL date or a date outside the calendar, with the reason."""
    d = F.col("order_date")
    reason = (
        F.when(d.isNull(), "null_date")
        .when(d < F.lit(first).cast("date"), "before_calendar")
        .when(d > F.lit(last).cast("date"), "after_calendar")
    )
    return orders.select("order_id", "order_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def shared_customer_emails(customers: DataFrame) -> DataFrame:
    """Emails (trimmed, lower-cased) used by two or more current customers."""
    return (
        customers.where(F.col("email").isNotNull())
        .select(loose_key(F.col("email")).alias("email_normalized"), "customer_id")
        .groupBy("email_normalized")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        )
        .where(F.col("customers") >= 2)
    )


def unmapped_customer_countries(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Customer country values that miss the lookup, with the lookup name a light cleanup would match."""
    lookup = countries.select("country")
    counts = customers.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))
    unmatched = counts.join(lookup, counts["country"].eqNullSafe(lookup["country"]), "left_anti")
    keys = (
        lookup.select(loose_key(F.col("country")).alias("k"), F.col("country").alias("match"))
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("n"), F.min("match").alias("match"))
        .where(F.col("n") == 1)
        .select("k", "match")
    )
    j = unmatched.withColumn("k", loose_key(F.col("country"))).join(keys, "k", "left")
    return j.select("country", "customers", F.col("match").alias("cleanup_match"))


def repeated_rows_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, exact repeats and multi-version ids of each raw table.

    Each table is grouped once by all its columns (NULL equals NULL), then by
    its first column, so every figure comes from one chain of partial
    aggregations with no join.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        per_key = copies.groupBy(key).agg(F.count(F.lit(1)).alias("v"), F.sum("c").alias("r"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("v") >= 2).alias("versioned_ids"),
            ).select(
                F.lit(name).alias("table_name"), "rows", "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "versioned_ids",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_revenue_reconciliation(
    fact: DataFrame, overview: DataFrame, customer_mart: DataFrame, product_mart: DataFrame,
    customers: DataFrame, products: DataFrame,
) -> DataFrame:
    """One row checking that mart revenue adds up to the sales fact.

    Each total is a one-row aggregate tagged with its name; the tagged rows are
    unioned and folded into a single row, so no two results are cross joined.
    Unmatched revenue comes from anti joins against the dimensions' keys.
    """
    wide = "decimal(36,2)"

    def total(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.agg(F.sum(col).cast(wide).alias("value")).select(F.lit(name).alias("metric"), "value")

    metrics = [
        total(fact, "discounted_subtotal", "fact_revenue"),
        total(overview, "discounted_subtotal", "overview_revenue"),
        total(customer_mart, "total_revenue", "customer_mart_revenue"),
        total(product_mart, "total_revenue", "product_mart_revenue"),
        total(
            fact.join(customers.select("customer_id"), "customer_id", "left_anti"),
            "discounted_subtotal", "unmatched_customer_revenue",
        ),
        total(
            fact.join(products.select("product_id"), "product_id", "left_anti"),
            "discounted_subtotal", "unmatched_product_revenue",
        ),
    ]
    tall = metrics[0]
    for m in metrics[1:]:
        tall = tall.unionByName(m)
    types = {
        "fact_revenue": REVENUE, "overview_revenue": REVENUE, "customer_mart_revenue": wide,
        "product_mart_revenue": wide, "unmatched_customer_revenue": REVENUE, "unmatched_product_revenue": REVENUE,
    }
    return tall.agg(
        *[
            F.coalesce(F.max(F.when(F.col("metric") == name, F.col("value"))), F.lit(0)).cast(t).alias(name)
            for name, t in types.items()
        ]
    )


def regional_revenue_at_order_time(fact: DataFrame, order_country: DataFrame, countries: DataFrame) -> DataFrame:
    """Revenue by year and region, using the customer's country when each order was placed."""
    geo = countries.select("country", "region")
    j = fact.join(order_country, "order_id", "left").join(geo, "country", "left")
    return j.groupBy(F.year("order_date").cast("int").alias("year"), "region").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("discounted_subtotal"), F.lit(0)).cast(REVENUE).alias("revenue"),
    )


def campaign_new_customers(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each campaign, the customers won with their first order, those who came back, and what they spent then and later.

    An order without a campaign wins customers as well, under a NULL campaign.
    Sales without a customer or date are left out. Everything is grouped, per
    order and then per customer, so no customer's orders are sorted.
    """
    orders = fact.where("customer_id is not null and order_date is not null").groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"), F.min("campaign_id").alias("campaign_id"), F.coalesce(F.sum("discounted_subtotal"), F.lit(0)).alias("revenue")
    )
    customers = orders.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id", "campaign_id", "revenue")).alias("first"), F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    won = customers.groupBy(F.col("first.campaign_id").alias("campaign_id")).agg(
        F.count("*").alias("new_customers"), F.count_if(F.col("orders") > 1).alias("returning_customers"),
        F.sum("first.revenue").cast("decimal(26,2)").alias("first_order_revenue"), F.sum(F.col("revenue") - F.col("first.revenue")).cast("decimal(26,2)").alias("later_revenue"),
    )
    return won.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left").select(
        "campaign_id", "campaign_name", "new_customers", "returning_customers", "first_order_revenue", "later_revenue"
    )


RANGES = 200


def _fifths(df: DataFrame, value: str, score: str) -> DataFrame:
    """Score each distinct value from 1 to 5 by the share of rows with a smaller one.

    Values are counted first, then summed up in ranges of about equally many
    values, so neither a frequent value nor the whole column meets in one task.
    """
    counts = df.groupBy(value).agg(F.count("*").alias("_n"))
    number = F.col(value).cast("timestamp").cast("double") if dict(df.dtypes)[value] == "date" else F.col(value).cast("double")
    edges = sorted(set(counts.select(number.alias("v")).approxQuantile("v", [k / RANGES for k in range(1, RANGES)], 0.001)))
    counts = counts.withColumn("_range", F.size(F.filter(F.lit(edges).cast("array<double>"), lambda edge: edge <= number)))
    totals = counts.groupBy("_range").agg(F.sum("_n").alias("_total"))  # at most RANGES rows
    below = totals.select("_range", F.coalesce(F.sum("_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_below"), F.sum("_total").over(Window.partitionBy()).alias("_all"))
    within = F.coalesce(F.sum("_n").over(Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = counts.withColumn("_within", within).join(F.broadcast(below), "_range")
    return ranked.select(value, F.expr("cast(1 + 5 * (_below + _within) div _all as int)").alias(score))


def customer_value_scores(fact: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 on how recently, how often and for how much they bought; 5 is the highest fifth."""
    orders = fact.where("customer_id is not null and order_date is not null").groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("order_date"), F.sum("discounted_subtotal").alias("revenue")
    )
    customers = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count("order_id").alias("total_orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(26,2)").alias("total_revenue")
    )
    out = customers
    for value, score in (("last_order_date", "recency_score"), ("total_orders", "frequency_score"), ("total_revenue", "monetary_score")):
        out = out.join(_fifths(customers, value, score), value)
    return out.select(*customers.columns, "recency_score", "frequency_score", "monetary_score")
