"""Interactions, baskets, co-purchase pairs and product categories.

A category is the first ``prefix_length`` characters of a stock code.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.columns import category_of, whole_days
from basketlift.operators.frequent_sets import frequent_sets
from basketlift.session import stored


def user_product_matrix(clean: DataFrame) -> DataFrame:
    """Units bought per (customer, product): ``purchase_count`` = summed quantity."""
    return clean.groupBy("customerid", "stockcode").agg(
        F.sum("quantity").cast("long").alias("purchase_count")
    )


def basket_items(clean: DataFrame) -> DataFrame:
    """Distinct (invoice, product) pairs; the basket form of the lines."""
    return clean.select("invoiceno", "stockcode").distinct()


# Session setting for the largest number of basket products whose pairs one
# task generates at a time (default 1024). Larger baskets are cut into chunks of
# this size and every pair of chunks becomes its own unit of work.
PAIR_BLOCK_CONF = "spark.basketlift.pairs.blockSize"


def _pair_units(baskets: DataFrame, block: int) -> DataFrame:
    """Cut each sorted basket into chunks of ``block`` products and emit one row
    per chunk pair (i <= j) with both chunks: (basket, ci, cj, left, right).

    A basket of m products gives ceil(m / block) chunks, so its units hold
    about m² / block product codes in all, fewer than its m² / 2 pairs.
    """
    chunks = F.ceil(F.size("items") / F.lit(block)).cast("int")
    rows = baskets.select("basket", "items", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("ci"))
    rows = rows.select("basket", "items", "ci", F.explode(F.sequence(F.col("ci"), chunks - 1)).alias("cj"))
    return rows.select(
        "basket",
        "ci",
        "cj",
        F.slice("items", F.col("ci") * block + 1, block).alias("left"),
        F.slice("items", F.col("cj") * block + 1, block).alias("right"),
    )


def _unit_pairs(units: DataFrame) -> DataFrame:
    """All (a, b) with a < b inside a unit: within the chunk on the diagonal,
    left × right off it (every left code sorts before every right code)."""
    firsts = units.select("ci", "cj", "left", "right", F.posexplode("left").alias("pos", "stockcode_a"))
    later_in_left = F.slice("left", F.col("pos") + 2, F.size("left") - F.col("pos") - 1)
    partners = F.when(F.col("ci") == F.col("cj"), later_in_left).otherwise(F.col("right"))
    return firsts.select("stockcode_a", F.explode(partners).alias("stockcode_b"))


def _basket_pairs(baskets: DataFrame, block: int | None) -> DataFrame:
    """All pairs of items (stockcode_a before stockcode_b) in each sorted basket (basket, items).

    Baskets of at most ``block`` items (nearly all) are paired where they were collected. A
    larger one would put its m² / 2 pairs on one task, so it is cut into chunks of ``block``
    items and its chunk pairs are hash-spread over the shuffle partitions.
    """
    conf = baskets.sparkSession.conf
    block = max(2, int(conf.get(PAIR_BLOCK_CONF, "1024")) if block is None else block)
    small = _pair_units(baskets.where(F.size("items") <= F.lit(block)), block)
    # An explicit partition count keeps adaptive execution from merging the
    # few (small in bytes, large in pairs) units back into one task.
    spread = int(conf.get("spark.sql.shuffle.partitions"))
    large = _pair_units(baskets.where(F.size("items") > F.lit(block)), block).repartition(spread, "basket", "ci", "cj")
    return _unit_pairs(small.unionByName(large))


def co_purchase_pairs(clean: DataFrame, min_support: int = 20, block: int | None = None) -> DataFrame:
    """Unordered product pairs on at least ``min_support`` distinct invoices.

    Products on fewer than ``min_support`` invoices cannot be in a frequent
    pair, so they are dropped first (lossless). Each basket is then collected
    once and sorted; a basket array holds the distinct products of one invoice,
    so its length is bounded by the catalogue rather than by the invoice's line
    count. Pairs (a < b in binary order) are generated inside the task and
    counted by a partial aggregate before the only pair shuffle, so raw pairs
    never cross the network.

    Every invoice counts, however large; no task pairs more than ``block`` × ``block``
    products of a large one.
    """
    items = basket_items(clean).where(F.col("invoiceno").isNotNull() & F.col("stockcode").isNotNull())
    support = items.groupBy("stockcode").agg(F.count(F.lit(1)).alias("invoices"))
    frequent = support.where(F.col("invoices") >= F.lit(min_support)).select("stockcode")
    kept = items.join(frequent, on="stockcode", how="left_semi")
    baskets = kept.groupBy(F.col("invoiceno").alias("basket")).agg(F.array_sort(F.collect_list("stockcode")).alias("items"))
    pairs = _basket_pairs(baskets, block)
    return (
        pairs.groupBy("stockcode_a", "stockcode_b")
        .agg(F.count(F.lit(1)).alias("co_purchase_count"))
        .where(F.col("co_purchase_count") >= F.lit(min_support))
    )


def follow_up_purchases(clean: DataFrame, window_days: int = 90, min_customers: int = 5, block: int | None = None) -> DataFrame:
    """What customers first buy within ``window_days`` after they first bought a product.

    One row for each ordered pair of products with at least ``min_customers`` such customers: their
    number, that of the customers who went the other way, their share of all buyers of the first
    product, and the mean of whole days between. Only first purchases count, at most one for each
    customer and product. Products with too few buyers cannot be in a listed pair and are dropped
    first. Each pair of a customer adds to one row for both directions, so one shuffle counts both.
    """
    firsts = clean.groupBy("customerid", "stockcode").agg(F.min("invoicedate").alias("first_at"))
    firsts = stored(firsts, "first-purchases")
    buyers = firsts.groupBy("stockcode").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_customers)
    kept = firsts.where("first_at is not null").join(buyers, "stockcode", "left_semi")
    in_order = F.array_sort(F.collect_list(F.struct("first_at", "stockcode")))
    pairs = _basket_pairs(kept.groupBy(F.col("customerid").alias("basket")).agg(in_order.alias("items")), block)

    before, after = F.col("stockcode_a"), F.col("stockcode_b")
    soon = after.first_at < before.first_at + F.make_dt_interval(days=F.lit(window_days))
    pairs = pairs.where((after.first_at > before.first_at) & soon)
    forward = before.stockcode < after.stockcode
    days = whole_days(before.first_at, after.first_at)
    both = pairs.groupBy(
        F.least(before.stockcode, after.stockcode).alias("low"), F.greatest(before.stockcode, after.stockcode).alias("high")
    ).agg(
        F.count_if(forward).alias("up"), F.count_if(~forward).alias("down"),
        F.sum(F.when(forward, days).otherwise(0)).alias("up_days"), F.sum(F.when(forward, 0).otherwise(days)).alias("down_days"),
    )

    def direction(first: str, then: str, customers: str, reverse: str, total: str) -> Column:
        return F.struct(
            F.col(first).alias("stockcode"), F.col(then).alias("next_stockcode"), F.col(customers).alias("customers"),
            F.col(reverse).alias("reverse_customers"), F.try_divide(F.col(total), F.col(customers)).alias("avg_days"),
        )

    ways = F.array(direction("low", "high", "up", "down", "up_days"), direction("high", "low", "down", "up", "down_days"))
    listed = both.where(F.greatest("up", "down") >= min_customers).select(F.inline(ways))
    return listed.where(F.col("customers") >= max(min_customers, 1)).join(buyers, "stockcode").select(
        "stockcode", "next_stockcode", "customers", "reverse_customers", (F.col("customers") / F.col("buyers")).alias("follow_rate"), "avg_days"
    )


def product_bundles(clean: DataFrame, min_support: int = 20, min_share="0.005") -> DataFrame:
    """Sets of three or more products that are together on at least ``min_support`` invoices and at
    least ``min_share`` (a decimal) of all invoices.

    Sets may have any size: each size is counted in one pass over bitmaps of the invoices. Products that are too rare by
    themselves are dropped first, which loses no set. Lift compares a set's share with
    what it would be if its products were bought independently.
    """
    items = basket_items(clean).where(F.col("invoiceno").isNotNull() & F.col("stockcode").isNotNull())
    items = stored(items, "basket-items")
    n = items.select("invoiceno").distinct().count()
    least = max(min_support, ceil(Fraction(str(min_share)) * n), 1)
    singles = items.groupBy("stockcode").agg(F.count("*").alias("bought")).where(F.col("bought") >= least)
    frequent = stored(singles, "frequent-products")
    codes = sorted(row.stockcode for row in frequent.select("stockcode").collect())
    spark = clean.sparkSession
    numbers = spark.createDataFrame(list(zip(codes, range(len(codes)))), "stockcode string, item int")
    baskets = items.join(F.broadcast(numbers), "stockcode").groupBy("invoiceno").agg(F.collect_list("item").alias("items"))
    found = [
        ([codes[item] for item in products], invoices)
        for sets, counts in frequent_sets(baskets.where(F.size("items") >= 3), len(codes), least) if sets.shape[1] >= 3
        for products, invoices in zip(sets.tolist(), counts.tolist())
    ]
    bundles = spark.createDataFrame(found, "products array<string>, invoices long")
    each = bundles.select("*", F.explode("products").alias("stockcode")).join(frequent, "stockcode")
    chance = F.product(F.col("bought") / n)
    share = F.col("invoices") / n
    return each.groupBy("products", "invoices").agg(chance.alias("chance")).select(
        "products", F.size("products").alias("size"), "invoices", share.alias("share"), (share / F.col("chance")).alias("lift")
    )


def _category_customer_totals(clean: DataFrame, prefix_length: int) -> DataFrame:
    return clean.groupBy(category_of("stockcode", prefix_length).alias("category"), "customerid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def _primary_from_totals(totals: DataFrame) -> DataFrame:
    best = totals.groupBy("customerid").agg(
        F.min(F.struct((-F.col("units")).alias("neg_units"), F.col("category"))).alias("best"),
        F.count(F.lit(1)).alias("categories"),
    )
    return best.select(
        "customerid",
        F.col("best.category").alias("primary_category"),
        (-F.col("best.neg_units")).cast("long").alias("units"),
        F.col("categories").cast("long"),
    )


def primary_category(clean: DataFrame, prefix_length: int = 2) -> DataFrame:
    """Each customer's category with most units (ties: smallest category text),
    its units, and the number of distinct categories the customer bought."""
    return _primary_from_totals(_category_customer_totals(clean, prefix_length))


def cross_category_label(clean: DataFrame, customers: DataFrame, prefix_length: int = 2) -> DataFrame:
    """``converted`` = 1 when a customer's lines span two or more categories, else 0.

    Distinct (customer, category) pairs are deduplicated map-side, then counted
    per customer. Customers without lines get 0.
    """
    cats = clean.select("customerid", category_of("stockcode", prefix_length).alias("category")).distinct()
    spans = cats.groupBy("customerid").agg((F.count(F.lit(1)) >= 2).alias("multi"))
    return customers.select("customerid").join(spans, on="customerid", how="left").select(
        "customerid", F.coalesce(F.col("multi").cast("int"), F.lit(0)).alias("converted")
    )


def product_category_mix(clean: DataFrame, prefix_length: int = 2) -> DataFrame:
    """Per category: lines, units, revenue, distinct products and customers, and
    the customers whose primary category it is."""
    totals = _category_customer_totals(clean, prefix_length)
    per_cat = totals.groupBy("category").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    )
    products = (
        clean.select(category_of("stockcode", prefix_length).alias("category"), "stockcode")
        .distinct()
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    primary = (
        _primary_from_totals(totals)
        .groupBy(F.col("primary_category").alias("category"))
        .agg(F.count(F.lit(1)).alias("primary_customers"))
    )
    return (
        per_cat.join(products, on="category", how="left")
        .join(primary, on="category", how="left")
        .select(
            "category",
            "lines",
            "units",
            "revenue",
            F.col("products").cast("long"),
            F.col("customers").cast("long"),
            F.coalesce("primary_customers", F.lit(0)).cast("long").alias("primary_customers"),
        )
    )


def approx_category_mix(clean: DataFrame, prefix_length: int = 2, rsd: float = 0.01) -> DataFrame:
    """Exact lines, units and revenue with approximate distinct products and
    customers per category: a single partial-aggregated shuffle."""
    return clean.groupBy(category_of("stockcode", prefix_length).alias("category")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.approx_count_distinct("stockcode", rsd).cast("double").alias("products"),
        F.approx_count_distinct("customerid", rsd).cast("double").alias("customers"),
    )


def product_association_rules(clean: DataFrame, min_support: int = 20) -> DataFrame:
    """Association measures of frequent co-purchase pairs.

    For each pair of :func:`co_purchase_pairs` with n_ab invoices holding both,
    n_a and n_b invoices holding each product, and N invoices in all:
    support = n_ab / N, confidence_a_to_b = n_ab / n_a, confidence_b_to_a =
    n_ab / n_b and lift = n_ab * N / (n_a * n_b). Product invoice counts come
    from one partial-aggregated shuffle and are joined to the pairs by code;
    N is a scalar subquery.
    """
    items = basket_items(clean).where(F.col("invoiceno").isNotNull() & F.col("stockcode").isNotNull())
    total = items.agg(F.count_distinct("invoiceno").cast("double")).scalar()
    support = items.groupBy("stockcode").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = co_purchase_pairs(clean, min_support)
    a = support.select(F.col("stockcode").alias("stockcode_a"), F.col("n").alias("n_a"))
    b = support.select(F.col("stockcode").alias("stockcode_b"), F.col("n").alias("n_b"))
    joined = pairs.join(a, on="stockcode_a").join(b, on="stockcode_b")
    n_ab = F.col("co_purchase_count").cast("double")
    return joined.select(
        "stockcode_a",
        "stockcode_b",
        "co_purchase_count",
        (n_ab / total).alias("support"),
        (n_ab / F.col("n_a")).alias("confidence_a_to_b"),
        (n_ab / F.col("n_b")).alias("confidence_b_to_a"),
        (n_ab * total / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )
