"""Sale lines: orders matched to their order lines and enriched with the buyer.

Order lines have no time of their own, so orders and lines are paired by
order id and by *arrival* time: within a tolerance (the buffered join), in the
same micro-batch bucket (the unbuffered join), or without a limit.  Each order
id and line id is unique after parsing, so the equi-join never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopstream.functions import age_band, age_years, matches_all_terms, utc_date

SALE_COLUMNS = ("order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt")
SALE_SCHEMA = ("order_detail_id string, order_id string, order_status string, create_time timestamp, user_id string, "
               "sku_id string, user_gender string, user_age int, user_level string, sku_price decimal(18,2), "
               "sku_name string, dt date")
SAME_BATCH_COLUMNS = ("order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                      "sku_price", "sku_name", "dt")
# What a sale line takes from the order, from its line and from the buyer.
ORDER_SIDE = ("order_status", "create_time", "user_id")
LINE_SIDE = ("order_id", "sku_id", "sku_name", "order_price")
BUYER_SIDE = ("gender", "user_level", "birthday")
# Seconds either side by which an order and its line may arrive apart.
TOLERANCE_SECONDS = 300
PAGE_SIZES = (10, 20, 50, 100)
PAGE_COLUMNS = ("order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age", "user_level",
                "sku_price", "sku_name", "dt")


def _order_side(orders: DataFrame) -> DataFrame:
    kept = [c for c in ("order_status", "create_time", "user_id") if c in orders.columns]
    return orders.select(F.col("id").alias("order_id"), *kept, F.col("arrival_ts").alias("order_arrival_ts"))


def _detail_side(details: DataFrame) -> DataFrame:
    kept = [c for c in ("sku_id", "sku_name", "order_price", "sku_num") if c in details.columns]
    side = details.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("d_order_id"), *kept,
                          F.col("arrival_ts").alias("detail_arrival_ts"))
    return side.withColumnRenamed("order_price", "sku_price")


def match_orders(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Full outer match by order id: ``order_id, order_detail_id, match_state,
    order_arrival_ts, detail_arrival_ts`` with state matched, order_only or detail_only."""
    o = _order_side(orders).select("order_id", "order_arrival_ts", F.lit(True).alias("has_order"))
    d = _detail_side(details).select("order_detail_id", "d_order_id", "detail_arrival_ts",
                                     F.lit(True).alias("has_detail"))
    # Null ids never match; they skip the join, which would send all of them to one task.
    keyed_o, keyed_d = o.where(F.col("order_id").isNotNull()), d.where(F.col("d_order_id").isNotNull())
    j = keyed_o.join(keyed_d, keyed_o["order_id"] == keyed_d["d_order_id"], "full_outer")
    state = (F.when(F.col("has_order") & F.col("has_detail"), F.lit("matched"))
             .when(F.col("has_order"), F.lit("order_only")).otherwise(F.lit("detail_only")))
    matched = j.select(
        F.when(F.col("has_order"), F.col("order_id")).otherwise(F.col("d_order_id")).alias("order_id"),
        "order_detail_id", state.alias("match_state"), "order_arrival_ts", "detail_arrival_ts")
    lone_orders = o.where(F.col("order_id").isNull()).select(
        "order_id", F.lit(None).cast("string").alias("order_detail_id"), F.lit("order_only").alias("match_state"),
        "order_arrival_ts", F.lit(None).cast("timestamp").alias("detail_arrival_ts"))
    lone_details = d.where(F.col("d_order_id").isNull()).select(
        F.col("d_order_id").alias("order_id"), "order_detail_id", F.lit("detail_only").alias("match_state"),
        F.lit(None).cast("timestamp").alias("order_arrival_ts"), "detail_arrival_ts")
    return matched.unionByName(lone_orders).unionByName(lone_details)


def pair_lines(orders: DataFrame, details: DataFrame, tolerance_seconds: int | None = None) -> DataFrame:
    """Inner pairs of orders and their lines; with ``tolerance_seconds`` only pairs whose
    arrival times are at most that far apart, inclusive.  Adds ``dt``, the order's date."""
    o, d = _order_side(orders), _detail_side(details)
    cond = o["order_id"] == d["d_order_id"]
    if tolerance_seconds is not None:
        gap = F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
        cond = cond & (d["detail_arrival_ts"] >= o["order_arrival_ts"] - gap) & \
            (d["detail_arrival_ts"] <= o["order_arrival_ts"] + gap)
    pairs = o.join(d, cond, "inner").drop("d_order_id")
    return pairs.withColumn("dt", utc_date("create_time"))


def pair_same_batch(orders: DataFrame, details: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Pairs whose two sides arrive in the same ``batch_seconds`` bucket (aligned to the epoch).

    The bucket is part of the equi-join key, so no range condition is needed.
    """
    width = batch_seconds * 1000
    o = _order_side(orders).withColumn("bucket", F.floor(F.unix_millis("order_arrival_ts") / F.lit(width)))
    d = _detail_side(details).withColumn("bucket", F.floor(F.unix_millis("detail_arrival_ts") / F.lit(width)))
    pairs = o.join(d, (o["order_id"] == d["d_order_id"]) & (o["bucket"] == d["bucket"]), "inner")
    pairs = pairs.drop(d["bucket"]).drop(o["bucket"]).drop("d_order_id")
    return pairs.withColumn("dt", utc_date("create_time"))


def enrich_users(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Add the buyer's ``user_gender``, ``user_level`` and ``user_age`` (whole 365-day
    years at the sale date) from the latest user version; lines without a user keep nulls.

    Lines without a user are dealt out by their own id, so they don't meet in one task.
    """
    dim = users.select(F.col("id").alias("_buyer"), F.col("gender").alias("user_gender"),
                       "user_level", "birthday")
    same = (F.coalesce("user_id", "order_detail_id") == F.col("_buyer")) & F.col("user_id").isNotNull()
    return lines.join(dim, same, "left").withColumn("user_age", age_years("birthday", "dt")).drop("birthday", "_buyer")


def sale_details(orders: DataFrame, details: DataFrame, users: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """Sale lines of orders and lines that arrived at most ``tolerance_seconds`` apart, with the buyer."""
    return enrich_users(pair_lines(orders, details, tolerance_seconds), users).select(*SALE_COLUMNS)


def next_arrivals(times: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``after, next_ts``: for each distinct time ``after``, the first arrival later than it, null if there is none.

    Times and arrivals meet minute by minute.  Where a minute has no later arrival, the
    first one of the next minute that has any is the answer; that needs a row per minute only.
    """
    minute = F.floor(F.unix_micros("at") / F.lit(60_000_000))
    points = (arrivals.select(F.col("arrival_ts").alias("at"), F.lit(True).alias("arrived"))
              .unionByName(times.select(F.col("after").alias("at"), F.lit(False).alias("arrived"))).distinct().withColumn("minute", minute))
    arrival = F.when(F.col("arrived"), F.col("at"))
    # At equal times arrivals come first, so that only later ones follow.
    later = Window.partitionBy("minute").orderBy("at", F.col("arrived").desc()).rowsBetween(1, Window.unboundedFollowing)
    minutes = points.groupBy("minute").agg(F.min(arrival).alias("first")).select(
        "minute", F.min("first").over(Window.orderBy("minute").rowsBetween(1, Window.unboundedFollowing)).alias("beyond"))
    found = points.withColumn("within", F.min(arrival).over(later)).where(~F.col("arrived"))
    return found.join(minutes, "minute").select(F.col("at").alias("after"), F.coalesce("within", "beyond").alias("next_ts"))


WAIT_COLUMNS = ("order_id", "order_detail_id", "match_state", "order_status", "create_time", "user_id", "sku_id",
                "sku_price", "sku_name", "dt", "first_arrival_ts", "released_ts", "wait_ms")


def match_waits(orders: DataFrame, details: DataFrame, arrivals: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """Pairs of orders and lines, orders and lines without a partner, and how long each waited.

    A pair is released when its later side arrives.  A side without a partner is released by
    the first arrival of anything (``arrivals``, column ``arrival_ts``) more than
    ``tolerance_seconds`` after its own; until then ``released_ts`` and ``wait_ms`` are null.
    Rows without an id are left out.
    """
    gap = F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    o, d = _order_side(orders.where("id is not null")), _detail_side(details.where("id is not null"))
    near = F.col("detail_arrival_ts").between(F.col("order_arrival_ts") - gap, F.col("order_arrival_ts") + gap)
    # A line has one order at most.  Lines without an order id are dealt out by their own id.
    lines = d.withColumn("_key", F.coalesce("d_order_id", F.concat(F.lit("line "), "order_detail_id")))
    sides = lines.join(o, (lines["_key"] == o["order_id"]) & F.col("d_order_id").isNotNull() & near, "left")
    paired = F.col("order_id").isNotNull()
    sides = sides.withColumn("match_state", F.when(paired, "matched").otherwise("detail_only"))
    lone = o.join(sides.where(paired).select(F.col("order_id").alias("_paired")).distinct(), F.col("order_id") == F.col("_paired"), "left_anti")
    rows = sides.withColumn("order_id", F.coalesce("order_id", "d_order_id")).drop("_key", "d_order_id").unionByName(
        lone.withColumn("match_state", F.lit("order_only")), allowMissingColumns=True)
    rows = rows.select("*", utc_date("create_time").alias("dt"), F.least("order_arrival_ts", "detail_arrival_ts").alias("first_arrival_ts"),
                       F.greatest("order_arrival_ts", "detail_arrival_ts").alias("last_arrival_ts"))
    pairs, waiting = rows.where("match_state = 'matched'"), rows.where("match_state <> 'matched'").withColumn("after", F.col("first_arrival_ts") + gap)
    released = waiting.join(next_arrivals(waiting.select("after"), arrivals), "after", "left").withColumn("released_ts", F.col("next_ts"))
    every = pairs.withColumn("released_ts", F.col("last_arrival_ts")).unionByName(released.drop("after", "next_ts"))
    wait = F.floor((F.unix_micros("released_ts") - F.unix_micros("first_arrival_ts")) / F.lit(1000)).cast("bigint")
    return every.withColumn("wait_ms", wait).select(*WAIT_COLUMNS)


def search_sales(sales: DataFrame, day, keyword: str = "") -> DataFrame:
    """Sale lines of ``day`` whose ``sku_name`` holds every term of ``keyword``, ignoring case."""
    return sales.where((F.col("dt") == F.lit(day)) & matches_all_terms("sku_name", keyword))


def _page(matches: DataFrame, offset: int, size: int) -> DataFrame:
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}, got {size}")
    if offset < 0:
        raise ValueError("offset must be 0 or more")
    return matches.orderBy("order_detail_id").offset(offset).limit(size)


def page_sales(matches: DataFrame, offset: int = 0, size: int = 20) -> DataFrame:
    """One page of matches ordered by ``order_detail_id``, with ``total``, the count of all matches.

    The page is a top-k over the matches; the total is a scalar subquery, so no
    row is joined to every other.
    """
    total = matches.agg(F.count(F.lit(1)))
    return _page(matches, offset, size).withColumn("total", total.scalar())


def sale_page(matches: DataFrame, offset: int = 0, size: int = 20) -> DataFrame:
    """All the sale page shows, in one row: ``total, age_options, gender_options, detail``.

    The options count the matches of all pages by age band and by gender; ``detail`` holds
    the lines of one page. Without matches the arrays are empty.
    """
    labels = {"age": age_band("user_age"), "gender": F.coalesce("user_gender", F.lit("unknown"))}
    named = matches.select(F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), name.alias("name"))
                                              for kind, name in labels.items()])))
    counts = named.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("value"))

    def options(kind: str):
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("name", "value")))).alias(f"{kind}_options")

    total = F.coalesce(F.sum(F.when(F.col("kind") == "age", F.col("value"))), F.lit(0)).alias("total")
    detail = _page(matches, offset, size).agg(F.sort_array(F.collect_list(F.struct(*PAGE_COLUMNS))))
    return counts.agg(total, options("age"), options("gender")).withColumn("detail", detail.scalar())


def shares_by(matches: DataFrame, label) -> DataFrame:
    """Count and share of matches per ``label`` (a Column aliased with the group name).

    The total is the sum over the few groups, so the matches are computed once.
    """
    grouped = matches.groupBy(label).agg(F.count(F.lit(1)).alias("lines"))
    return grouped.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy()))


def gender_shares(matches: DataFrame) -> DataFrame:
    """Shares by buyer gender as stored; no gender is ``unknown``."""
    return shares_by(matches, F.coalesce("user_gender", F.lit("unknown")).alias("user_gender"))


def age_band_shares(matches: DataFrame) -> DataFrame:
    """Shares by age band ``<20``, ``20-29``, ``>=30``, ``unknown``."""
    return shares_by(matches, age_band("user_age").alias("age_band"))


def user_sku_daily(lines: DataFrame) -> DataFrame:
    """Per sale date, buyer and SKU: units, distinct orders and amount."""
    return lines.groupBy("dt", "user_id", "sku_id").agg(
        F.sum("sku_num").cast("bigint").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.col("sku_price") * F.col("sku_num")).cast("decimal(28,2)").alias("order_amount"),
    )


def sku_funnel(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per SKU, the accounts that clicked it, then put it in the cart, then ordered it:
    ``sku_id, clicked, carted, ordered, buyers, conversion``.

    A cart or an order counts if it is later than the account's first click of the SKU.
    Both sources are reduced to a row per SKU and account in one aggregate.
    """
    none = F.lit(None).cast("timestamp")
    acts = events.where(F.col("evid").isin("clickItem", "addCart")).select(
        F.col("itemid").alias("sku_id"), F.col("uid").alias("account"),
        F.when(F.col("evid") == "clickItem", F.col("received_ts")).alias("click"),
        F.when(F.col("evid") == "addCart", F.col("received_ts")).alias("cart"), none.alias("bought"))
    sold = lines.select("sku_id", F.col("user_id").alias("account"), none.alias("click"), none.alias("cart"),
                        F.col("create_time").alias("bought"))
    pairs = acts.unionByName(sold).where("sku_id is not null and account is not null").groupBy("sku_id", "account").agg(
        F.min("click").alias("click"), F.max("cart").alias("cart"), F.max("bought").alias("bought"))
    steps = pairs.groupBy("sku_id").agg(
        F.count("click").alias("clicked"), F.count_if(F.col("cart") > F.col("click")).alias("carted"),
        F.count_if(F.col("bought") > F.col("click")).alias("ordered"), F.count("bought").alias("buyers"))
    return steps.where("clicked > 0 or buyers > 0").withColumn(
        "conversion", F.when(F.col("clicked") > 0, F.col("ordered") / F.col("clicked")))
