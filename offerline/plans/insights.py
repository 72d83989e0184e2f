"""Insights over accepted observations and the stored deals.

"Latest observation of an offer" is always the largest ``seq`` among its
accepted observations, picked with ``max_by`` so that a hot key combines on
the map side. Steps that compare consecutive sightings use the range-
partitioned helpers in ``offerline.operators.ordered``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.functions import label_key, normalize_timestamp
from offerline.operators import observations as ob
from offerline.operators.ordered import fill_forward, lower_median, previous_values
from offerline.sources.tables import Tables

SECONDS_PER_HOUR = 3600.0


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000 * SECONDS_PER_HOUR)


def latest_per_offer(acc: DataFrame, cols: list[str]) -> DataFrame:
    """Per offer id: the listed columns of its largest-seq observation."""
    return (
        acc.filter(F.col("offer_id").isNotNull())
        .groupBy("offer_id")
        .agg(F.max_by(F.struct(*ob.SEQ, *cols), ob.seq_struct()).alias("_l"))
        .select("offer_id", *[F.col("_l")[c].alias(c) for c in [*ob.SEQ, *cols]])
    )


def deal_lifetimes(acc: DataFrame) -> DataFrame:
    """Observed life of each offer."""
    keyed = acc.filter(F.col("offer_id").isNotNull())
    per_offer = keyed.groupBy("offer_id").agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count_distinct("run_id").cast("int").alias("runs_seen"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.max_by(F.struct("start_date", "end_date"), ob.seq_struct()).alias("_dates"),
        F.min(F.when(F.col("is_sold_out"), F.col("observed_at"))).alias("first_sold_out_seen"),
    )
    start_ts = normalize_timestamp(F.col("_dates")["start_date"])
    end_ts = normalize_timestamp(F.col("_dates")["end_date"])
    return per_offer.select(
        "offer_id", "first_run", "last_run", "runs_seen", "first_seen", "last_seen",
        start_ts.alias("start_ts"), end_ts.alias("end_ts"), "first_sold_out_seen",
        _hours_between(end_ts, start_ts).alias("listed_hours"),
    )


def price_history(acc: DataFrame) -> DataFrame:
    """Each item's sale-price observations where the price changed."""
    rows = acc.select("source_item_id", *ob.SEQ, "offer_id", F.col("sale_price_exact").alias("sale_price"))
    with_prev = previous_values(rows, ["source_item_id"], ob.SEQ, ["sale_price"])
    return with_prev.filter(
        ~F.col("has_prev") | ~F.col("sale_price").eqNullSafe(F.col("prev_sale_price"))
    ).select(
        "source_item_id", *ob.SEQ, "offer_id", "sale_price",
        F.when(F.col("has_prev"), F.col("prev_sale_price")).alias("previous_sale_price"),
    )


def _offer_price_steps(acc: DataFrame) -> DataFrame:
    rows = acc.filter(F.col("offer_id").isNotNull()).select(
        "offer_id", *ob.SEQ, F.col("sale_price_exact").alias("new_price")
    )
    return previous_values(rows, ["offer_id"], ob.SEQ, ["new_price"]).withColumnRenamed(
        "prev_new_price", "old_price"
    )


def price_drops(acc: DataFrame) -> DataFrame:
    """Observations whose sale price fell since the offer's previous one."""
    steps = _offer_price_steps(acc).filter(
        F.col("has_prev") & F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
        & (F.col("new_price") < F.col("old_price"))
    )
    return steps.select(
        "offer_id", *ob.SEQ, "old_price", "new_price",
        ((F.col("old_price") - F.col("new_price")).cast("double") / F.col("old_price").cast("double")
         * F.lit(100.0)).alias("drop_pct"),
    )


def price_changes(acc: DataFrame) -> DataFrame:
    """Observations whose sale price differs from the offer's previous one
    (NULL compared as a value); the first observation gives no row."""
    steps = _offer_price_steps(acc).filter(
        F.col("has_prev") & ~F.col("new_price").eqNullSafe(F.col("old_price"))
    )
    return steps.select("offer_id", *ob.SEQ, "old_price", "new_price")


DEFAULT_AT = datetime(2026, 8, 15, 0, 0, 0)


def active_deals_at(deals: DataFrame, at: datetime = DEFAULT_AT) -> DataFrame:
    """Stored deals live at ``at`` (a UTC instant)."""
    instant = F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return deals.filter(
        (F.col("timestamp_inserted") <= instant) & (instant < F.col("timestamp_expires"))
        & ~F.coalesce(F.col("status").isin("expired", "invalid"), F.lit(False))
    ).select("id", "source_offer_id", "status", _hours_between(F.col("timestamp_expires"), instant).alias("hours_left"))


def expiring_soon(acc: DataFrame, window_hours: int = 24) -> DataFrame:
    """Latest sightings of live offers that end within the window."""
    latest = latest_per_offer(acc, ["observed_at", "is_sold_out", "end_date"])
    end_ts = normalize_timestamp("end_date")
    staged = latest.withColumn("end_ts", end_ts)
    limit = F.col("observed_at") + F.make_interval(hours=F.lit(window_hours))
    return staged.filter(
        ~F.coalesce(F.col("is_sold_out"), F.lit(False))
        & (F.col("observed_at") <= F.col("end_ts")) & (F.col("end_ts") < limit)
    ).select("offer_id", "run_id", "observed_at", "end_ts",
             _hours_between(F.col("end_ts"), F.col("observed_at")).alias("hours_left"))


def _sold_out_any(acc: DataFrame) -> DataFrame:
    return acc.filter(F.col("offer_id").isNotNull()).groupBy("offer_id").agg(
        F.max(F.coalesce(F.col("is_sold_out"), F.lit(False)).cast("int")).alias("_sold_any")
    )


def daily_new_deals(acc: DataFrame) -> DataFrame:
    """Offers per UTC start day, branded and sold-out counts."""
    latest = latest_per_offer(acc, ["start_date", "brand_name"])
    per_offer = latest.join(_sold_out_any(acc), "offer_id").select(
        F.to_date(normalize_timestamp("start_date")).alias("day"),
        (F.coalesce(F.col("brand_name"), F.lit("")) != "").cast("long").alias("_branded"),
        F.col("_sold_any").cast("long").alias("_sold"),
    )
    return per_offer.groupBy("day").agg(
        F.count(F.lit(1)).alias("offers"),
        F.sum("_branded").alias("branded"),
        F.sum("_sold").alias("sold_out"),
    )


def _offer_label_keys(latest: DataFrame) -> DataFrame:
    """Distinct (offer, label key) of each offer's latest categories."""
    return (
        latest.select("offer_id", F.explode("categories").alias("label"))
        .filter(F.col("label").isNotNull())
        .select("offer_id", "label").distinct()
        .withColumn("label_key", label_key("label"))
        .select("offer_id", "label_key").distinct()
    )


def discount_by_category(acc: DataFrame) -> DataFrame:
    """Discount statistics per category label over latest sightings."""
    latest = latest_per_offer(acc, ["categories", "list_price_exact", "sale_price_exact"])
    lp, sp = F.col("list_price_exact"), F.col("sale_price_exact")
    priced = latest.filter((lp > 0) & sp.isNotNull()).withColumn(
        "discount", F.lit(1.0) - sp.cast("double") / lp.cast("double")
    )
    keys = _offer_label_keys(priced).join(priced.select("offer_id", "discount"), "offer_id")
    return keys.groupBy("label_key").agg(
        F.count(F.lit(1)).alias("offers"),
        F.avg("discount").alias("avg_discount"),
        F.min("discount").alias("min_discount"),
        F.max("discount").alias("max_discount"),
    )


def brand_leaderboard(acc: DataFrame, top: int = 20) -> DataFrame:
    """The brands with the most distinct offers."""
    rows = ob.brand_rows(acc).join(acc.select(*ob.SEQ, "offer_id"), ob.SEQ).filter(
        F.col("offer_id").isNotNull()
    )
    spelling = rows.groupBy("brand_key").agg(F.max_by("brand", ob.seq_struct()).alias("label"))
    offers = rows.select("brand_key", "offer_id").distinct().join(_sold_out_any(acc), "offer_id")
    counts = offers.groupBy("brand_key").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("_sold_any").cast("long").alias("sold_out")
    )
    ranked = counts.join(spelling, "brand_key").orderBy(F.col("offers").desc(), F.col("brand_key")).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("offers").desc(), F.col("brand_key"))).cast("int").alias("rank"),
        "brand_key", "label", "offers", "sold_out",
    )


# Sketch precision: 2^14 registers give a relative standard error near 0.8%,
# and below a few thousand values the sketch keeps exact coupons.
HLL_LG_K = 14


def approx_distinct_items(acc: DataFrame) -> DataFrame:
    """Estimated distinct first-variant items per category label key.

    Each task builds mergeable HLL sketches, so a popular label never needs
    its items gathered in one place."""
    pairs = acc.select("source_item_id", F.explode("categories").alias("label")).filter(
        F.col("label").isNotNull() & F.col("source_item_id").isNotNull()
    ).withColumn("label_key", label_key("label"))
    return pairs.groupBy("label_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source_item_id", HLL_LG_K)).alias("items_estimate")
    ).select("label_key", F.col("items_estimate").cast("long"))


# Rank accuracy of percentile_approx: error at most 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10_000
# Accepted distance of a quantile's count from its rank: 1% of the group plus one.
RANK_TOLERANCE = 0.01


def approx_price_quantiles(acc: DataFrame) -> DataFrame:
    """Median and 90th percentile of latest sale prices per top category.

    ``percentile_approx`` gives each quantile from a mergeable sketch. When
    the value it returns is repeated, the number of prices at or below it
    can overshoot the quantile's rank by the size of the tie; the next lower
    price is then taken instead if its count is within the rank tolerance
    and the returned value's is not. The counts come from one more grouped
    pass, combined on the map side."""
    latest = latest_per_offer(acc.filter(F.col("sale_price_exact").isNotNull()),
                              ["categories", "sale_price_exact"])
    tops = _offer_label_keys(latest).select(
        "offer_id", F.split("label_key", "/", 2).getItem(0).alias("top_category")
    ).distinct()
    priced = tops.join(latest.select("offer_id", F.col("sale_price_exact").cast("double").alias("s")), "offer_id")
    sketch = priced.groupBy("top_category").agg(
        F.count(F.lit(1)).alias("offers"),
        F.percentile_approx("s", F.array(F.lit(0.5), F.lit(0.9)), QUANTILE_ACCURACY).alias("_q"),
    )
    counted = priced.join(sketch, "top_category").groupBy("top_category", "offers", "_q").agg(
        *[agg for i in (0, 1) for agg in (
            F.sum((F.col("s") < F.col("_q")[i]).cast("long")).alias(f"_lt{i}"),
            F.sum((F.col("s") <= F.col("_q")[i]).cast("long")).alias(f"_le{i}"),
            F.max(F.when(F.col("s") < F.col("_q")[i], F.col("s"))).alias(f"_below{i}"),
        )]
    )

    def pick(i: int, q: float) -> Column:
        target = F.col("offers") * F.lit(q)
        tolerance = F.col("offers") * F.lit(RANK_TOLERANCE) + F.lit(1.0)
        value_fits = F.abs(F.col(f"_le{i}") - target) <= tolerance
        below_fits = F.col(f"_below{i}").isNotNull() & (F.abs(F.col(f"_lt{i}") - target) <= tolerance)
        return F.when(~value_fits & below_fits, F.col(f"_below{i}")).otherwise(F.col("_q")[i])

    return counted.select("top_category", "offers", pick(0, 0.5).alias("p50"), pick(1, 0.9).alias("p90"))


SESSION_GAP_HOURS = 36


def listing_sessions(acc: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Each item's sightings split at gaps of more than ``gap_hours``."""
    order = ["observed_at", *ob.SEQ]
    rows = acc.filter(F.col("source_item_id").isNotNull()).select("source_item_id", *order, "offer_id")
    with_prev = previous_values(rows, ["source_item_id"], order, ["observed_at"])
    starts = with_prev.withColumn(
        "_start",
        F.when(
            ~F.col("has_prev")
            | (F.unix_micros("observed_at") - F.unix_micros("prev_observed_at") > gap_hours * 3_600_000_000),
            F.struct(*order),
        ),
    ).drop("prev_observed_at", "has_prev")
    labelled = fill_forward(starts, ["source_item_id"], order, "_start", "_session")
    sessions = labelled.groupBy("source_item_id", "_session").agg(
        F.min("observed_at").alias("session_start"),
        F.max("observed_at").alias("session_end"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("offer_id").alias("offers"),
    )
    numbered = sessions.withColumn(
        "session_no",
        F.row_number().over(Window.partitionBy("source_item_id").orderBy("_session")).cast("int"),
    )
    return numbered.select("source_item_id", "session_no", "session_start", "session_end", "observations", "offers")


def category_sell_through(acc: DataFrame) -> DataFrame:
    """Sold-out share and time to sell per category label key."""
    life = deal_lifetimes(acc).select("offer_id", "first_sold_out_seen", "start_ts")
    latest = latest_per_offer(acc, ["categories"])
    keys = _offer_label_keys(latest).join(life, "offer_id")
    hours = F.when(
        F.col("first_sold_out_seen").isNotNull() & F.col("start_ts").isNotNull(),
        _hours_between(F.col("first_sold_out_seen"), F.col("start_ts")),
    )
    staged = keys.withColumn("_h", hours)
    medians = lower_median(staged, ["label_key"], "_h", "median_hours_to_sell")
    return staged.groupBy("label_key").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("first_sold_out_seen").alias("sold_out"),
    ).join(medians, "label_key", "left").select(
        "label_key", "offers", "sold_out",
        (F.col("sold_out") / F.col("offers")).cast("double").alias("rate"),
        F.col("median_hours_to_sell").cast("double"),
    )


def attribute_mix(acc: DataFrame) -> DataFrame:
    """Attribute key/value pairs of latest first variants."""
    latest = latest_per_offer(acc, ["variant"])
    elems = latest.select("offer_id", F.explode(F.col("variant")["Attributes"]).alias("a")).select(
        "offer_id", F.col("a")["Key"].alias("attr_key"), F.col("a")["Value"].alias("attr_value")
    )
    return elems.groupBy("attr_key", "attr_value").agg(
        F.count_distinct("offer_id").alias("offers"), F.count(F.lit(1)).alias("elements")
    )


def shipping_exclusions(acc: DataFrame) -> DataFrame:
    """Offers excluding each state, plus offers excluding PO boxes."""
    latest = latest_per_offer(acc, ["shipping_methods"])
    methods = latest.select("offer_id", F.explode("shipping_methods").alias("m"))
    states = (
        methods.select("offer_id", F.explode(F.col("m")["ExcludedStates"]).alias("state"))
        .filter(F.col("state").isNotNull())
        .groupBy("state").agg(F.count_distinct("offer_id").alias("offers"))
    )
    po_box = methods.filter(F.col("m")["ExcludePOBox"]).agg(
        F.count_distinct("offer_id").alias("offers")
    ).select(F.lit(None).cast("string").alias("state"), "offers")
    return states.unionByName(po_box)


def offer_recurrence(acc: DataFrame, deals: DataFrame, items: DataFrame) -> DataFrame:
    """Items offered under two or more offers, observed or stored."""
    observed = acc.filter(F.col("offer_id").isNotNull() & F.col("source_item_id").isNotNull()).groupBy(
        "source_item_id", "offer_id"
    ).agg(F.min_by("start_date", ob.seq_struct()).alias("_raw"))
    observed = observed.select(
        "source_item_id", "offer_id", F.lit(True).alias("_obs"), normalize_timestamp("_raw").alias("_start")
    )
    stored = (
        deals.filter(F.col("source_offer_id").isNotNull())
        .join(items.select(F.col("id").alias("id_items"), "source_item_id"), "id_items")
        .filter(F.col("source_item_id").isNotNull())
        .select("source_item_id", F.col("source_offer_id").alias("offer_id"),
                F.lit(False).alias("_obs"), F.col("timestamp_inserted").alias("_start"))
    )
    both = observed.unionByName(stored)
    per_offer = both.groupBy("source_item_id", "offer_id").agg(
        F.max(F.col("_obs").cast("int")).alias("_obs"),
        F.min("_start").alias("_first"), F.max("_start").alias("_last"),
    )
    return per_offer.groupBy("source_item_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.sum("_obs").cast("long").alias("observed_offers"),
        F.min("_first").alias("first_start"),
        F.max("_last").alias("last_start"),
    ).filter(F.col("offers") >= 2)


def top_discounts(acc: DataFrame, top: int = 20) -> DataFrame:
    """The deepest discounts of each pull."""
    lp, sp = F.col("list_price_exact"), F.col("sale_price_exact")
    priced = acc.filter((lp > 0) & sp.isNotNull() & F.col("offer_id").isNotNull())
    per_run_offer = priced.groupBy("run_id", "offer_id").agg(
        F.max_by(F.struct("title", "list_price_exact", "sale_price_exact"), ob.seq_struct()).alias("_l")
    ).select(
        "run_id", "offer_id", F.col("_l")["title"].alias("title"),
        F.col("_l")["list_price_exact"].alias("list_price"),
        F.col("_l")["sale_price_exact"].alias("sale_price"),
    ).withColumn(
        "discount_pct",
        (F.lit(1.0) - F.col("sale_price").cast("double") / F.col("list_price").cast("double")) * F.lit(100.0),
    )
    rank = Window.partitionBy("run_id").orderBy(F.col("discount_pct").desc(), F.col("offer_id"))
    return per_run_offer.withColumn("rank", F.row_number().over(rank).cast("int")).filter(
        F.col("rank") <= top
    ).select("run_id", "rank", "offer_id", "title", "list_price", "sale_price", "discount_pct")


# Lower bounds of the sale-price bands; the last band is open-ended.
PRICE_BANDS = [0, 10, 25, 50, 100, 250, 1000]


def price_bands(acc: DataFrame) -> DataFrame:
    """Offers and sold-out offers per band of latest sale price."""
    latest = latest_per_offer(acc, ["sale_price_exact", "is_sold_out"])
    s = F.col("sale_price_exact")
    band = F.lit(None).cast("int")
    for low in PRICE_BANDS:
        band = F.when(s >= low, F.lit(low)).otherwise(band)
    return latest.select(band.alias("band_low"), F.coalesce("is_sold_out", F.lit(False)).cast("long").alias("_s")).groupBy(
        "band_low"
    ).agg(F.count(F.lit(1)).alias("offers"), F.sum("_s").alias("sold_out"))


# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def title_terms_of(titles: DataFrame) -> DataFrame:
    """(offer_id, term) per term occurrence of each title."""
    found = titles.select(
        "offer_id", F.explode(F.regexp_extract_all("title", F.lit(TERM_PATTERN), 0)).alias("term")
    )
    return found.select("offer_id", F.lower("term").alias("term"))


def title_terms(acc: DataFrame) -> DataFrame:
    """Offers and occurrences per title term of latest titles."""
    latest = latest_per_offer(acc, ["title"])
    occurrences = title_terms_of(latest)
    per_offer = occurrences.groupBy("term", "offer_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_offer.groupBy("term").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("_n").cast("long").alias("occurrences")
    )


def price_anomalies(acc: DataFrame) -> DataFrame:
    """Accepted observations with missing, zero, inverted or implausible prices."""
    lp, sp = F.col("list_price_exact"), F.col("sale_price_exact")
    reasons = F.array(
        F.when(lp.isNull(), F.lit("no_list")),
        F.when(lp == 0, F.lit("zero_list")),
        F.when(sp.isNull(), F.lit("no_sale")),
        F.when((lp > 0) & (sp > lp), F.lit("sale_above_list")),
        F.when((lp > 0) & (sp < lp / 10), F.lit("deep_discount")),
    )
    return acc.select(
        *ob.SEQ, "offer_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        lp.alias("list_price"), sp.alias("sale_price"),
    )


def brand_price_index(acc: DataFrame) -> DataFrame:
    """Per brand label key and UTC day of sighting: live offers seen and the
    lower median of their discounts (each offer's latest sighting that day),
    for brand price-trend charts. The median is exact and computed without
    gathering a brand's offers in one task."""
    lp, sp = F.col("list_price_exact"), F.col("sale_price_exact")
    live = acc.filter(
        (F.coalesce(F.col("brand_name"), F.lit("")) != "") & F.col("offer_id").isNotNull()
        & (lp > 0) & sp.isNotNull() & ~F.coalesce(F.col("is_sold_out"), F.lit(False))
    ).withColumn("day", F.to_date("observed_at")).withColumn("brand_key", label_key("brand_name"))
    per_offer = live.groupBy("brand_key", "day", "offer_id").agg(
        F.max_by(F.struct(lp.alias("l"), sp.alias("s")), ob.seq_struct()).alias("p")
    ).select(
        "brand_key", "day", "offer_id",
        (F.lit(1.0) - F.col("p.s").cast("double") / F.col("p.l").cast("double")).alias("discount"),
    )
    medians = lower_median(per_offer, ["brand_key", "day"], "discount", "median_discount")
    counts = per_offer.groupBy("brand_key", "day").agg(F.count(F.lit(1)).alias("offers"))
    return counts.join(medians, ["brand_key", "day"]).select("brand_key", "day", "offers", "median_discount")


STALE_AS_OF = datetime(2026, 9, 1, 0, 0, 0)
STALE_DAYS = 30


def stale_items(deals: DataFrame, items: DataFrame, as_of: datetime = STALE_AS_OF,
                days: int = STALE_DAYS) -> DataFrame:
    """Stored items whose latest deal expired more than ``days`` days before
    ``as_of`` (UTC), with their deal count, as candidates for archiving.
    Items with a deal of unknown expiry are kept, as they may still run."""
    instant = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    per_item = deals.filter(F.col("id_items").isNotNull()).groupBy("id_items").agg(
        F.max("timestamp_expires").alias("last_expires"),
        F.count(F.lit(1)).alias("deals"),
        F.count("timestamp_expires").alias("_known"),
    )
    stale = per_item.filter(
        (F.col("_known") == F.col("deals"))
        & (F.col("last_expires") < instant - F.make_interval(days=F.lit(days)))
    )
    return items.select("id", "source_item_id").join(
        stale.withColumnRenamed("id_items", "id"), "id"
    ).select("id", "source_item_id", "last_expires", "deals")


def _acc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted observations, parsed once and written below the checkpoint
    folder, since most insights read them from several branches."""
    t = Tables(spark, tables_dir)
    return ob.accepted(sess.materialize(ob.build(t.feed_pages, t.offer_responses)))


def deal_lifetimes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed life of each offer (tables read from ``tables_dir``)."""
    return deal_lifetimes(_acc(spark, tables_dir))


def price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's sale-price observations where the price changed (tables read from ``tables_dir``)."""
    return price_history(_acc(spark, tables_dir))


def price_drops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose sale price fell since the offer's previous one (tables read from ``tables_dir``)."""
    return price_drops(_acc(spark, tables_dir))


def active_deals_at_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored deals live at ``at`` (a UTC instant) (tables read from ``tables_dir``)."""
    return active_deals_at(Tables(spark, tables_dir).stored_deals)


def expiring_soon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest sightings of live offers that end within the window (tables read from ``tables_dir``)."""
    return expiring_soon(_acc(spark, tables_dir))


def daily_new_deals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per UTC start day, branded and sold-out counts (tables read from ``tables_dir``)."""
    return daily_new_deals(_acc(spark, tables_dir))


def discount_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount statistics per category label over latest sightings (tables read from ``tables_dir``)."""
    return discount_by_category(_acc(spark, tables_dir))


def brand_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brands with the most distinct offers (tables read from ``tables_dir``)."""
    return brand_leaderboard(_acc(spark, tables_dir))


def approx_distinct_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct first-variant items per category label key (tables read from ``tables_dir``)."""
    return approx_distinct_items(_acc(spark, tables_dir))


def approx_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of latest sale prices per top category (tables read from ``tables_dir``)."""
    return approx_price_quantiles(_acc(spark, tables_dir))


def listing_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's sightings split at gaps of more than ``gap_hours`` (tables read from ``tables_dir``)."""
    return listing_sessions(_acc(spark, tables_dir))


def category_sell_through_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold-out share and time to sell per category label key (tables read from ``tables_dir``)."""
    return category_sell_through(_acc(spark, tables_dir))


def attribute_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute key/value pairs of latest first variants (tables read from ``tables_dir``)."""
    return attribute_mix(_acc(spark, tables_dir))


def shipping_exclusions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers excluding each state, plus offers excluding PO boxes (tables read from ``tables_dir``)."""
    return shipping_exclusions(_acc(spark, tables_dir))


def offer_recurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items offered under two or more offers, observed or stored (tables read from ``tables_dir``)."""
    t = Tables(spark, tables_dir)
    return offer_recurrence(_acc(spark, tables_dir), t.stored_deals, t.stored_items)


def top_discounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deepest discounts of each pull (tables read from ``tables_dir``)."""
    return top_discounts(_acc(spark, tables_dir))


def price_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and sold-out offers per band of latest sale price (tables read from ``tables_dir``)."""
    return price_bands(_acc(spark, tables_dir))


def price_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted observations with missing, zero, inverted or implausible prices (tables read from ``tables_dir``)."""
    return price_anomalies(_acc(spark, tables_dir))


def brand_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand label key and UTC day of sighting: live offers seen and the (tables read from ``tables_dir``)."""
    return brand_price_index(_acc(spark, tables_dir))


def stale_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored items whose latest deal expired more than ``days`` days before (tables read from ``tables_dir``)."""
    t = Tables(spark, tables_dir)
    return stale_items(t.stored_deals, t.stored_items)


def title_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and occurrences per title term of latest titles (tables read from ``tables_dir``)."""
    return title_terms(_acc(spark, tables_dir))


ACTIVE_DEALS_AT_SQL = """
SELECT id, source_offer_id, status,
       (epoch_us(timestamp_expires) - epoch_us(TIMESTAMPTZ '2026-08-15 00:00:00+00')) / 3600000000.0 AS hours_left
FROM stored_deals
WHERE timestamp_inserted <= TIMESTAMPTZ '2026-08-15 00:00:00+00'
  AND TIMESTAMPTZ '2026-08-15 00:00:00+00' < timestamp_expires
  AND coalesce(status NOT IN ('expired', 'invalid'), TRUE)
"""


def _insight_sql():
    from offerline.operators.observations import accepted_sql

    acc = f"""acc AS (
    SELECT *, CAST(e_full->>'$.Items[0].ListPrice' AS DECIMAL(18,6)) AS l,
              CAST(e_full->>'$.Items[0].SalePrice' AS DECIMAL(18,6)) AS s
    FROM ({accepted_sql()})
)"""
    latest = """latest AS (
    SELECT offer_id, arg_max(struct_pack(run_id, page, pos, observed_at, is_sold_out, end_date, start_date,
                                         brand_name, title, categories, l, s, e_full),
                             (run_id, page, pos)) AS o
    FROM acc WHERE offer_id IS NOT NULL GROUP BY offer_id
)"""
    price_history = f"""
WITH {acc}, ordered AS (
    SELECT item_id AS source_item_id, run_id, page, pos, offer_id, s AS sale_price,
           lag(s) OVER (PARTITION BY item_id ORDER BY run_id, page, pos) AS previous_sale_price,
           row_number() OVER (PARTITION BY item_id ORDER BY run_id, page, pos) AS n
    FROM acc
)
SELECT source_item_id, run_id, page, pos, offer_id, sale_price,
       CASE WHEN n > 1 THEN previous_sale_price END AS previous_sale_price
FROM ordered WHERE n = 1 OR sale_price IS DISTINCT FROM previous_sale_price
"""
    price_drops = f"""
WITH {acc}, ordered AS (
    SELECT offer_id, run_id, page, pos, s AS new_price,
           lag(s) OVER (PARTITION BY offer_id ORDER BY run_id, page, pos) AS old_price
    FROM acc WHERE offer_id IS NOT NULL
)
SELECT offer_id, run_id, page, pos, old_price, new_price,
       CAST(old_price - new_price AS DOUBLE) / CAST(old_price AS DOUBLE) * 100.0 AS drop_pct
FROM ordered WHERE new_price < old_price
"""
    price_bands = f"""
WITH {acc}, {latest}
SELECT CASE WHEN o.s >= 1000 THEN 1000 WHEN o.s >= 250 THEN 250 WHEN o.s >= 100 THEN 100
            WHEN o.s >= 50 THEN 50 WHEN o.s >= 25 THEN 25 WHEN o.s >= 10 THEN 10
            WHEN o.s >= 0 THEN 0 END AS band_low,
       count(*) AS offers, sum(CASE WHEN coalesce(o.is_sold_out, FALSE) THEN 1 ELSE 0 END) AS sold_out
FROM latest GROUP BY 1
"""
    deal_lifetimes = f"""
WITH {acc}, per_offer AS (
    SELECT offer_id, min(run_id) AS first_run, max(run_id) AS last_run,
           CAST(count(DISTINCT run_id) AS INTEGER) AS runs_seen,
           min(observed_at) AS first_seen, max(observed_at) AS last_seen,
           arg_max(struct_pack(start_date, end_date), (run_id, page, pos)) AS d,
           min(CASE WHEN is_sold_out THEN observed_at END) AS first_sold_out_seen
    FROM acc WHERE offer_id IS NOT NULL GROUP BY offer_id
), parsed AS (
    SELECT *, {{start}} AS start_ts, {{end}} AS end_ts FROM per_offer
)
SELECT offer_id, first_run, last_run, runs_seen, first_seen, last_seen, start_ts, end_ts,
       first_sold_out_seen, (epoch_us(end_ts) - epoch_us(start_ts)) / 3600000000.0 AS listed_hours
FROM parsed
"""
    from offerline.operators.observations import _iso_timestamp_sql

    deal_lifetimes = deal_lifetimes.replace("{start}", _iso_timestamp_sql("d.start_date")).replace(
        "{end}", _iso_timestamp_sql("d.end_date"))
    listing_sessions = f"""
WITH {acc}, ordered AS (
    SELECT item_id, observed_at, run_id, page, pos, offer_id,
           lag(observed_at) OVER (PARTITION BY item_id ORDER BY observed_at, run_id, page, pos) AS prev
    FROM acc WHERE item_id IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN prev IS NULL OR epoch_us(observed_at) - epoch_us(prev) > 36 * 3600000000 THEN 1 ELSE 0 END AS start
    FROM ordered
), numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY item_id ORDER BY observed_at, run_id, page, pos
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM flagged
)
SELECT item_id AS source_item_id, CAST(session_no AS INTEGER) AS session_no,
       min(observed_at) AS session_start, max(observed_at) AS session_end,
       count(*) AS observations, count(DISTINCT offer_id) AS offers
FROM numbered GROUP BY 1, 2
"""
    category_sell_through = f"""
WITH {acc}, {latest}, life AS (
    SELECT offer_id, min(CASE WHEN is_sold_out THEN observed_at END) AS sold,
           arg_max(start_date, (run_id, page, pos)) AS start_raw
    FROM acc WHERE offer_id IS NOT NULL GROUP BY offer_id
), keys AS (
    SELECT DISTINCT l.offer_id, lower(strip_accents(rtrim(c.label, ' '))) AS label_key
    FROM latest l, (SELECT unnest(l.o.categories) AS label) c WHERE c.label IS NOT NULL
), joined AS (
    SELECT k.label_key, life.sold, {_iso_timestamp_sql("life.start_raw")} AS start_ts
    FROM keys k JOIN life USING (offer_id)
)
SELECT label_key, count(*) AS offers, count(sold) AS sold_out,
       CAST(count(sold) AS DOUBLE) / count(*) AS rate,
       quantile_disc((epoch_us(sold) - epoch_us(start_ts)) / 3600000000.0, 0.5)
           FILTER (WHERE sold IS NOT NULL AND start_ts IS NOT NULL) AS median_hours_to_sell
FROM joined GROUP BY label_key
"""
    brand_leaderboard = f"""
WITH {acc}, rows AS (
    SELECT run_id, page, pos, offer_id, brand_name AS brand,
           lower(strip_accents(rtrim(brand_name, ' '))) AS brand_key
    FROM acc WHERE brand_name <> '' AND offer_id IS NOT NULL
), sold AS (
    SELECT offer_id, max(CASE WHEN coalesce(is_sold_out, FALSE) THEN 1 ELSE 0 END) AS s
    FROM acc WHERE offer_id IS NOT NULL GROUP BY offer_id
), counts AS (
    SELECT brand_key, count(*) AS offers, sum(s) AS sold_out
    FROM (SELECT DISTINCT brand_key, offer_id FROM rows) JOIN sold USING (offer_id) GROUP BY brand_key
), labels AS (SELECT brand_key, arg_max(brand, (run_id, page, pos)) AS label FROM rows GROUP BY brand_key)
SELECT CAST(row_number() OVER (ORDER BY offers DESC, brand_key) AS INTEGER) AS rank, brand_key, label,
       offers, CAST(sold_out AS BIGINT) AS sold_out
FROM counts JOIN labels USING (brand_key)
ORDER BY offers DESC, brand_key LIMIT 20
"""
    title_terms = f"""
WITH {acc}, {latest}, terms AS (
    SELECT offer_id, unnest(regexp_extract_all(lower(o.title), '[\\p{{L}}\\p{{N}}]+')) AS term FROM latest
)
SELECT term, count(DISTINCT offer_id) AS offers, count(*) AS occurrences FROM terms GROUP BY term
"""
    return (price_history, price_drops, price_bands, deal_lifetimes, listing_sessions,
            category_sell_through, brand_leaderboard, title_terms)


# Reference SQL (DuckDB) for insights over accepted observations.
(PRICE_HISTORY_SQL, PRICE_DROPS_SQL, PRICE_BANDS_SQL, DEAL_LIFETIMES_SQL, LISTING_SESSIONS_SQL,
 CATEGORY_SELL_THROUGH_SQL, BRAND_LEADERBOARD_SQL, TITLE_TERMS_SQL) = _insight_sql()


def _more_insight_sql():
    from offerline.operators.observations import _iso_timestamp_sql, accepted_sql

    acc = f"""acc AS (
    SELECT *, CAST(e_full->>'$.Items[0].ListPrice' AS DECIMAL(18,6)) AS l,
              CAST(e_full->>'$.Items[0].SalePrice' AS DECIMAL(18,6)) AS s
    FROM ({accepted_sql()})
)"""
    latest = """latest AS (
    SELECT offer_id, arg_max(struct_pack(run_id, page, pos, observed_at, is_sold_out, end_date, start_date,
                                         brand_name, title, categories, l, s, e_full),
                             (run_id, page, pos)) AS o
    FROM acc WHERE offer_id IS NOT NULL GROUP BY offer_id
)"""
    expiring = f"""
WITH {acc}, {latest}, staged AS (
    SELECT offer_id, o.run_id AS run_id, o.observed_at AS observed_at, o.is_sold_out AS sold,
           {_iso_timestamp_sql("o.end_date")} AS end_ts
    FROM latest
)
SELECT offer_id, run_id, observed_at, end_ts,
       (epoch_us(end_ts) - epoch_us(observed_at)) / 3600000000.0 AS hours_left
FROM staged
WHERE NOT coalesce(sold, FALSE) AND observed_at <= end_ts AND end_ts < observed_at + INTERVAL 24 HOUR
"""
    daily = f"""
WITH {acc}, {latest}, sold AS (
    SELECT offer_id, max(CASE WHEN coalesce(is_sold_out, FALSE) THEN 1 ELSE 0 END) AS s
    FROM acc WHERE offer_id IS NOT NULL GROUP BY offer_id
)
SELECT CAST(({_iso_timestamp_sql("o.start_date")}) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS offers,
       sum(CASE WHEN coalesce(o.brand_name, '') <> '' THEN 1 ELSE 0 END) AS branded, sum(sold.s) AS sold_out
FROM latest JOIN sold USING (offer_id) GROUP BY 1
"""
    top = f"""
WITH {acc}, per AS (
    SELECT run_id, offer_id, arg_max(struct_pack(title, l, s), (run_id, page, pos)) AS o
    FROM acc WHERE l > 0 AND s IS NOT NULL AND offer_id IS NOT NULL GROUP BY run_id, offer_id
), ranked AS (
    SELECT run_id, offer_id, o.title AS title, o.l AS list_price, o.s AS sale_price,
           (1.0 - CAST(o.s AS DOUBLE) / CAST(o.l AS DOUBLE)) * 100.0 AS discount_pct
    FROM per
)
SELECT run_id, CAST(rank AS INTEGER) AS rank, offer_id, title, list_price, sale_price, discount_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY discount_pct DESC, offer_id) AS rank FROM ranked
) WHERE rank <= 20
"""
    attributes = f"""
WITH {acc}, {latest}, elems AS (
    SELECT offer_id, unnest(from_json(o.e_full->'$.Items[0].Attributes', '[{{"Key":"VARCHAR","Value":"VARCHAR"}}]')) AS a
    FROM latest
)
SELECT a.Key AS attr_key, a.Value AS attr_value, count(DISTINCT offer_id) AS offers, count(*) AS elements
FROM elems GROUP BY 1, 2
"""
    shipping = f"""
WITH {acc}, {latest}, methods AS (
    SELECT offer_id, unnest(from_json(o.e_full->'ShippingMethods',
                                      '[{{"ExcludePOBox":"BOOLEAN","ExcludedStates":["VARCHAR"]}}]')) AS m
    FROM latest
), states AS (SELECT offer_id, unnest(m.ExcludedStates) AS state FROM methods)
SELECT state, count(DISTINCT offer_id) AS offers FROM states WHERE state IS NOT NULL GROUP BY state
UNION ALL
SELECT NULL, count(DISTINCT offer_id) FROM methods WHERE m.ExcludePOBox
"""
    discount = f"""
WITH {acc}, {latest}, priced AS (
    SELECT offer_id, o.categories AS categories, 1.0 - CAST(o.s AS DOUBLE) / CAST(o.l AS DOUBLE) AS discount
    FROM latest WHERE o.l > 0 AND o.s IS NOT NULL
), keys AS (
    SELECT DISTINCT offer_id, discount, lower(strip_accents(rtrim(label, ' '))) AS label_key
    FROM (SELECT offer_id, discount, unnest(categories) AS label FROM priced) WHERE label IS NOT NULL
)
SELECT label_key, count(*) AS offers, avg(discount) AS avg_discount, min(discount) AS min_discount,
       max(discount) AS max_discount
FROM keys GROUP BY label_key
"""
    anomalies = f"""
WITH {acc}, reasons AS (
    SELECT run_id, page, pos, offer_id, l AS list_price, s AS sale_price,
           [CASE WHEN l IS NULL THEN 'no_list' END, CASE WHEN l = 0 THEN 'zero_list' END,
            CASE WHEN s IS NULL THEN 'no_sale' END, CASE WHEN l > 0 AND s > l THEN 'sale_above_list' END,
            CASE WHEN l > 0 AND s < l / 10 THEN 'deep_discount' END] AS rs
    FROM acc
)
SELECT run_id, page, pos, offer_id, reason, list_price, sale_price
FROM (SELECT *, unnest(rs) AS reason FROM reasons) WHERE reason IS NOT NULL
"""
    return expiring, daily, top, attributes, shipping, discount, anomalies


(EXPIRING_SOON_SQL, DAILY_NEW_DEALS_SQL, TOP_DISCOUNTS_SQL, ATTRIBUTE_MIX_SQL, SHIPPING_EXCLUSIONS_SQL,
 DISCOUNT_BY_CATEGORY_SQL, PRICE_ANOMALIES_SQL) = _more_insight_sql()


def _recurrence_sql():
    from offerline.operators.observations import _iso_timestamp_sql, accepted_sql

    return f"""
WITH observed AS (
    SELECT item_id AS source_item_id, offer_id, TRUE AS obs,
           {_iso_timestamp_sql("arg_min(start_date, (run_id, page, pos))")} AS start_ts
    FROM ({accepted_sql()}) WHERE offer_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2
), stored AS (
    SELECT i.source_item_id, d.source_offer_id AS offer_id, FALSE AS obs, d.timestamp_inserted AS start_ts
    FROM stored_deals d JOIN stored_items i ON i.id = d.id_items
    WHERE d.source_offer_id IS NOT NULL AND i.source_item_id IS NOT NULL
), per_offer AS (
    SELECT source_item_id, offer_id, bool_or(obs) AS obs, min(start_ts) AS first_ts, max(start_ts) AS last_ts
    FROM (SELECT * FROM observed UNION ALL SELECT * FROM stored) GROUP BY 1, 2
)
SELECT source_item_id, count(*) AS offers, count(*) FILTER (WHERE obs) AS observed_offers,
       min(first_ts) AS first_start, max(last_ts) AS last_start
FROM per_offer GROUP BY 1 HAVING count(*) >= 2
"""


OFFER_RECURRENCE_SQL = _recurrence_sql()


def _brand_index_sql() -> str:
    from offerline.operators.observations import accepted_sql

    return f"""
WITH acc AS (
    SELECT *, CAST(e_full->>'$.Items[0].ListPrice' AS DECIMAL(18,6)) AS l,
              CAST(e_full->>'$.Items[0].SalePrice' AS DECIMAL(18,6)) AS s
    FROM ({accepted_sql()})
), live AS (
    SELECT lower(strip_accents(rtrim(brand_name, ' '))) AS brand_key,
           CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, offer_id, run_id, page, pos, l, s
    FROM acc WHERE coalesce(brand_name, '') <> '' AND offer_id IS NOT NULL AND l > 0 AND s IS NOT NULL
               AND NOT coalesce(is_sold_out, FALSE)
), per_offer AS (
    SELECT brand_key, day, offer_id,
           1.0 - CAST(arg_max(s, (run_id, page, pos)) AS DOUBLE) / CAST(arg_max(l, (run_id, page, pos)) AS DOUBLE)
               AS discount
    FROM live GROUP BY 1, 2, 3
)
SELECT brand_key, day, count(*) AS offers, quantile_disc(discount, 0.5) AS median_discount
FROM per_offer GROUP BY 1, 2
"""


# Reference SQL (DuckDB) for the brand price index.
BRAND_PRICE_INDEX_SQL = _brand_index_sql()


# Reference SQL (DuckDB) for stale items.
STALE_ITEMS_SQL = """
WITH per_item AS (
    SELECT id_items, max(timestamp_expires) AS last_expires, count(*) AS deals,
           count(timestamp_expires) AS known
    FROM stored_deals WHERE id_items IS NOT NULL GROUP BY id_items
)
SELECT i.id, i.source_item_id, p.last_expires, p.deals
FROM stored_items i JOIN per_item p ON p.id_items = i.id
WHERE p.known = p.deals AND p.last_expires < TIMESTAMPTZ '2026-09-01 00:00:00+00' - INTERVAL 30 DAY
"""
