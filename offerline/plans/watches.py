"""Shoppers' price watches matched against current offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline.functions import label_key
from offerline.functions.times import normalize_timestamp
from offerline.operators import observations as ob
from offerline.operators.ordered import fill_forward, previous_values
from offerline.sources.tables import Tables


def _with_parents(key: str) -> F.Column:
    """A category's label key and everything before each of its slashes."""
    parts = F.split(key, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def watched_offers(offers: DataFrame, rules: DataFrame, shown: list[str]) -> DataFrame:
    """Each watch rule with the ``shown`` columns of every row of ``offers`` that it matches.

    A brand rule matches offers of that brand; a category rule matches the category and all
    below it. Labels compare by label key, and rules or offers with nulls match nothing.
    """
    shown = [*shown, "sale_price_exact"]
    brands = offers.filter("brand_name != ''").select(*shown, F.lit("brand").alias("kind"), label_key("brand_name").alias("key"))
    labels = offers.select(*shown, F.explode("categories").alias("label")).select(*shown, label_key("label").alias("key"))
    categories = labels.filter("key IS NOT NULL").select(
        *shown, F.lit("category").alias("kind"), F.explode(_with_parents("key")).alias("key")
    ).distinct()
    watched = rules.select(F.col("id").alias("rule_id"), "id_users", "kind", "price_ceiling", label_key("label").alias("key"))
    return brands.unionByName(categories).join(watched, ["kind", "key"]).filter("sale_price_exact <= price_ceiling")


def price_alert_matches(acc: DataFrame, rules: DataFrame) -> DataFrame:
    """Each watch rule with every offer at or below its price ceiling, as last observed."""
    seen = ["sale_price_exact", "brand_name", "categories", "is_sold_out"]
    offers = acc.filter("offer_id IS NOT NULL").groupBy("offer_id").agg(
        F.max_by(F.struct(*seen), ob.seq_struct()).alias("o")
    ).select("offer_id", "o.*").filter("sale_price_exact IS NOT NULL")
    return watched_offers(offers, rules, ["offer_id", "is_sold_out"]).select(
        "rule_id", "id_users", "offer_id", F.col("sale_price_exact").cast("decimal(18,6)").alias("sale_price"), "price_ceiling",
        F.when(F.col("is_sold_out"), "sold out").otherwise("live").alias("status"),
    )


def shopper_notifications(acc: DataFrame, rules: DataFrame) -> DataFrame:
    """What to tell each shopper about the offers that their watches found.

    A shopper follows an offer from the first observation that is not sold out and matches one
    of their rules: the ``deal recommendation``. Each later change of its price or status is a
    ``deal update``, and the first observation from then on, not sold out, that the offer
    outlives by less than a day is its ``upcoming expiration``. Order is that of arrival.
    """
    price = F.col("sale_price_exact").cast("decimal(18,6)").alias("sale_price")
    offers = acc.filter("offer_id IS NOT NULL").withColumn("seq", ob.seq_struct())
    on_sale = ~F.coalesce("is_sold_out", F.lit(False))
    followed = watched_offers(offers.filter(on_sale), rules, ["offer_id", "seq"]).groupBy("id_users", "offer_id").agg(
        F.min(F.struct("seq", price)).alias("said")
    ).select("id_users", "offer_id", F.col("said.seq").alias("since"), "said")
    states = offers.select("offer_id", *ob.SEQ, ob.deal_status(F.col("is_sold_out")).alias("state"), price)
    updates = previous_values(states, ["offer_id"], ob.SEQ, ["state", "sale_price"]).filter(
        "has_prev AND NOT (state <=> prev_state AND sale_price <=> prev_sale_price)"
    ).select("offer_id", F.struct(ob.seq_struct().alias("seq"), "sale_price").alias("said"))
    ends = normalize_timestamp("end_date")
    ending = on_sale & (F.col("observed_at") <= ends) & (ends < F.col("observed_at") + F.expr("INTERVAL 24 HOURS"))
    # In descending order, the last ending seen up to a row is the first one from it on.
    backwards = [F.negative(F.col(c)).alias(f"back_{c}") for c in ob.SEQ]
    next_ending = fill_forward(
        offers.select("offer_id", F.col("seq").alias("since"), *backwards, F.when(ending, F.struct("seq", price)).alias("ending")),
        ["offer_id"], [f"back_{c}" for c in ob.SEQ], "ending", "said",
    ).filter("said IS NOT NULL").select("offer_id", "since", "said")
    parts = {
        "deal recommendation": followed,
        "deal update": followed.drop("said").join(updates, "offer_id").filter("said.seq > since"),
        "upcoming expiration": followed.drop("said").join(next_ending, ["offer_id", "since"]),
    }
    found = [rows.select("id_users", "offer_id", F.lit(kind).alias("type"), "said.seq.*", "said.sale_price") for kind, rows in parts.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def price_alert_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom to notify of which offer: matches of all saved price watches."""
    t = Tables(spark, tables_dir)
    return price_alert_matches(ob.accepted(ob.build(t.feed_pages, t.offer_responses)), t.watch_rules)
