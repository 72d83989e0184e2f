"""Current prices set against what the same item cost before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators import observations as ob
from offerline.operators.ordered import totals_before
from offerline.sources.tables import Tables


def lowest_prices(rows: DataFrame, stored_deals: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Each live offer's price beside the lowest and mean price its item had in other offers before.

    ``rows`` are deal rows. An offer counts as last observed. Earlier prices are those of
    the item's rows with a smaller sequence, and of all stored deals of the item. An item
    may hold a large part of all rows: its history is totalled slice by slice, never in
    one task.

    The totals cover all offers, so the offer's own rows have to be taken out again. For
    sums that is a subtraction. For the lowest price a second total runs along: at each
    row of another offer than the one that holds the lowest price so far, the higher of
    the two prices. Its minimum is the lowest price of all offers but the holder.
    """
    items = stored_items.filter("source_item_id IS NOT NULL").select(F.col("id").alias("id_items"), "source_item_id")
    deals = stored_deals.select("id", "source_offer_id", "id_items", "price_discounted").join(items, "id_items")
    columns = ["source_item_id", "source_offer_id", "price_discounted"]
    # Stored deals come before all observations, in any fixed order.
    history = sess.materialize(
        rows.filter("source_item_id IS NOT NULL").select(F.lit(0).cast("bigint").alias("stored_id"), *ob.SEQ, *columns, "status")
        .union(deals.select("id", *[F.lit(-1)] * 3, *columns, F.lit("stored")))
    ).withColumn("observed", F.col("status") != "stored")
    latest = history.filter("observed AND source_offer_id IS NOT NULL").groupBy("source_offer_id").agg(
        F.max(ob.seq_struct()).alias("last_seq")
    )
    price = F.col("price_discounted")
    own = history.filter(price.isNotNull()).groupBy("source_item_id", "source_offer_id").agg(
        F.sum(price).alias("own_sum"), F.count("*").alias("own_n")
    )
    order = ["observed", *ob.SEQ, "stored_id"]
    priced = history.withColumn("held", F.when(price.isNotNull(), F.struct("price_discounted", "source_offer_id"))).withColumn(
        "one", F.when(price.isNotNull(), 1).otherwise(0)
    )
    first = totals_before(priced, ["source_item_id"], order, {
        "sum_before": ("sum", "price_discounted"), "n_before": ("sum", "one"), "low": ("min", "held"),
    })
    other = ~F.col("low.source_offer_id").eqNullSafe(F.col("source_offer_id"))
    beaten = F.when(other & price.isNotNull(), F.greatest(price, F.col("low.price_discounted")))
    second = totals_before(first.withColumn("beaten", F.when(F.col("low").isNotNull(), beaten)), ["source_item_id"], order, {
        "second_low": ("min", "beaten"),
    })
    current = second.filter("observed AND status = 'live' AND price_discounted IS NOT NULL").withColumn("seq", ob.seq_struct()).join(
        latest.withColumnRenamed("last_seq", "seq"), ["source_offer_id", "seq"]
    ).join(own, ["source_item_id", "source_offer_id"])
    lowest = F.when(other, F.col("low.price_discounted")).otherwise(F.col("second_low"))
    # The offer's own rows include the current one, which is not among the rows before it.
    n = F.col("n_before") - F.col("own_n") + 1
    total = F.col("sum_before") - F.col("own_sum") + price
    return current.select(
        "source_offer_id", "source_item_id", price.alias("price"), lowest.cast("decimal(10,0)").alias("lowest_before"),
        F.when(n > 0, total.cast("double") / n).alias("average_before"),
    ).withColumn("is_lowest", F.col("price") <= F.col("lowest_before"))


def lowest_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which live offers are true lows, and by how much others are not."""
    t = Tables(spark, tables_dir)
    rows = ob.deal_rows(ob.accepted(sess.materialize(ob.build(t.feed_pages, t.offer_responses))))
    return lowest_prices(rows, t.stored_deals, t.stored_items)


def _lowest_prices_sql() -> str:
    return f"""
WITH rows AS ({ob.DEAL_ROWS_SQL}), latest AS (
    SELECT * FROM rows WHERE source_offer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_offer_id ORDER BY run_id DESC, page DESC, pos DESC) = 1
), history AS (
    SELECT source_item_id, source_offer_id, price_discounted, run_id, page, pos FROM rows
    UNION ALL
    SELECT i.source_item_id, d.source_offer_id, d.price_discounted, 0, 0, 0
    FROM stored_deals d JOIN stored_items i ON i.id = d.id_items
)
SELECT l.source_offer_id, l.source_item_id, l.price_discounted AS price, min(h.price_discounted) AS lowest_before,
       avg(h.price_discounted) AS average_before, l.price_discounted <= min(h.price_discounted) AS is_lowest
FROM latest l LEFT JOIN history h ON h.source_item_id = l.source_item_id AND h.source_offer_id IS DISTINCT FROM l.source_offer_id
     AND (h.run_id, h.page, h.pos) < (l.run_id, l.page, l.pos)
WHERE l.status = 'live' AND l.price_discounted IS NOT NULL
GROUP BY l.source_offer_id, l.source_item_id, l.price_discounted
"""


# Reference SQL (DuckDB) for the price comparison, by joining each offer with its item's history.
LOWEST_PRICES_SQL = _lowest_prices_sql()
