"""Every state that a deal went through, where the store keeps only the latest.

A version holds from the pull that first showed it until just before the pull that
showed the next one, so the state at any pull is found by one comparison of bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.operators import observations as ob
from offerline.operators.merge import DEAL_LAST_COLUMNS
from offerline.operators.ordered import previous_values
from offerline.sources.tables import Tables

VERSION_COLUMNS = ["source_offer_id", "from_run", "to_run", *DEAL_LAST_COLUMNS]


def deal_versions(rows: DataFrame, stored_deals: DataFrame) -> DataFrame:
    """(source_offer_id, from_run, to_run, state...) of each deal with an offer id.

    States are the stored deal (that with the smallest id), then the last of the deal
    ``rows`` of each pull. Equal neighbours are one version. ``from_run`` is NULL for the
    stored state and ``to_run`` for the latest one. Arrival order within a pull is that of
    ``observations.SEQ``; when the rows landed does not matter.
    """
    state = F.struct(*DEAL_LAST_COLUMNS)
    stored = stored_deals.filter("source_offer_id IS NOT NULL").groupBy("source_offer_id").agg(
        F.min_by(state, "id").alias("state")
    ).select("source_offer_id", F.lit(None).cast("bigint").alias("from_run"), "state")
    seen = rows.filter("source_offer_id IS NOT NULL").groupBy("source_offer_id", F.col("run_id").alias("from_run")).agg(
        F.max_by(state, ob.seq_struct()).alias("state")
    )
    # The stored state sorts before all pulls.
    states = stored.unionByName(seen).withColumn("nth", F.coalesce("from_run", F.lit(-1)))
    changed = previous_values(states, ["source_offer_id"], ["nth"], ["state"]).filter(
        ~F.col("has_prev") | ~F.col("state").eqNullSafe(F.col("prev_state"))
    ).select("source_offer_id", "from_run", "state", (-F.col("nth")).alias("last_first"))
    # In descending order the version before a row is the one that follows it.
    return previous_values(changed, ["source_offer_id"], ["last_first"], ["from_run"]).select(
        "source_offer_id", "from_run", F.col("prev_from_run").alias("to_run"), "state.*"
    )


def states_at(versions: DataFrame, asked: DataFrame) -> DataFrame:
    """The state of deals as of given pulls: ``asked`` (source_offer_id, run_id) with the state columns.

    Deals that were not known by then are left out.
    """
    v, a = versions.alias("v"), asked.alias("a")
    holds = F.expr("coalesce(v.from_run <= a.run_id, true) AND coalesce(a.run_id < v.to_run, true)")
    return a.join(v, (F.col("a.source_offer_id") == F.col("v.source_offer_id")) & holds).select(
        "a.*", *[F.col(f"v.{c}") for c in DEAL_LAST_COLUMNS]
    )


def deal_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the versions of all deals as a table, to look up what an offer cost at any pull."""
    t = Tables(spark, tables_dir)
    rows = ob.deal_rows(ob.accepted(sess.materialize(ob.build(t.feed_pages, t.offer_responses))))
    return sess.write_result(deal_versions(rows, t.stored_deals), "deal_versions")


def _deal_versions_sql() -> str:
    state = ", ".join(DEAL_LAST_COLUMNS)
    return f"""
WITH rows AS ({ob.DEAL_ROWS_SQL}), states AS (
    SELECT source_offer_id, CAST(NULL AS BIGINT) AS from_run, struct_pack({state}) AS state FROM stored_deals
    WHERE source_offer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_offer_id ORDER BY id) = 1
    UNION ALL
    SELECT source_offer_id, run_id, struct_pack({state}) FROM rows WHERE source_offer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_offer_id, run_id ORDER BY page DESC, pos DESC) = 1
), changed AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY source_offer_id ORDER BY from_run NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT source_offer_id, from_run, lead(from_run) OVER (PARTITION BY source_offer_id ORDER BY from_run NULLS FIRST) AS to_run,
       {", ".join(f"state.{c} AS {c}" for c in DEAL_LAST_COLUMNS)}
FROM changed
"""


# Reference SQL (DuckDB) for the deal versions.
DEAL_VERSIONS_SQL = _deal_versions_sql()
