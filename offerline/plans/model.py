"""Sold-out prediction: which offers will sell out, from their first sighting.

Labels come from the offers' whole observed life (sold out when any
accepted sighting says so); features come only from each offer's first
accepted observation. Per crawler shard, offers first seen in the shard's
last four pulls are held out and scored by a logistic regression fitted on
the other offers. The baseline scores an offer by the training sold-out
rate of its first category label key.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerline import session as sess
from offerline.functions import label_key, normalize_timestamp
from offerline.operators import observations as ob
from offerline.plans.insights import deal_lifetimes
from offerline.sources.tables import Tables

HELD_OUT_RUNS = 4

FEATURES = [
    "list_price", "sale_price", "discount", "log_sale_price", "n_categories", "has_brand",
    "title_length", "listed_hours", "start_hour", "first_sold_out_flag", "category_rate",
]


def first_observations(acc: DataFrame) -> DataFrame:
    """Per offer: the columns of its first (smallest-seq) accepted observation."""
    cols = ["run_id", "observed_at", "list_price_exact", "sale_price_exact", "categories", "brand_name",
            "title", "start_date", "end_date", "is_sold_out"]
    return acc.filter(F.col("offer_id").isNotNull()).groupBy("offer_id").agg(
        F.min_by(F.struct(*cols), ob.seq_struct()).alias("f")
    ).select("offer_id", *[F.col("f")[c].alias(c) for c in cols])


def held_out_runs(feed_landings: DataFrame) -> DataFrame:
    """The last ``HELD_OUT_RUNS`` runs of every shard (run_id mod 1000)."""
    runs = feed_landings.select("run_id").distinct()
    latest = Window.partitionBy(F.col("run_id") % 1000).orderBy(F.col("run_id").desc())
    return runs.withColumn("_r", F.row_number().over(latest)).filter(
        F.col("_r") <= HELD_OUT_RUNS
    ).select(F.col("run_id").alias("first_run"), F.lit(True).alias("held_out"))


def offer_examples(acc: DataFrame, feed_landings: DataFrame) -> DataFrame:
    """One row per offer: split, label and raw features."""
    life = deal_lifetimes(acc).select(
        "offer_id", "first_run", F.col("first_sold_out_seen").isNotNull().cast("double").alias("label")
    )
    first = first_observations(acc)
    lp = F.col("list_price_exact").cast("double")
    sp = F.col("sale_price_exact").cast("double")
    start_ts = normalize_timestamp("start_date")
    end_ts = normalize_timestamp("end_date")
    features = first.select(
        "offer_id",
        label_key(F.get("categories", 0)).alias("first_label_key"),
        F.coalesce(lp, F.lit(0.0)).alias("list_price"),
        F.coalesce(sp, F.lit(0.0)).alias("sale_price"),
        F.when((lp > 0) & sp.isNotNull(), F.lit(1.0) - sp / lp).otherwise(F.lit(0.0)).alias("discount"),
        F.log1p(F.greatest(F.coalesce(sp, F.lit(0.0)), F.lit(0.0))).alias("log_sale_price"),
        F.coalesce(F.size("categories"), F.lit(0)).cast("double").alias("n_categories"),
        (F.coalesce(F.col("brand_name"), F.lit("")) != "").cast("double").alias("has_brand"),
        F.coalesce(F.length("title"), F.lit(0)).cast("double").alias("title_length"),
        F.coalesce((F.unix_seconds(end_ts) - F.unix_seconds(start_ts)) / 3600.0, F.lit(0.0)).alias("listed_hours"),
        F.coalesce(F.hour(start_ts), F.lit(0)).cast("double").alias("start_hour"),
        F.coalesce(F.col("is_sold_out"), F.lit(False)).cast("double").alias("first_sold_out_flag"),
    )
    return life.join(features, "offer_id").join(held_out_runs(feed_landings), "first_run", "left").withColumn(
        "held_out", F.coalesce("held_out", F.lit(False))
    )


def _with_category_rate(examples: DataFrame) -> DataFrame:
    train = examples.filter(~F.col("held_out"))
    overall = train.agg(F.avg("label")).first()[0]
    rates = train.groupBy("first_label_key").agg(F.avg("label").alias("_rate"))
    return (
        examples.join(rates, "first_label_key", "left")
        .withColumn("category_rate", F.coalesce("_rate", F.lit(float(overall or 0.0))))
        .drop("_rate")
    )


def fit_and_score(examples: DataFrame) -> DataFrame:
    """Held-out offers with ``p_sold_out`` and ``baseline`` scores."""
    staged = sess.materialize(_with_category_rate(examples))
    train = staged.filter(~F.col("held_out"))
    test = staged.filter(F.col("held_out"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    classes = train.select("label").distinct().count()
    if classes < 2:
        rate = train.agg(F.avg("label")).first()[0] or 0.0
        return test.select("offer_id", "label", F.lit(float(rate)).alias("p_sold_out"),
                           F.col("category_rate").alias("baseline"))
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "offer_id", "label", vector_to_array("probability")[1].alias("p_sold_out"),
        F.col("category_rate").alias("baseline"),
    )


def sold_out_scores(acc: DataFrame, feed_landings: DataFrame) -> DataFrame:
    return fit_and_score(offer_examples(acc, feed_landings))


def held_out_auc(scores: DataFrame) -> dict[str, float]:
    """ROC AUC of the model and of the category-rate baseline."""
    out = {}
    for name in ("p_sold_out", "baseline"):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=name, labelCol="label", metricName="areaUnderROC")
        out[name] = evaluator.evaluate(scores)
    return out


def sold_out_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold-out probability of every held-out offer. The held-out ROC AUC of
    the model and of the baseline is written beside it."""
    scores = _scores(spark, tables_dir)
    sess.write_result(auc_rows(scores), "sold_out_metrics")
    return scores.select("offer_id", "p_sold_out")


def sold_out_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ROC AUC of the model and of the baseline, as rows."""
    return auc_rows(_scores(spark, tables_dir))


def auc_rows(scores: DataFrame) -> DataFrame:
    """The metrics of ``held_out_auc`` as rows (metric, value)."""
    metrics = held_out_auc(scores)
    return scores.sparkSession.createDataFrame(
        [("model_auc", metrics["p_sold_out"]), ("baseline_auc", metrics["baseline"])], "metric string, value double"
    )


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    acc = ob.accepted(sess.materialize(ob.build(t.feed_pages, t.offer_responses)))
    return sess.materialize(sold_out_scores(acc, t.feed_pages))
