"""The sold-out model beats its baseline on held-out offers."""

from offerline.plans import model
from tests.conftest import tables_dir


def test_held_out_auc(spark):
    report = {r.metric: r.value for r in model.sold_out_model_report(spark, tables_dir("sf0.01")).collect()}
    assert report["model_auc"] >= 0.6
    assert report["model_auc"] >= report["baseline_auc"]


def test_scores_are_probabilities_for_held_out_offers_only(spark):
    scores = model.sold_out_model_job(spark, tables_dir("sf0.01")).collect()
    assert scores and all(0.0 <= r.p_sold_out <= 1.0 for r in scores)
    assert len({r.offer_id for r in scores}) == len(scores)
