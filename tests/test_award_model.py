"""The award model ranks held-out projects' winners above their losers."""

from pyspark.sql import functions as F

from procurelens import queries
from procurelens.plans.award_model import holdout_auc
from tests.conftest import tables_dir


def test_award_model_scores_every_pair_and_beats_chance(spark):
    root = tables_dir("sf0.01")
    scored = queries.award_outcome_model(spark, root)
    curated = queries.curate_sourcing(spark, root)
    pairs = curated.where("Supplier_Name IS NOT NULL").select("ProjectID", "Supplier_Name").distinct().count()
    assert scored.count() == pairs
    assert scored.where(F.col("award_probability").isNull()).count() == 0
    assert holdout_auc(scored) > 0.7


def test_award_model_on_odd_rows(spark):
    scored = queries.award_outcome_model(spark, tables_dir("odd"))
    assert scored.where((F.col("award_probability") < 0) | (F.col("award_probability") > 1)).count() == 0
    assert holdout_auc(scored) > 0.65
