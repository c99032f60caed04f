"""Award outcome model: which suppliers of a sourcing project are likely to win.

One example per (project, supplier) of the curated sourcing table; contact repeats
are collapsed first so a project with three contacts does not weigh three times.
Features are the supplier's status flags on the project (incumbent, preferred,
invited, participated), the project's size and type, how many suppliers compete in it
and how many projects the supplier takes part in. The label is ``Award_status``, learned
from invited suppliers of completed projects: elsewhere "not awarded" is no outcome.

Training is Spark MLlib logistic regression, distributed over partitions. Projects are
split by a hash of their id, so all suppliers of a project fall on the same side; the
held-out projects measure the model. Every (project, supplier) pair is scored, labelled
or not.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.session import materialize

FLAGS = ["Incumbent_status", "Preferred_status", "RFP_Invite_status", "Participated_status"]
HOLDOUT_PERCENT = 20


def award_examples(curated: DataFrame) -> DataFrame:
    """One row per (project, supplier) with features, label and holdout flag."""
    pairs = (curated.where(F.col("Supplier_Name").isNotNull())
             .groupBy("ProjectID", "Supplier_Name")
             .agg(*[F.max(c).alias(c) for c in FLAGS],
                  F.max("Award_status").alias("Award_status"),
                  F.max("Addressable_Spend_USD").alias("_addressable"),
                  F.max("Total_Spend_Project_USD").alias("_spend"),
                  F.max("Project_type").alias("Project_type"),
                  F.max("Project_status").alias("_status")))
    # Counts per project and per supplier are aggregated and joined back rather than
    # computed as windows, so a supplier in a large share of projects is combined
    # map-side instead of gathered on one task.
    competitors = pairs.groupBy("ProjectID").agg(F.count(F.lit(1)).alias("_competitors"))
    supplier_projects = pairs.groupBy("Supplier_Name").agg(F.count(F.lit(1)).alias("_projects"))
    pairs = pairs.join(competitors, "ProjectID").join(supplier_projects, "Supplier_Name")
    features = {f"{c}_known": F.col(c).isNotNull().cast("double") for c in FLAGS}
    features.update({f"{c}_value": F.coalesce(F.col(c), F.lit(0)).cast("double") for c in FLAGS})
    features.update({
        "log_addressable": F.log1p(F.greatest(F.coalesce(F.col("_addressable").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "log_spend": F.log1p(F.greatest(F.coalesce(F.col("_spend").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "log_competitors": F.log1p(F.col("_competitors").cast("double")),
        "log_supplier_projects": F.log1p(F.col("_projects").cast("double")),
        "Project_type": F.coalesce(F.col("Project_type"), F.lit("unknown")),
        "is_holdout": F.pmod(F.xxhash64("ProjectID"), F.lit(100)) < HOLDOUT_PERCENT,
        "label": F.col("Award_status").cast("double"),
        "is_decided": F.coalesce((F.col("RFP_Invite_status") == 1) & (F.col("_status") == "Completed"), F.lit(False)),
    })
    return pairs.withColumns(features)


def _pipeline() -> Pipeline:
    numeric = [f"{c}_known" for c in FLAGS] + [f"{c}_value" for c in FLAGS] + [
        "log_addressable", "log_spend", "log_competitors", "log_supplier_projects"]
    return Pipeline(stages=[
        StringIndexer(inputCol="Project_type", outputCol="_type_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="_type_index", outputCol="_type_vector", handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "_type_vector"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_award_model(examples: DataFrame) -> PipelineModel:
    """Fit on decided, labelled examples outside the holdout projects."""
    train = examples.where(~F.col("is_holdout") & F.col("is_decided") & F.col("label").isin(0.0, 1.0))
    return _pipeline().fit(train)


def score_awards(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Award probability for every example."""
    scored = model.transform(examples)
    return scored.select(
        "ProjectID", "Supplier_Name", F.col("Award_status").cast("long").alias("Award_status"),
        vector_to_array("probability")[1].alias("award_probability"),
        F.col("prediction").cast("long").alias("predicted_award"),
        "is_holdout")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on labelled holdout examples."""
    test = (scored.where(F.col("is_holdout") & F.col("Award_status").isin(0, 1))
            .select(F.col("Award_status").cast("double").alias("label"),
                    F.col("award_probability").alias("score")))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(test)


def award_outcome_model(curated: DataFrame) -> DataFrame:
    """Train on past sourcing rows and score each supplier of each project."""
    examples = materialize(award_examples(curated), "award-examples")  # read by every fitting pass
    return score_awards(fit_award_model(examples), examples)
