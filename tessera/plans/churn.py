"""Account managers for incoming customers who are likely to leave."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.sampling import split_train_test
from tessera.plans.learning import CHURN_FEATURES
from tessera.session import fresh_folder
from tessera.sources.tables import read_table

SINCE = "2016-01-01T00:00:00Z"


def churn_inputs(accounts: DataFrame, *columns: str) -> DataFrame:
    """The id, the features as doubles with infinite ones null, and ``columns``."""
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c).cast("double"))
    return accounts.select("account_id", *[finite(c).alias(c) for c in CHURN_FEATURES], *columns)


def train_churn_model(past: DataFrame, folder: str, seed: int = 42, held_out: float = 0.2) -> str:
    """Fit a churn classifier on past customers, judge it on a held-out share, save both and return the model's path.

    Missing features take the mean of the customers that the model was fit on.
    ``folder/held-out`` has the area under the ROC curve of the held-out customers.
    """
    filled = [f"{c}_filled" for c in CHURN_FEATURES]
    pipeline = Pipeline(stages=[Imputer(inputCols=CHURN_FEATURES, outputCols=filled), VectorAssembler(inputCols=filled, outputCol="features"),
                                LogisticRegression(labelCol="churn")])
    split = split_train_test(churn_inputs(past, "churn").where(F.col("churn").isNotNull()), "account_id", held_out, seed)
    model = pipeline.fit(split.where(F.col("split") == "train"))
    judged = model.transform(split.where(F.col("split") == "test"))
    area = BinaryClassificationEvaluator(labelCol="churn").evaluate(judged)
    past.sparkSession.createDataFrame([(float(area),)], "area_under_roc double").write.parquet(f"{folder}/held-out")
    model.write().save(f"{folder}/model")
    return f"{folder}/model"


def assign_managers(incoming: DataFrame, model_path: str) -> DataFrame:
    """The chance of churn of every incoming customer by a saved model, and whether to assign a manager (above one half)."""
    scored = PipelineModel.load(model_path).transform(churn_inputs(incoming))
    return (scored.select("account_id", vector_to_array("probability")[1].alias("probability"))
            .withColumn("assign_manager", (F.col("probability") > 0.5).cast("int")))


def churn_manager_assignment_job(spark: SparkSession, data_dir: str, seed: int = 42, since: str = SINCE, folder: str | None = None) -> DataFrame:
    """Learn from the customers who joined before ``since``, then score the others, whose own churn is not read."""
    accounts = read_table(spark, data_dir, "churn_accounts")
    earlier = F.coalesce(F.col("onboard_date") < F.lit(since).cast("timestamp"), F.lit(False))
    return assign_managers(accounts.where(~earlier), train_churn_model(accounts.where(earlier), folder or fresh_folder(spark, "churn-model"), seed))
