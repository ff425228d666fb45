"""Score a stream of feature rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlytics.models.regression import PolynomialModel, PolynomialRegression
from barlytics.sources.folders import is_complete, mark_complete
from barlytics.streaming.queries import create_checkpointed_writer


def score_scenarios(
    scenarios_df: DataFrame,
    report_df: DataFrame,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the price model's prediction for each streamed scenario to ``<target>/scores``, exactly once.

    The first run fits the model on ``report_df`` and saves it to ``<target>/model``. Every run scores with the saved
    model, so identical features get the same prediction across restarts.
    """
    model_path = f"{target}/model"
    if not is_complete(report_df.sparkSession, model_path):
        PolynomialRegression().fit(report_df).write().overwrite().save(model_path)
        mark_complete(report_df.sparkSession, model_path)
    scores_df = (
        PolynomialModel.load(model_path)
        .transform(scenarios_df)
        .select("scenario_id", "prediction")
    )
    return create_checkpointed_writer(scores_df, target, interval).start(
        f"{target}/scores", format="parquet"
    )


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    """Read the scores from all committed batches."""
    return spark.read.schema("scenario_id bigint, prediction double").parquet(
        f"{target}/scores"
    )
