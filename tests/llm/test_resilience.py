"""Test the corpus operators under data skew and task failures. All rows are synthetic."""

from pyspark.sql import functions as F

from barlytics.llm.lm_scoring import score_documents
from barlytics.llm.skew import aggregate_by_key
from barlytics.session import session_settings
from tests.llm.support import make_documents_df, random_text
from tests.support import (
    LOW_THRESHOLD_SETTINGS,
    assert_rows,
    fail_first_task_attempts,
    get_executed_plan,
)


def test_hot_key_triggers_skew_join_when_joined_to_aggregate(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "xxhash64(id) AS value"
    )
    with session_settings(spark, LOW_THRESHOLD_SETTINGS):
        assert "skew=true" in get_executed_plan(
            skewed_df.join(
                aggregate_by_key(skewed_df, ["key"], F.min("value").alias("least")),
                "key",
            )
        )


def test_task_retries_do_not_double_count(spark):
    docs_df = make_documents_df(
        spark, [(n, random_text(50, n % 7)) for n in range(30)]
    ).select("doc_id", "text")
    is_training = F.col("doc_id") % 5 != 0
    retried_df = score_documents(
        fail_first_task_attempts(docs_df.repartition(3)), is_training, block_bytes=1000
    )
    assert_rows(retried_df, score_documents(docs_df, is_training).collect())
