"""Resumable fine-tuning of a stored network.

The job folder contains ``progress``, with checkpoints of the weights, optimizer state and losses, and ``network``, with
the final weights of the latest run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.models.lstm import Learner
from barlytics.models.training import WindowSet, full_gradient
from barlytics.sources.folders import (
    list_complete_subfolders,
    write_with_success_marker,
)
from barlytics.sources.networks import (
    learner_from_row,
    learner_to_df,
    network_from_row,
    network_to_df,
    get_latest_network_row,
)
from barlytics.workspace import materialize, create_small_df

LOSSES_SCHEMA = "update_no int, n_windows bigint, loss double"


def fine_tune(
    windows: WindowSet,
    networks: DataFrame,
    folder: str,
    num_updates: int,
    save_every: int = 5,
) -> DataFrame:
    """Fine-tune the latest network in ``networks`` for a total of ``num_updates`` full-batch Adam steps.

    Resumes from the latest checkpoint in ``folder``, if any, with the same result as an uninterrupted run.
    Returns the loss history, starting at update 0.
    """
    spark = networks.sparkSession
    if checkpoints := list_complete_subfolders(spark, f"{folder}/progress", "*"):
        row = spark.read.parquet(f"{folder}/progress/{checkpoints[-1]}").first()
        network_id = row.network_id
        learner = learner_from_row(row)
        losses = row.losses
    else:
        row = get_latest_network_row(networks)
        network_id = row.network_id + 1
        learner = Learner.start(network_from_row(row))
        losses = []

    lazy_shards = windows.shards()
    shards = lazy_shards._replace(rows=materialize(lazy_shards.rows))
    while learner.updates < num_updates:
        loss, gradient = full_gradient(shards, learner.network)
        losses.append(loss)
        learner.update(gradient)
        if learner.updates % save_every == 0 or learner.updates == num_updates:
            checkpoint_df = learner_to_df(spark, learner, network_id).withColumn(
                "losses", F.lit(losses)
            )
            write_with_success_marker(
                checkpoint_df, f"{folder}/progress/{learner.updates:09d}"
            )

    network_to_df(spark, learner.network, network_id).write.parquet(
        f"{folder}/network", mode="overwrite"
    )
    loss_history = enumerate([*losses, full_gradient(shards, learner.network)[0]])
    return create_small_df(
        spark,
        [(update_no, windows.size, loss) for update_no, loss in loss_history],
        LOSSES_SCHEMA,
    )
