"""Serialization of LSTM networks to and from DataFrame rows.

Each row has a ``network_id`` (higher is newer) and one row-major ``array<double>`` per weight matrix. A network
trained on fixed-length windows also stores its ``window_length``, which limits how many input values it reads.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barlytics.models.lstm import Learner, Network, weight_shapes
from barlytics.workspace import create_small_df

NETWORK_SCHEMA = ", ".join(
    ["network_id bigint", *(f"{name} array<double>" for name in weight_shapes())]
)
LEARNER_SCHEMA = f"""{NETWORK_SCHEMA}, window_length int,
    first_moment array<double>, second_moment array<double>, updates bigint"""


def network_from_row(row: Row) -> Network:
    """Deserialize a network from a stored row, inferring the number of hidden units from the array sizes."""
    units = len(row.lstm1_bias) // 4
    for name, shape in weight_shapes(units).items():
        if len(row[name]) != math.prod(shape):
            raise ValueError(
                f"{name} of network {row.network_id} has {len(row[name])} values, not {math.prod(shape)}"
            )
    return Network(
        np.concat([row[name] for name in weight_shapes(units)]),
        units,
        getattr(row, "window_length", None),
    )


def learner_from_row(row: Row) -> Learner:
    """Deserialize the network and optimiser state from a row produced by ``learner_to_df``."""
    network = network_from_row(row)
    state = np.vstack([network.weights, row.first_moment, row.second_moment])
    return Learner(state, network.units, network.window_length, row.updates)


def get_latest_network_row(networks: DataFrame) -> Row:
    """Return the row with the highest ``network_id``."""
    if (row := networks.orderBy(F.desc("network_id")).first()) is None:
        raise LookupError("There is no stored network")
    return row


def get_latest_network(networks: DataFrame) -> Network:
    """Return the network with the highest ``network_id``."""
    return network_from_row(get_latest_network_row(networks))


def iter_networks(networks: DataFrame) -> Iterator[tuple[int, Network]]:
    """Iterate over ``(network_id, network)`` pairs, fetching one partition at a time."""
    return (
        (row.network_id, network_from_row(row)) for row in networks.toLocalIterator()
    )


def _flatten_weights(network: Network) -> list[np.ndarray]:
    return [matrix.ravel() for matrix in network.matrices.values()]


def network_to_df(spark: SparkSession, network: Network, network_id: int) -> DataFrame:
    """Serialize a network to a single-row DataFrame."""
    df = create_small_df(
        spark, [(network_id, *_flatten_weights(network))], NETWORK_SCHEMA
    )
    return (
        df.withColumn("window_length", F.lit(network.window_length))
        if network.window_length
        else df
    )


def learner_to_df(spark: SparkSession, learner: Learner, network_id: int) -> DataFrame:
    """Serialize a network and its optimiser state to a single-row DataFrame so that training can resume."""
    row = (
        network_id,
        *_flatten_weights(learner.network),
        learner.window_length,
        *learner.state[1:],
        learner.updates,
    )
    return create_small_df(spark, [row], LEARNER_SCHEMA)
