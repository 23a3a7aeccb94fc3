"""Community detection on trade networks, to show where goods rejected by other markets are likely to be diverted."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lanescope.catalog import job
from lanescope.functions.keys import chapter
from lanescope.operators.networks import (
    Network,
    aggregate_cross_border_lanes,
    build_product_networks,
    map_networks,
)
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

# Smaller modularity gains are floating-point noise, and accepting them could prevent convergence.
_MIN_GAIN = 1e-15


def divide_network(network: Network) -> dict[str, np.ndarray]:
    """Detect communities by greedy modularity maximization, labeling each with its first country.

    Merge the pair of communities with the largest gain until no merge improves modularity (Clauset, Newman and Moore,
    2004), then reassign individual countries where that improves it further. Repeat both steps until convergence.
    """
    weights = network.values + network.values.T
    weights /= weights.sum()
    strength = weights.sum(axis=1)
    # Modularity is, up to a constant, the sum of this matrix over all pairs within a community.
    modularity_matrix = weights - np.outer(strength, strength)
    np.fill_diagonal(modularity_matrix, 0)
    labels = _merge_greedily(modularity_matrix, np.arange(len(modularity_matrix)))
    while _reassign_countries(modularity_matrix, labels):
        labels = _merge_greedily(modularity_matrix, labels)
    _, first_country_idx, community_idx = np.unique(
        labels, return_index=True, return_inverse=True
    )
    return {"community": network.countries[first_country_idx[community_idx]]}


def _merge_greedily(modularity_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, labels = np.unique(labels, return_inverse=True)
    membership = np.eye(labels.max() + 1)[labels]
    gains = membership.T @ modularity_matrix @ membership
    np.fill_diagonal(gains, -np.inf)
    while True:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        if gains[target, source] <= _MIN_GAIN:
            return labels
        labels[labels == source] = target
        gains[target, :] = gains[:, target] = gains[target] + gains[source]
        gains[source, :] = gains[:, source] = -np.inf


def _reassign_countries(modularity_matrix: np.ndarray, labels: np.ndarray) -> bool:
    """Move each country to the community with the highest gain, updating ``labels`` in place. Return True if any moved."""
    moved = False
    for country_idx, modularity_row in enumerate(modularity_matrix):
        gains = np.bincount(labels, weights=modularity_row, minlength=len(labels))
        if gains.max() > gains[labels[country_idx]] + _MIN_GAIN:
            labels[country_idx] = gains.argmax()
            moved = True
    return moved


def find_communities(flows_df: DataFrame) -> DataFrame:
    """Return each country's ``community`` in the undirected trade network of each product ``chapter``."""
    networks_df = build_product_networks(
        aggregate_cross_border_lanes(flows_df.withColumn("k", chapter("k")))
    )
    return map_networks(
        networks_df, divide_network, "community string"
    ).withColumnRenamed("k", "chapter")


@job
def trade_communities(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find groups of countries that trade mostly among themselves, per product chapter."""
    return find_communities(Screening.of(spark, data_dir).flows(year))
