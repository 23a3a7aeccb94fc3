"""Trace re-exports of listed goods through third countries, which screening by direct exporter does not detect."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, posexplode

from lanescope.catalog import job
from lanescope.functions.measures import VALUE_COLUMN, total
from lanescope.operators.blocs import filter_importers
from lanescope.operators.materialize import materialize
from lanescope.operators.networks import (
    Network,
    aggregate_cross_border_lanes,
    build_product_networks,
    map_networks,
)
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

PROPAGATION_STEPS = 10
PAGERANK_STEPS = 20
PAGERANK_DAMPING = 0.85


def trace_single_hub_reexports(
    flagged_lanes_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Estimate the value that reaches members from listed origins via one hub that is not listed for the product.

    A hub's exports of a product are allocated to each origin in proportion to that origin's share of the hub's
    throughput, defined as the greater of its imports and its exports.
    """
    lanes_df = materialize(flagged_lanes_df)
    endpoints_df = lanes_df.select(
        "k",
        VALUE_COLUMN,
        posexplode(array("exporter_iso3", "importer_iso3")).alias("end", "hub_iso3"),
    )
    throughput = greatest(total(where=col("end") == 0), total(where=col("end") == 1))
    hubs_df = endpoints_df.groupBy("k", "hub_iso3").agg(throughput.alias("throughput"))
    inbound_df = (
        lanes_df.filter("at_risk")
        .withColumnsRenamed(
            {"exporter_iso3": "origin_iso3", "importer_iso3": "hub_iso3"}
        )
        .join(hubs_df, ["k", "hub_iso3"])
        .select(
            "k",
            "hub_iso3",
            "origin_iso3",
            (col(VALUE_COLUMN) / col("throughput")).alias("share"),
        )
    )
    outbound_df = filter_importers(
        lanes_df.filter(~col("at_risk")), members_df
    ).withColumnRenamed("exporter_iso3", "hub_iso3")
    routes_df = inbound_df.join(outbound_df, ["k", "hub_iso3"]).filter(
        col("importer_iso3") != col("origin_iso3")
    )
    return routes_df.groupBy("importer_iso3", "hub_iso3", "origin_iso3").agg(
        count("*").alias("product_count"),
        F.sum(col("share") * col(VALUE_COLUMN)).alias("indirect_value_usd"),
    )


def propagate_shares(network: Network) -> dict[str, np.ndarray]:
    """Estimate the share of each country's supply that comes from listed origins, using a fixed number of iterations."""
    throughput = np.maximum(network.values.sum(axis=0), network.values.sum(axis=1))
    supply_weights = network.values / throughput
    risk_shares = network.listed.astype(float)
    for _ in range(PROPAGATION_STEPS):
        risk_shares = np.where(network.listed, 1.0, risk_shares @ supply_weights)
    return {"listed": network.listed, "risk_share": np.minimum(risk_shares, 1.0)}


def count_hops(network: Network) -> dict[str, np.ndarray]:
    """Find each country's hop count (-1 if unreachable) and nearest listed exporter by BFS. Ties go to the lowest index."""
    adjacency = network.values > 0
    num_countries = len(adjacency)
    frontier = network.listed & adjacency.any(axis=1)
    hops = np.where(frontier, 0, -1).astype(np.int32)
    nearest_origin = np.arange(num_countries)
    while frontier.any():
        candidate_origin = np.where(
            adjacency[frontier], nearest_origin[frontier, None], num_countries
        ).min(axis=0)
        frontier = (candidate_origin < num_countries) & (hops < 0)
        hops[frontier] = hops.max() + 1
        nearest_origin[frontier] = candidate_origin[frontier]
    return {"hops": hops, "nearest_origin_iso3": network.countries[nearest_origin]}


def rank_hubs(network: Network) -> dict[str, np.ndarray]:
    """Compute PageRank weighted by lane value. Dangling nodes (no exports) distribute their score uniformly."""
    uniform_prob = 1 / len(network.countries)
    exports = network.values.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        network.values,
        exports,
        out=np.full_like(network.values, uniform_prob),
        where=exports > 0,
    )
    scores = np.full(len(network.countries), uniform_prob)
    for _ in range(PAGERANK_STEPS):
        scores = (1 - PAGERANK_DAMPING) * uniform_prob + PAGERANK_DAMPING * (
            scores @ transition_matrix
        )
    return {"hub_score": scores}


def _load_networks_with_listed_origin(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    """Load the networks in which a listed origin exports. Products with no rule are dropped before the first shuffle."""
    screening = Screening.of(spark, data_dir)
    lanes_df = aggregate_cross_border_lanes(
        screening.index.of_listed_products(screening.flows(year))
    )
    return build_product_networks(lanes_df, screening.index).filter("has_source")


@job
def indirect_exposure(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate the value of listed goods that reach members through one unlisted transit country."""
    screening = Screening.of(spark, data_dir)
    return trace_single_hub_reexports(
        screening.index.flag(aggregate_cross_border_lanes(screening.flows(year))),
        screening.members,
    )


@job
def propagated_risk_share(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate the share of each country's supply of a product that comes from listed origins, including re-exports."""
    screening = Screening.of(spark, data_dir)
    networks_df = build_product_networks(
        aggregate_cross_border_lanes(screening.flows(year)), screening.index
    )
    return map_networks(
        networks_df, propagate_shares, "listed boolean, risk_share double"
    )


@job
def reexport_hops(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the hops from the nearest listed origin to each reachable country, per product."""
    networks_df = _load_networks_with_listed_origin(spark, data_dir, year)
    return map_networks(
        networks_df, count_hops, "hops int, nearest_origin_iso3 string"
    ).filter(col("hops") >= 0)


@job
def trade_hub_rank(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Score countries by PageRank in each at-risk product's trade network, to show where to focus controls."""
    networks_df = _load_networks_with_listed_origin(spark, data_dir, year)
    return map_networks(networks_df, rank_hubs, "hub_score double")
