"""Run an iterative algorithm on many small trade networks in parallel.

After flows are aggregated into lanes, the network for a product or chapter has at most one lane per exporter-importer
pair, regardless of the number of flows. Each network therefore fits in a small adjacency matrix. A single shuffle
distributes the networks across the cluster, whereas iterating with joins would shuffle every lane on every iteration.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_list, lit, struct

from lanescope.functions.measures import VALUE_COLUMN
from lanescope.operators.matching import RuleIndex, aggregate_lanes


class Network(NamedTuple):
    """A trade network with countries as nodes and lanes as weighted edges.

    Attributes:
        countries: The sorted ISO3 codes.
        values: Adjacency matrix of lane values, indexed by exporter and importer; 0 where there is no lane.
        listed: Whether each country is a listed origin in this network.
    """

    countries: np.ndarray
    values: np.ndarray
    listed: np.ndarray


def aggregate_cross_border_lanes(flows: DataFrame) -> DataFrame:
    """Sum positive flow values by lane, excluding domestic flows."""
    return aggregate_lanes(flows.filter(col("exporter_iso3") != col("importer_iso3")))


def build_product_networks(
    lanes: DataFrame, index: RuleIndex | None = None
) -> DataFrame:
    """Collect ``lanes`` into one row per ``k``. ``has_source`` flags products exported by a listed origin."""
    if index is None:
        lanes = lanes.withColumns(
            dict.fromkeys(("exporter_listed", "importer_listed"), lit(False))
        )
    else:
        lanes = index.flag(
            index.flag(lanes, "exporter_listed"),
            "importer_listed",
            origin="importer_iso3",
        )
    lane = struct(
        "exporter_iso3",
        "importer_iso3",
        VALUE_COLUMN,
        "exporter_listed",
        "importer_listed",
    )
    return lanes.groupBy("k").agg(
        collect_list(lane).alias("lanes"),
        bool_or("exporter_listed").alias("has_source"),
    )


def map_networks(
    networks: DataFrame,
    func: Callable[[Network], Mapping[str, np.ndarray]],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to each network, returning ``k``, ``country_iso3`` and the columns in ``result_schema``.

    ``func`` must return one array per column in ``result_schema``, with one element per country.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                {"country_iso3": network.countries, **func(network)}
                for network in _unpack_networks(batch["lanes"])
            ]
            keys = np.repeat(
                np.array(batch["k"]),
                [len(result["country_iso3"]) for result in results],
            )
            result_columns = {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
            yield pa.RecordBatch.from_pydict({"k": keys, **result_columns})

    return networks.select("k", "lanes").mapInArrow(
        process_batches, f"k string, country_iso3 string, {result_schema}"
    )


def _unpack_networks(networks: pa.ListArray) -> Iterator[Network]:
    lanes = networks.flatten()
    endpoints = pa.concat_arrays(
        [lanes.field("exporter_iso3"), lanes.field("importer_iso3")]
    )
    iso3_codes = endpoints.unique().sort()
    # In both arrays, row 0 holds the exporters and row 1 holds the importers.
    endpoint_ids = np.array(pc.index_in(endpoints, iso3_codes)).reshape(2, -1)
    listed_flags = np.array(
        [lanes.field("exporter_listed"), lanes.field("importer_listed")]
    )
    iso3_codes = np.array(iso3_codes)
    lane_values = np.array(lanes.field(VALUE_COLUMN))
    for start, end in pairwise(
        accumulate(networks.value_lengths().to_pylist(), initial=0)
    ):
        country_ids = np.unique(endpoint_ids[:, start:end])
        indices = np.searchsorted(country_ids, endpoint_ids[:, start:end])
        adjacency = np.zeros((len(country_ids), len(country_ids)))
        adjacency[indices[0], indices[1]] = lane_values[start:end]
        is_listed = np.zeros(len(country_ids), dtype=bool)
        is_listed[indices] = listed_flags[:, start:end]
        yield Network(iso3_codes[country_ids], adjacency, is_listed)
