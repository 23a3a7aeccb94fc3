"""Fixed-effects model of expected lane value: log value = exporter effect + importer effect + product effect.

Products far outnumber countries, so the product effects are partialled out of the normal equations (Frisch-Waugh-Lovell
theorem), leaving one equation per exporter and importer. Spark aggregates these from the lanes, and the driver solves
them exactly in a few megabytes of memory regardless of data volume.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    log,
    sqrt,
)

from lanescope.catalog import job
from lanescope.concurrency import run_concurrently
from lanescope.functions.measures import VALUE_COLUMN
from lanescope.operators.gram import compute_column_dot_products
from lanescope.operators.matching import aggregate_lanes
from lanescope.operators.materialize import materialize, broadcast_by_file_size
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

# The effects are identified only up to additive constants, which give eigenvalues below this. The largest is at most 2.
_RANK_TOLERANCE = 1e-10


def predict_expected_values(lanes: DataFrame, target_lanes: DataFrame) -> DataFrame:
    """Fit the model to materialized ``lanes`` by least squares, and add ``expected_value_usd`` to ``target_lanes``."""
    effects = broadcast_by_file_size(_fit_country_effects(lanes))

    def add_country_effects(df: DataFrame) -> DataFrame:
        for role in ("exporter", "importer"):
            df = df.join(
                effects.toDF(f"{role}_term", f"{role}_effect"),
                _term(role) == col(f"{role}_term"),
            )
        return df.withColumn(
            "country_part", col("exporter_effect") + col("importer_effect")
        )

    product_effect = avg(log(VALUE_COLUMN) - col("country_part")).alias(
        "product_effect"
    )
    product_effects = add_country_effects(lanes).groupBy("k").agg(product_effect)
    expected_value = exp(col("country_part") + col("product_effect"))
    return (
        add_country_effects(target_lanes)
        .join(product_effects, "k")
        .select(*target_lanes.columns, expected_value.alias("expected_value_usd"))
    )


def _term(role: str) -> Column:
    """Return the name of the model term for a lane's exporter or importer."""
    return concat(lit(f"{role} "), f"{role}_iso3")


def _fit_country_effects(lanes: DataFrame) -> DataFrame:
    """Estimate the ``effect`` of every ``term``. Each collected aggregate has at most one row per pair of terms."""
    spark = lanes.sparkSession
    term_stats = materialize(_aggregate_terms_by_product(lanes))
    aggregates = (
        term_stats.groupBy("term").agg(
            F.sum("lanes").alias("lanes"), F.sum("excess").alias("excess")
        ),
        lanes.groupBy(
            _term("exporter").alias("column_a"), _term("importer").alias("column_b")
        ).count(),
        compute_column_dot_products(term_stats, ["k"], "term", "loading"),
    )
    term_totals, route_counts, dot_products = map(
        pa.Table.to_pandas, run_concurrently(spark, [df.toArrow for df in aggregates])
    )
    term_totals = term_totals.set_index("term").sort_index()
    term_names = term_totals.index
    matrix = (
        np.diag(term_totals["lanes"])
        + _build_symmetric_matrix(route_counts, "count", term_names)
        - _build_symmetric_matrix(dot_products, "product", term_names)
    )
    effects = _solve_normal_equations(
        matrix, term_totals["excess"].to_numpy(), term_totals["lanes"].to_numpy()
    )
    return spark.createDataFrame(
        pa.table({"term": pa.array(term_names, pa.string()), "effect": effects})
    )


def _aggregate_terms_by_product(lanes: DataFrame) -> DataFrame:
    """Return the lane count, loading and sum of demeaned log values (``excess``) for each product and term."""
    product_window = Window.partitionBy("k")
    # Each lane is exploded into two terms, so summing over a product's terms counts it twice.
    product_lane_count = F.sum("lanes").over(product_window) / 2
    product_mean = F.sum("log_sum").over(product_window) / F.sum("lanes").over(
        product_window
    )
    return (
        lanes.withColumn("term", explode(array(_term("exporter"), _term("importer"))))
        .groupBy("k", "term")
        .agg(count("*").alias("lanes"), F.sum(log(VALUE_COLUMN)).alias("log_sum"))
        .withColumn("loading", col("lanes") / sqrt(product_lane_count))
        .withColumn("excess", col("log_sum") - col("lanes") * product_mean)
    )


def _build_symmetric_matrix(
    entries: pd.DataFrame, value_column: str, terms: pd.Index
) -> np.ndarray:
    row_idx = terms.get_indexer(entries["column_a"])
    col_idx = terms.get_indexer(entries["column_b"])
    matrix = np.zeros((len(terms), len(terms)))
    matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = entries[value_column]
    return matrix


def _solve_normal_equations(
    matrix: np.ndarray, rhs: np.ndarray, lane_counts: np.ndarray
) -> np.ndarray:
    """Solve the singular normal equations by pseudoinverse, scaled so small traders are as accurate as large ones."""
    scale = 1 / np.sqrt(lane_counts)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix * np.outer(scale, scale))
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    return scale * (
        eigenvectors[:, is_nonzero]
        @ (eigenvectors[:, is_nonzero].T @ (scale * rhs) / eigenvalues[is_nonzero])
    )


@job
def unexpected_trade_model(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Model the expected value of each trade lane to show which at-risk imports are far larger than expected."""
    screening = Screening.of(spark, data_dir)
    lanes = materialize(aggregate_lanes(screening.flows(year)))
    predictions = predict_expected_values(
        lanes, screening.index.at_risk(screening.into_members(lanes))
    )
    return predictions.withColumn(
        "excess_factor", col(VALUE_COLUMN) / col("expected_value_usd")
    )
