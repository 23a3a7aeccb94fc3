"""K-means clustering of trade lanes by their yearly trade profile."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from lanescope.catalog import job
from lanescope.functions.keys import LANE_KEY
from lanescope.functions.measures import VALUE_COLUMN
from lanescope.models.features import (
    build_lane_histories,
    value_in,
    sum_value_over_years,
)
from lanescope.operators.materialize import materialize_and_count
from lanescope.plans.screening import Screening
from lanescope.presets import FIRST_COMPLETE_YEAR, REPORT_YEAR

NUM_CLUSTERS = 8


def cluster_lane_histories(
    histories: DataFrame, years: range, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each lane's total value and k-means ``cluster_no``, using each year's share of the total as features.

    Clusters are numbered by the share-weighted mean year of their centroid, from earliest to latest.
    """
    lanes, lane_count = materialize_and_count(
        histories.withColumn(VALUE_COLUMN, sum_value_over_years(years))
    )
    if not lane_count:
        return lanes.select(*LANE_KEY, VALUE_COLUMN, lit(0).alias("cluster_no"))
    features_df = lanes.withColumn(
        "features",
        array_to_vector(array(*[value_in(year) / col(VALUE_COLUMN) for year in years])),
    )
    model = KMeans(k=num_clusters, seed=0, maxIter=100, tol=1e-3).fit(features_df)
    mean_years = np.array(model.clusterCenters()) @ np.array(years)
    cluster_ranks = lit(mean_years.argsort().argsort().tolist())
    return model.transform(features_df).select(
        *LANE_KEY, VALUE_COLUMN, cluster_ranks[col("prediction")].alias("cluster_no")
    )


@job
def lane_trend_clusters(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    first_year: int = FIRST_COMPLETE_YEAR,
) -> DataFrame:
    """Cluster at-risk lanes by their yearly trade profile, such as steady, rising, declining or one-off."""
    screening = Screening.of(spark, data_dir)
    years = range(first_year, year + 1)
    return cluster_lane_histories(
        build_lane_histories(screening.flows_at_risk(), years), years
    )
