"""K-means clustering of accounts by load, to inform plans and server placement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    log1p,
)

from logweir.functions import http
from logweir.models.scaling import fit_scales
from logweir.scratch import materialize
from logweir.sinks.table import TableSpec
from logweir.sinks.versioned import VersionedTable

INPUT_COLUMNS = ("account_id", "client_ip", "method", "response_size")

SEGMENT_CENTRES_TABLE = TableSpec(
    name="segment_centres",
    comment="Centres of the account segments, in units of (ln(1 + measure) - mean) / deviation",
    schema="segment int, measure string, centre double, mean double, deviation double",
)


def account_loads(requests: DataFrame) -> DataFrame:
    """Aggregate load metrics per account."""
    return (
        requests.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            count("*").alias("requests"),
            F.sum(http.bytes_served()).alias("total_bytes"),
            count_distinct("client_ip").alias("distinct_clients"),
            count_if(col("method") == "POST").alias("posts"),
        )
    )


def _fit_best_centres(
    points: DataFrame, num_segments: int, num_restarts: int
) -> list[list[float]]:
    """Return the centres of the lowest-cost k-means run, by ascending load. Restarts guard against local minima."""

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=num_segments, seed=seed, featuresCol="point", maxIter=20, tol=0.01
        ).fit(points)
        return model.summary.trainingCost, sorted(
            centre.tolist() for centre in model.clusterCenters()
        )

    with ThreadPoolExecutor(num_restarts) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(points.sparkSession)(fit_kmeans), seed
            )
            for seed in range(num_restarts)
        ]
        return min(future.result() for future in futures)[1]


def segment_accounts(
    requests: DataFrame,
    centres_table: VersionedTable,
    num_segments: int = 5,
    num_restarts: int = 6,
) -> DataFrame:
    """Return each account's load metrics and ``segment``, and write the centres and scaling to ``centres_table``."""
    accounts = materialize(account_loads(requests))
    features = {name: log1p(name) for name in accounts.drop("account_id").columns}
    scales = fit_scales(accounts, features)
    z_scores = [
        scales[name].standardised(feature) for name, feature in features.items()
    ]
    if any(scale.deviation for scale in scales.values()):
        centres = _fit_best_centres(
            accounts.select(array_to_vector(array(*z_scores)).alias("point")),
            num_segments,
            num_restarts,
        )
    else:
        # Spark's k-means fails with fewer than two distinct points.
        centres = [[0.0] * len(z_scores)]

    centre_rows = [
        {"segment": segment, "measure": name, "centre": coord, **asdict(scales[name])}
        for segment, centre in enumerate(centres)
        for name, coord in zip(features, centre)
    ]
    centres_table.replace(
        requests.sparkSession.createDataFrame(
            pa.Table.from_pylist(centre_rows)
        ).coalesce(1)
    )

    distances = array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(z_scores, centre))
            for centre in centres
        )
    )
    nearest = array_position("distances", array_min("distances")) - 1
    return accounts.withColumn("distances", distances).select(
        *accounts.columns, nearest.cast("int").alias("segment")
    )
