"""Recommend plugins for each install based on what similar installs use.

Installs are clustered on IDF-weighted plugin vectors, and each is recommended the most popular plugins in its cluster
that it does not already have. There are no pairwise comparisons of installs or plugins, so cost is linear in the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    char_length,
    col,
    count,
    desc,
    desc_nulls_last,
    equal_null,
    explode,
    get,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from logweir.operators.columns import union_all
from logweir.scratch import materialize

log = logging.getLogger(__name__)

CLUSTERS = 16


@dataclass(frozen=True)
class HoldoutRecommendations:
    """Recommendations with their hit rate on held-out plugins, and the hit rate of a popularity baseline."""

    suggestions: DataFrame
    hit_rate: float | None
    baseline_hit_rate: float | None


def _with_cluster(installs: DataFrame, clusters: int) -> DataFrame:
    """Add a ``cluster`` column using k-means, with one feature per plugin."""
    plugin_count = installs.select(explode("plugins")).distinct().count()
    if not plugin_count:
        return installs.withColumn("cluster", lit(0))
    # Cosine distance requires a non-zero norm, so pad in case all of an install's plugins have zero IDF weight.
    padded = installs.withColumn("padding", lit(0.001))
    stages = [
        CountVectorizer(
            inputCol="plugins", outputCol="owned", vocabSize=plugin_count, binary=True
        ),
        IDF(inputCol="owned", outputCol="weighted", minDocFreq=3),
        VectorAssembler(inputCols=["weighted", "padding"], outputCol="features"),
        KMeans(
            k=clusters,
            seed=1,
            maxIter=12,
            initMode="random",
            distanceMeasure="cosine",
            predictionCol="cluster",
        ),
    ]
    return materialize(
        Pipeline(stages=stages)
        .fit(padded)
        .transform(padded)
        .select(*installs.columns, "cluster")
    )


def _rank_plugins_by_cluster(
    installed_plugins: DataFrame, max_cluster_id: int, max_rank: int
) -> DataFrame:
    """Return each cluster's top ``max_rank`` plugins with their ``rank``, by cluster usage and then fleet usage."""
    usage = (
        installed_plugins.groupBy("cluster", "plugin")
        .agg(count("*").alias("in_cluster"))
        .withColumn("in_fleet", F.sum("in_cluster").over(Window.partitionBy("plugin")))
    )
    popular = (
        usage.select("plugin", "in_fleet")
        .distinct()
        .orderBy(desc("in_fleet"), "plugin")
        .limit(max_rank)
    )
    fallback = popular.withColumn(
        "cluster", explode(sequence(lit(0), lit(max_cluster_id)))
    )
    rank_window = Window.partitionBy("cluster").orderBy(
        desc_nulls_last("in_cluster"), desc("in_fleet"), "plugin"
    )
    return (
        union_all([usage, fallback])
        .groupBy("cluster", "plugin", "in_fleet")
        .agg(F.max("in_cluster").alias("in_cluster"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= max_rank)
    )


def _recommend_from_cluster(installs: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` plugins each install does not have, ranked by ``cluster`` usage and then fleet usage.

    For an install with n plugins, these must be within the first n + ``top_k`` ranks, so only those are joined.
    """
    max_installed, max_cluster_id = installs.select(
        F.max(size("plugins")), F.max("cluster")
    ).first()
    installed_plugins = installs.select(
        "url", "cluster", explode("plugins").alias("plugin")
    )
    rankings = _rank_plugins_by_cluster(
        installed_plugins, max_cluster_id or 0, (max_installed or 0) + top_k
    )
    return (
        installs.select(
            "url",
            "cluster",
            explode(sequence(lit(1), size("plugins") + top_k)).alias("rank"),
        )
        .join(rankings, ["cluster", "rank"])
        .join(installed_plugins.drop("cluster"), ["url", "plugin"], "left_anti")
        .select(
            "url",
            row_number().over(Window.partitionBy("url").orderBy("rank")).alias("place"),
            "plugin",
        )
        .filter(col("place") <= top_k)
    )


def recommend_plugins(
    installs: DataFrame, top_k: int = 5, clusters: int = CLUSTERS
) -> DataFrame:
    """Recommend up to ``top_k`` additional plugins, ranked best first, for each ``url`` that has ``plugins``."""
    installs_with_plugins = materialize(
        installs.filter("size(plugins) > 0").select("url", "plugins")
    )
    return _recommend_from_cluster(
        _with_cluster(installs_with_plugins, clusters), top_k
    )


def recommend_with_holdout(
    installs: DataFrame, top_k: int = 5, clusters: int = CLUSTERS
) -> HoldoutRecommendations:
    """Hold out one plugin per install with three or more, recommend from the rest, and flag hits in ``is_hidden``."""
    plugin_count = size("plugins")
    train_df = materialize(
        installs.filter(plugin_count > 0)
        .select(
            "url",
            "plugins",
            when(
                plugin_count >= 3, get("plugins", char_length("url") % plugin_count)
            ).alias("hidden"),
        )
        .withColumn("plugins", array_except("plugins", array("hidden")))
    )

    def flag_hits(suggestions: DataFrame) -> DataFrame:
        with_holdout = suggestions.join(train_df.select("url", "hidden"), "url")
        return with_holdout.select(
            "url", "place", "plugin", equal_null("plugin", "hidden").alias("is_hidden")
        )

    suggestions = materialize(flag_hits(recommend_plugins(train_df, top_k, clusters)))
    baseline = flag_hits(
        _recommend_from_cluster(train_df.withColumn("cluster", lit(0)), top_k)
    )
    holdout_count = train_df.filter("hidden IS NOT NULL").count()
    rates = [
        df.filter("is_hidden").count() / holdout_count if holdout_count else None
        for df in (suggestions, baseline)
    ]
    log.info("share of hidden plugins found: model %s, popularity %s", *rates)
    return HoldoutRecommendations(suggestions, *rates)
