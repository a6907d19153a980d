"""Feature standardisation, so that all features have equal weight in distance calculations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, stddev_pop, when


@dataclass(frozen=True)
class FeatureScale:
    """A feature's mean and population standard deviation. ``deviation`` is exactly 0 for a constant feature."""

    mean: float
    deviation: float

    def standardised(self, feature: Column) -> Column:
        """Return the feature's z-score, or 0 if the feature is constant."""
        return (feature - self.mean) / self.deviation if self.deviation else lit(0.0)


def fit_scales(
    df: DataFrame, features: Mapping[str, Column]
) -> dict[str, FeatureScale]:
    """Compute the mean and standard deviation of each named feature in a single pass."""
    stats = df.select(
        *(
            array(avg(x), when(F.min(x) < F.max(x), stddev_pop(x)))
            for x in features.values()
        )
    ).first()
    return {
        name: FeatureScale(mean or 0.0, stddev or 0.0)
        for name, (mean, stddev) in zip(features, stats)
    }
