"""Cluster locations into climate zones by their monthly temperature profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.defaults import SEED
from tallyworks.operators.climate.daily import LOCATION_KEY, get_daily_temperatures
from tallyworks.storage.scratch import materialize


def monthly_profiles(readings: DataFrame, min_months: int = 6) -> DataFrame:
    """Build a ``profile`` of 12 monthly means per location, imputing gaps with their average."""
    month = F.month("obs_date")
    means = F.array(
        *(F.avg(F.when(month == month_no, F.col("temp"))) for month_no in range(1, 13))
    )
    observed = F.array_compact("means")
    fill_value = F.aggregate(observed, F.lit(0.0), lambda acc, x: acc + x) / F.size(
        observed
    )
    return (
        get_daily_temperatures(readings)
        .groupBy(LOCATION_KEY)
        .agg(means.alias("means"))
        .filter(F.size(observed) >= min_months)
        .select(
            *LOCATION_KEY,
            F.transform("means", lambda m: F.coalesce(m, fill_value)).alias("profile"),
        )
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return ``(distance, zone)`` for the centroid nearest to ``profile`` by squared distance."""
    candidates = []
    for zone, centroid in enumerate(centroids, start=1):
        distance = " + ".join(
            f"pow(profile[{i}] - ({x!r}D), 2)" for i, x in enumerate(centroid)
        )
        candidates.append(F.expr(f"struct({distance} AS distance, {zone} AS zone)"))
    return F.array_min(F.array(*candidates))


def assign_zones(
    profiles: DataFrame, centroids: Sequence[Sequence[float]], k: int
) -> DataFrame:
    """Add the nearest centroid's ``zone``, using all ``k`` zones given enough distinct profiles.

    K-means can return fewer clusters than requested, for example when most profiles are identical.
    Each missing cluster is then seeded with the profile farthest from its nearest centroid.
    """
    while True:
        outliers = (
            profiles.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.zone")
            .agg(F.max(F.struct("nearest.distance", "profile")).alias("outlier"))
            .collect()
        )
        used_centroids = [centroids[row.zone - 1] for row in sorted(outliers)]
        farthest = max(row.outlier for row in outliers)
        if len(used_centroids) == k or farthest.distance == 0:
            return profiles.withColumn(
                "zone", _nearest_centroid(used_centroids)["zone"]
            )
        centroids = [*used_centroids, farthest.profile]


def climate_zones(readings: DataFrame, k: int = 6, seed: int = SEED) -> DataFrame:
    """Return ``(country, state, city, profile, zone)``, numbering k-means zones coldest first."""
    profiles = materialize(monthly_profiles(readings))
    centroids = [
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    ]
    if not centroids:
        return profiles.withColumn("zone", F.lit(1))
    # Use up to k distinct profiles directly as centroids; Spark's k-means fails on a single one.
    if len(centroids) > k:
        features = profiles.select(array_to_vector(F.col("profile")).alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=100).fit(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return assign_zones(profiles, sorted(centroids, key=sum), k)
