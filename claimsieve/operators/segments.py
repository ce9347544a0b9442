"""Retailer segmentation by claim and reversal behaviour, used to prioritise audits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.money import total

_FEATURES = {
    "frequency": "log1p(claim_count)",
    "volume": "log1p(claimed)",
    "reversals": "reversed_share",
}


def retailer_profiles(claims: DataFrame) -> DataFrame:
    """Compute the `claim_count`, `claimed` amount and its `reversed_share` for each retailer with positive claims."""
    return (
        claims.where("retailer_id IS NOT NULL")
        .groupBy("retailer_id")
        .agg(
            F.expr("count_if(amount > 0) AS claim_count"),
            total("claimed", of="amount", where="amount > 0"),
            total("reversed", of="-amount", where="amount < 0"),
        )
        .where("claim_count > 0")
        .withColumn(
            "reversed_share", F.expr("least(double(reversed) / double(claimed), 1)")
        )
        .drop("reversed")
    )


def segment_retailers(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a `segment` using k-means on the standardised features. Segment 0 has the lowest claim volume."""
    stats = profiles.selectExpr(
        *[f"(avg({expr}), stddev_pop({expr}))" for expr in _FEATURES.values()]
    ).first()
    if any(mean is None for mean, _ in stats):
        return profiles.withColumn("segment", F.lit(0))
    standardised = [
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(_FEATURES.values(), stats)
    ]
    features = profiles.withColumn("features", array_to_vector(F.array(standardised)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features)
    volumes = [
        centroid[list(_FEATURES).index("volume")] for centroid in model.clusterCenters()
    ]
    clusters_by_volume = F.lit(sorted(range(len(volumes)), key=volumes.__getitem__))
    segment = (F.array_position(clusters_by_volume, F.col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features).select(*profiles.columns, segment.alias("segment"))


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Compute the number of `retailers` and the mean of each unscaled feature per segment."""
    means = [F.expr(f"avg({expr}) AS {name}") for name, expr in _FEATURES.items()]
    return segmented.groupBy("segment").agg(F.expr("count(*) AS retailers"), *means)
