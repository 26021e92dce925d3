"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop

from smeltery.models.probabilities import argmax
from smeltery.reports.customers import RFM_MEASURES, compute_rfm_measures
from smeltery.sources.scratch import materialize


def segment_buyers(
    lines: DataFrame, as_of: dt.date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's RFM measures and `segment`, with segments numbered by ascending spend."""
    buyers = materialize(compute_rfm_measures(lines, as_of))
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))
    features = _standardize_log_features(buyers)
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.02, solver="row")
    model = k_means.fit(
        buyers.select(array_to_vector(array(*features)).alias("features"))
    )
    centres = sorted(model.clusterCenters(), key=lambda centre: centre[-1])
    neg_sq_distances = [
        -sum((x - float(c)) ** 2 for x, c in zip(features, centre))
        for centre in centres
    ]
    segment = argmax(neg_sq_distances) if len(centres) > 1 else lit(0)
    return buyers.withColumn("segment", segment)


def _standardize_log_features(buyers: DataFrame) -> list[Column]:
    """Return z-scores of the RFM measures, log-scaled so that large accounts do not dominate."""
    log_features = [log1p(greatest(measure, lit(0))) for measure in RFM_MEASURES]
    stats = buyers.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    return [
        (value - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
