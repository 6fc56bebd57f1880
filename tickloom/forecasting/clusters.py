"""Groups of stocks that trade alike."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import SYMBOL
from tickloom.workspace import checkpoint, run_in_parallel

_STOCKS_PER_TASK = 200_000


def cluster_stocks(
    profiles: DataFrame, measures: Sequence[str], clusters: int = 4, attempts: int = 4
) -> DataFrame:
    """Add ``cluster_id`` by k-means over the standardized ``measures``, one row per stock.

    The best of several seeded attempts is kept, since outliers can trap a single one. Clusters are
    numbered from 1 in the order of their centres.
    """
    profiles = checkpoint(profiles)
    moments = (F.struct(F.avg(name), F.stddev_pop(name)) for name in measures)
    count, *spreads = profiles.agg(F.count("*"), *moments).first()
    if not any(deviation for _, deviation in spreads):
        return profiles.withColumn("cluster_id", F.lit(1))

    standardized = (
        (F.col(name) - mean) / (deviation or 1.0)
        for name, (mean, deviation) in zip(measures, spreads, strict=True)
    )
    # The seeding samples by partition, so a fixed layout makes reruns agree on any cluster.
    points = checkpoint(
        profiles.withColumn("features", array_to_vector(F.array(*standardized)))
        .repartition(math.ceil(count / _STOCKS_PER_TASK), SYMBOL)
        .sortWithinPartitions(SYMBOL)
    )
    trials = (
        KMeans(k=clusters, seed=seed, initSteps=5, maxIter=100)
        for seed in range(attempts)
    )
    models = run_in_parallel(
        points.sparkSession, *(partial(trial.fit, points) for trial in trials)
    )
    best = min(models, key=lambda model: model.summary.trainingCost)

    centres = [tuple(centre) for centre in best.clusterCenters()]
    numbers = F.lit([sorted(centres).index(centre) + 1 for centre in centres])
    cluster_id = F.get(numbers, "prediction").alias("cluster_id")
    return best.transform(points).select(*profiles.columns, cluster_id)
