"""K-means clustering of pickup points, treating longitude and latitude as planar coordinates."""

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
    lit,
    struct,
)

from cabcompass.scratch import checkpoint_and_measure

Point = tuple[float, float]

# Stop when moving each centre to its cluster mean would reduce the cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005


def assign_clusters(
    points: DataFrame, x: str, y: str, centres: list[Point]
) -> DataFrame:
    """Add `cluster_no`, `longitude`, `latitude` and `squared_distance` of the nearest centre; ties go to the first."""
    offsets = [
        (col(x) - longitude, col(y) - latitude) for longitude, latitude in centres
    ]
    distances = array([east * east + north * north for east, north in offsets]).cast(
        "array<double>"
    )
    centre = lit([list(point) for point in centres]).cast("array<array<double>>")[
        col("cluster_no")
    ]
    return (
        points.withColumn("_distances", distances)
        .withColumn("squared_distance", array_min("_distances"))
        .withColumn(
            "cluster_no",
            (array_position("_distances", col("squared_distance")) - 1).cast("int"),
        )
        .withColumns({"longitude": centre[0], "latitude": centre[1]})
        .drop("_distances")
    )


def fit_centres(points: DataFrame, x: str, y: str, k: int, seed: int) -> list[Point]:
    """Return the sorted, distinct centres of `k` non-empty clusters, or all distinct points if there are at most `k`.

    Duplicate points are first aggregated into one weighted point, so a busy pickup location is a single row.
    """
    weight = col("weight")
    weighted_points, metrics = checkpoint_and_measure(
        points.groupBy(x, y).agg(count("*").alias("weight")), spots=count("*")
    )
    if metrics["spots"] <= k:
        return sorted((row[x], row[y]) for row in weighted_points.collect())

    model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=10).fit(
        weighted_points.withColumn("features", array_to_vector(array(x, y)))
    )
    centres = sorted(
        {
            (float(longitude), float(latitude))
            for longitude, latitude in model.clusterCenters()
        }
    )

    # KMeans stops based on centre movement and may leave clusters empty. These extra iterations stop based
    # on the reduction in squared distance, and reseed empty clusters with the points farthest from their centres.
    while True:
        clusters = (
            assign_clusters(weighted_points, x, y, centres)
            .groupBy("longitude", "latitude")
            .agg(
                F.sum(weight).alias("weight"),
                (F.sum(weight * (col(x) - col("longitude"))) / F.sum(weight)).alias(
                    "east"
                ),
                (F.sum(weight * (col(y) - col("latitude"))) / F.sum(weight)).alias(
                    "north"
                ),
                F.sum(weight * col("squared_distance")).alias("cost"),
                F.max(struct("squared_distance", x, y)).alias("worst"),
            )
            .collect()
        )
        cost_reduction = sum(
            cluster.weight * (cluster.east**2 + cluster.north**2)
            for cluster in clusters
        )
        if len(clusters) == k and cost_reduction <= _CONVERGENCE_TOLERANCE * sum(
            cluster.cost for cluster in clusters
        ):
            return centres
        farthest_points = sorted((cluster.worst for cluster in clusters), reverse=True)[
            : k - len(clusters)
        ]
        cluster_means = {
            (cluster.longitude + cluster.east, cluster.latitude + cluster.north)
            for cluster in clusters
        }
        new_centres = sorted(
            cluster_means | {(point[x], point[y]) for point in farthest_points}
        )
        if new_centres == centres:
            return centres
        centres = new_centres
