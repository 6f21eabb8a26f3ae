"""Segment clinics into practice types by k-means clustering of their product mixes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, lit
from pyspark.sql.types import StructType

from peerlift.columns import CLINIC_ID
from peerlift.functions.frames import aggregate, collect_aggregates
from peerlift.session import side_jobs
from peerlift.sources.scratch import materialize, materialize_lookup

# K-means is sensitive to initialisation and may leave a cluster empty, so keep the best of several runs.
_INIT_MODES = ("k-means||", "k-means||", "random", "random")


def cluster_product_mixes(
    mixes: DataFrame, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each clinic's cluster and the squared distance from its mix to the cluster centroid.

    Baskets stay sparse throughout, so the cost scales with the number of purchases rather than the catalogue size.
    """
    mixes = materialize(mixes)
    n_items = collect_aggregates(mixes, n="coalesce(max(array_max(items)) + 1, 0)").n
    model = _fit_kmeans(mixes, n_items, n_clusters, seed)
    points = _with_sparse_vector(mixes, n_items)
    assigned = (
        model.transform(points) if model else points.withColumn("mix_cluster", lit(0))
    )
    assigned = materialize(assigned.drop("features"))

    shares = assigned.selectExpr(
        "*", "inline(arrays_zip(items, mix)) AS (item_no, share)"
    )
    totals = aggregate(shares, ["mix_cluster", "item_no"], total="sum(share)")
    cluster_sizes = broadcast(aggregate(assigned, ["mix_cluster"], members="count(*)"))
    means = totals.join(cluster_sizes, "mix_cluster").selectExpr(
        "mix_cluster", "item_no", "total / members AS mean"
    )
    centroids = materialize_lookup(means)
    squared_norms = broadcast(
        aggregate(centroids, ["mix_cluster"], centre_length="sum(mean * mean)")
    )
    return aggregate(
        shares.join(centroids, ["mix_cluster", "item_no"]).join(
            squared_norms, "mix_cluster"
        ),
        [CLINIC_ID, "basket_sales", "mix_cluster"],
        distance="greatest(max(centre_length) + sum(share * (share - 2 * mean)), 0D)",
    )


def _with_sparse_vector(mixes: DataFrame, n_items: int) -> DataFrame:
    """Add a sparse ``features`` vector. Spark has no built-in for this, but ``from_json`` builds one within the JVM."""
    vector_struct = f"struct(struct(0 AS type, {n_items} AS size, items AS indices, mix AS values) AS vector)"
    parsed = from_json(
        expr(f"to_json({vector_struct})"), StructType().add("vector", VectorUDT())
    )
    return mixes.select(
        "*",
        parsed["vector"].alias(
            "features", metadata={"ml_attr": {"num_attrs": n_items}}
        ),
    )


def _fit_kmeans(
    mixes: DataFrame, n_items: int, n_clusters: int, seed: int
) -> KMeansModel | None:
    """Fit k-means on distinct mixes weighted by clinic count, so a common mix cannot produce duplicate centroids."""
    points = materialize(
        _with_sparse_vector(
            aggregate(mixes, ["items", "mix"], clinics="count(*)"), n_items
        )
    )
    k = min(n_clusters, points.count())
    if k < 2:
        return None
    params = {
        "k": k,
        "weightCol": "clinics",
        "predictionCol": "mix_cluster",
        "maxIter": 200,
    }
    with side_jobs(points.sparkSession) as submit:
        futures = [
            submit(KMeans(initMode=mode, seed=seed + i, **params).fit, points)
            for i, mode in enumerate(_INIT_MODES)
        ]
    models = [future.result() for future in futures]
    return min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
