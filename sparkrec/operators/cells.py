"""Approximate cosine search with an inverted-file (cell) index.

Dot-product search becomes cosine search once every item vector is extended to
one common norm M and queries by a zero (order-preserving augmentation). Items
are then grouped into cells around k-means centroids learned under cosine
distance; a query scores exactly only the items of its ``n_probe`` closest cells.
Probing every cell gives exactly the exact search.

The index is two tables, centroids and ``(item, cell)``, written to a folder and
reused for the same cell count and seed.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.vectors import augment_item, augment_query, norm
from sparkrec.operators.kernels import nearest_cells
from sparkrec.operators.scoring import blocked_top_k
from sparkrec.session import checkpoint_root
from sparkrec.sources.writers import committed


def max_norm(items: DataFrame) -> float:
    """The largest item norm: one distributed aggregate returning a single number (0 when empty)."""
    value = items.agg(F.max(norm(F.col("features")))).first()[0]
    return float(value) if value is not None else 0.0


def item_norms(items: DataFrame, item: str = "track_id") -> DataFrame:
    """``item, norm, max_norm`` for every item."""
    return items.select(item, norm(F.col("features")).alias("norm"),
                        F.lit(max_norm(items)).cast("double").alias("max_norm"))


def augment_items(items: DataFrame, item: str = "track_id") -> DataFrame:
    """``item, features array<double>`` extended to the common norm M."""
    m = F.lit(max_norm(items)).cast("double")
    return items.select(item, augment_item(F.col("features"), m).alias("features"))


def augment_queries(queries: DataFrame, query: str = "user_id") -> DataFrame:
    return queries.select(query, augment_query(F.col("features")).alias("features"))


class CellIndex:
    """Centroids plus the cell of every item; both are plain tables."""

    def __init__(self, centroids: DataFrame, cells: DataFrame, item: str = "track_id"):
        self.centroids = centroids  # cell int, features array<double>
        self.cells = cells          # item, cell int
        self.item = item

    def centroid_matrix(self) -> np.ndarray:
        """Centroids on the driver: n_cells rows, bounded by the index setting."""
        rows = self.centroids.orderBy("cell").collect()
        return np.array([r["features"] for r in rows], dtype=np.float64)

    def save(self, path: str) -> None:
        self.cells.write.mode("overwrite").parquet(f"{path}/cells")
        self.centroids.write.mode("overwrite").parquet(f"{path}/centroids")

    @classmethod
    def load(cls, spark, path: str, item: str = "track_id") -> "CellIndex":
        return cls(spark.read.parquet(f"{path}/centroids"), spark.read.parquet(f"{path}/cells"), item)


def build_index(aug_items: DataFrame, n_cells: int, seed: int = 1, item: str = "track_id",
                max_iter: int = 20) -> CellIndex:
    """Learn ``n_cells`` centroids with cosine k-means and assign each item its closest one."""
    spark = aug_items.sparkSession
    data = aug_items.select(item, array_to_vector("features").alias("_v"))
    model = KMeans(k=int(n_cells), seed=int(seed), maxIter=int(max_iter), distanceMeasure="cosine",
                   featuresCol="_v", predictionCol="_cell").fit(data)
    centers = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    centroids = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centers)],
                                      "cell int, features array<double>")
    nearest = F.pandas_udf(nearest_cells(centers, 1), "array<int>")
    cells = aug_items.select(item, nearest(F.col("features"))[0].alias("cell"))
    return CellIndex(centroids, cells, item)


def fingerprint(items: DataFrame, item: str = "track_id") -> str:
    """A content key of an item table: row count and XOR of row hashes (one aggregate pass)."""
    row = items.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64(F.col(item), F.col("features"))).alias("h")).first()
    return f"{int(row['n'])}-{(int(row['h'] or 0)) & ((1 << 64) - 1):016x}"


def index_folder(spark, items: DataFrame, item: str = "track_id") -> str:
    """The shared folder for indexes over this item table, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sparkrec-index/{fingerprint(items, item)}"


def load_or_build_index(aug_items: DataFrame, n_cells: int, folder: str, seed: int = 1,
                        item: str = "track_id") -> tuple[CellIndex, bool]:
    """Reuse the index saved for this cell count and seed, else build and save it.

    Returns the index and whether it was built now.
    """
    spark = aug_items.sparkSession
    path = f"{folder.rstrip('/')}/cells-{int(n_cells)}-seed-{int(seed)}"
    if committed(spark, f"{path}/cells") and committed(spark, f"{path}/centroids"):
        return CellIndex.load(spark, path, item), False
    # Only an unfinished build of this same index can be in the way; it is replaced.
    build_index(aug_items, n_cells, seed, item).save(path)
    return CellIndex.load(spark, path, item), True


def probe_cells(aug_queries: DataFrame, index: CellIndex, n_probe: int, query: str = "user_id") -> DataFrame:
    """``query, features, cell`` - one row per probed cell of each query."""
    centers = index.centroid_matrix()
    n_probe = max(1, min(int(n_probe), len(centers)))
    nearest = F.pandas_udf(nearest_cells(centers, n_probe), "array<int>")
    return aug_queries.select(query, "features", F.explode(nearest(F.col("features"))).alias("cell"))


def search(aug_queries: DataFrame, aug_items: DataFrame, index: CellIndex, k: int, n_probe: int,
           query: str = "user_id", item: str = "track_id", **options) -> DataFrame:
    """``query, pos, item, score, distance``: top ``k`` by dot product within the probed cells.

    Further ``options`` go to :func:`~sparkrec.operators.scoring.blocked_top_k`.

    Each query searches its ``n_probe`` closest cells, whatever their size.
    """
    probed = probe_cells(aug_queries, index, n_probe, query)
    celled = aug_items.join(index.cells, on=item)
    return blocked_top_k(probed, celled, k, query_id=query, item_id=item, query_cell="cell",
                         item_cell="cell", with_distance=True, **options)
