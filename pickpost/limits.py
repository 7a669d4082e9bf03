"""Size thresholds at which operators switch to a more distributed strategy.

Each limit is a Spark config (``--conf spark.pickpost.rowsPerTask=...``). Limits affect the execution
strategy, never the results. Only ``VECTOR_ITEMS`` is a hard limit with no fallback.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which one side of a join is broadcast to avoid shuffling the larger side.
BROADCAST_BYTES = Limit("spark.pickpost.broadcastBytes", 64 << 20)

# Maximum rows per key or in-memory group before the work is split across tasks.
ROWS_PER_TASK = Limit("spark.pickpost.rowsPerTask", 8_000_000)

# Maximum size of a digest built in memory. Larger digests are streamed to their file in chunks.
DIGEST_BYTES = Limit("spark.pickpost.digestBytes", 16 << 20)

# Target bucket size for table compaction. A small batch reads only the buckets it touches.
BUCKET_BYTES = Limit("spark.pickpost.bucketBytes", 128 << 20)

# Maximum items for broadcasting per-item tables instead of joining, and recommending from the full matrix.
CATALOGUE_ITEMS = Limit("spark.pickpost.catalogueItems", 100_000)

# Maximum model cells per task. A larger model is partitioned into panels and shuffled.
PANEL_CELLS = Limit("spark.pickpost.panelCells", 4 << 20)

# Rating count above which a sparse model may treat a user as a hub, whose item pairs are never materialized.
HUB_RATINGS = Limit("spark.pickpost.hubRatings", 1_000)

# Number of a popular item's neighbours scanned first when recommending from the sparse model.
ROW_DEPTH = Limit("spark.pickpost.rowDepth", 4_096)

# Maximum cells shuffled at once when recommending from a sparse model, or three per rating if that is larger.
WAVE_CELLS = Limit("spark.pickpost.waveCells", 48_000_000)

# Maximum items for which solvers and full matrices hold a few values each in memory. Exceeding it is an error.
VECTOR_ITEMS = Limit("spark.pickpost.vectorItems", 5_000_000)
