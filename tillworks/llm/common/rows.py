"""Row keys, materialization and sampling for a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.runtime.scratch import materialize
from tillworks.runtime.session import overridden

# A composite key of id and text, so that rows with a null or duplicate id stay distinct.
ROW_KEY = ["id_key", "text_key"]

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SAMPLING_STEPS = 2**40


def row_key(df: DataFrame, id_column: str = "doc_id") -> list[Column]:
    """Return the two non-null numeric `ROW_KEY` columns. Only exact duplicates share a key."""
    row_id = df[id_column].cast("long")
    text = df["text"]
    content_hash = F.xxhash64(row_id, text)
    return [
        F.coalesce(row_id, content_hash).alias("id_key"),
        content_hash.alias("text_key"),
    ]


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, clean up its shuffle files, and return a scan of the result."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        return materialize(df)


def bounded_sample(
    df: DataFrame, id_column: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most `max_rows` rows by id hash, so the result is deterministic under any partitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(_SAMPLING_STEPS))
    # Pre-filter so that the tasks send only about `max_rows` rows in total to the final limit.
    fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(bucket < fraction * _SAMPLING_STEPS)
        .orderBy(bucket, *df.columns)
        .limit(max_rows)
    )
