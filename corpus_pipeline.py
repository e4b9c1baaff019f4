"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory of the other input
tables. Its output is materialized in the cluster's shared directory, so losing an executor never
recomputes an earlier stage. Every stage treats null text as empty, never truncates long text, accepts
null or duplicate ids, returns no rows for empty input, and passes extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.decontamination.search import drop_contaminated
from tillworks.llm.jobs import TOXICITY_THRESHOLD, learned_lexicon, read_table
from tillworks.llm.pieces.codec import PieceCodec, with_token_ids
from tillworks.llm.secrets.scan import redact_secrets
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.llm.toxicity import toxicity_score
from tillworks.runtime.files import TemporaryFolder
from tillworks.runtime.scratch import scratch_scope, get_shared_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels in `sf_dir`."""
    return docs.where(
        toxicity_score(learned_lexicon(spark, docs, sf_dir)) < TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate group. Identical rows and empty texts are deduplicated too."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding `token_ids`, `n_tokens` and a `round_trip` flag for lossless decoding."""
    return with_token_ids(docs, PieceCodec())


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("secret_scan", with_secrets_masked),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. At most two stage outputs are stored at a time."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, get_shared_folder(spark))
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir.path}/{name}")
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.parquet(f"{stage_dir.path}/{name}")
        previous_dir = stage_dir
    return docs
