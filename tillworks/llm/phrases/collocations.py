"""Find collocations: phrases whose parts rarely occur separately."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.rows import stored
from tillworks.llm.common.texts import sanitize_utf8
from tillworks.llm.phrases.counts import MergeConfig, PhraseCounts
from tillworks.operators.colocation import Colocated
from tillworks.operators.joins import lookup_join, union_all
from tillworks.operators.ranking import top_k_per_group

UNKNOWN_LANGUAGE = "und"

# Number of partial top-k results that each task merges.
_FAN_IN = 8
# Maps each side of a split phrase to its count column.
_PARTS = {"head": "l", "tail": "r"}


def find_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    size: MergeConfig = MergeConfig(),
) -> DataFrame:
    """Score each `phrase` of 2 to `max_words` words that occurs at least `min_count` times in a `lang`.

    Only ASCII letters are lowercased. Words are split on spaces and tabs, phrases never span a line break
    or any of `.,;:!?`, and overlapping occurrences are counted. `a` is the phrase count and `n` is the
    language's total word count. Each two-way split of a phrase has part counts `l` and `r`, and a Dice
    coefficient 2a / (l + r) in millionths, rounded down. `score` is the minimum over all splits, with ties
    broken by the earliest split. A phrase is dropped as subsumed if it is contained in a longer phrase that
    occurs at least `min_count` times and accounts for at least `subsumption_percent` of its occurrences.

    Null text is treated as empty and a null language as 'und'. Rows are not deduplicated, long texts are
    not truncated, other columns are ignored, and empty input produces an empty result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2.")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        sanitize_utf8(lang).alias("lang"), sanitize_utf8().alias("text")
    )
    counts = PhraseCounts(texts, max_words, min_count, size)
    frequent_df = stored(counts.frequent())
    candidates = frequent_df.where(F.col("phrase").contains(" ")).withColumnRenamed(
        "count", "a"
    )
    splits = stored(
        _splits_with_counts(
            candidates,
            stored(counts.within(candidates.withColumnRenamed("phrase", "text"))),
        )
    )

    score = F.expr(
        "2000000 * CAST(a AS decimal(20, 0)) div (CAST(l AS decimal(20, 0)) + r)"
    ).alias("score")
    min_score_df = splits.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut")
    )
    # Checking splits is enough: a phrase subsumed by any longer phrase is also subsumed by a one-word extension.
    subsumed_df = union_all(
        splits.where(
            100 * F.col("a").cast("decimal(20,0)")
            >= subsumption_percent * F.col(count_column).cast("decimal(20,0)")
        ).select("lang", F.col(part_column).alias("phrase"))
        for part_column, count_column in _PARTS.items()
    )
    filtered_df = min_score_df.join(subsumed_df, ["lang", "phrase"], "anti")
    with_totals_df = lookup_join(
        filtered_df,
        frequent_df.where("phrase = ''").selectExpr("lang", "count AS n"),
        ["lang"],
    )
    return with_totals_df.select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top `k` collocations per language with their `rank`, by descending score and count, then phrase."""
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    df = stored(collocations)
    num_buckets = math.ceil(df.count() / k)
    while (num_buckets := math.ceil(num_buckets / _FAN_IN)) > 1:
        salted_df = df.withColumn(
            "shortlist", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        )
        df = top_k_per_group(salted_df, ["lang", "shortlist"], order_by, k)
    ranked_df = top_k_per_group(df, ["lang"], order_by, k)
    return ranked_df.select(
        "lang",
        F.col("place").cast("long").alias("rank"),
        *collocations.drop("lang").columns,
    )


def _splits_with_counts(candidates: DataFrame, part_counts: DataFrame) -> DataFrame:
    """Split each candidate after `k` words, for every valid `k`, and join the counts of both parts."""
    splits = candidates.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1))
    )
    splits = splits.withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
    splits = splits.withColumn("tail", F.expr("substring(phrase, length(head) + 2)"))
    for part_column, count_column in _PARTS.items():
        splits = (
            Colocated.by(splits, ["lang", part_column])
            .join(part_counts.toDF("lang", part_column, count_column))
            .rows()
        )
    return splits
