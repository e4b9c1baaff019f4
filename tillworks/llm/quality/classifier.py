"""Feature extraction, training and scoring for the rule-based quality classifier on Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.fitting import labelled_sample
from tillworks.llm.common.texts import bind_once, once, null_to_empty
from tillworks.llm.quality.rules import RuleEnsemble, fit_rules


def text_statistics(text: Column) -> Column:
    """Compute language-agnostic features of the full text as a struct of doubles. A 0/0 ratio is 0."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def compute_features(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        num_chars = parsed["chars"]
        short_words = F.filter(words, lambda word: F.length(word).between(2, 3))
        features = {
            "chars": num_chars,
            "words": F.size(words),
            "chars_per_word": safe_divide(num_chars, F.size(words)),
            "words_per_line": safe_divide(F.size(words), F.size(lines)),
            "short_word_share": safe_divide(F.size(short_words), F.size(words)),
            "distinct_word_share": safe_divide(
                F.size(F.array_distinct(words)), F.size(words)
            ),
            "distinct_line_share": safe_divide(
                F.size(F.array_distinct(lines)), F.size(lines)
            ),
            "distinct_line_char_share": safe_divide(
                F.length(F.array_join(F.array_distinct(lines), "\n")), num_chars
            ),
            "capital_share": safe_divide(count_matches(r"\p{Lu}"), num_chars),
            "digit_share": safe_divide(count_matches("[0-9]"), num_chars),
            "symbol_share": safe_divide(
                count_matches(r"[^\p{L}\p{N}\s.,'-]"), num_chars
            ),
            "full_stops_per_word": safe_divide(
                num_chars - F.length(F.replace(text, F.lit("."))), F.size(words)
            ),
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    lines = F.array_remove(F.split(text, "\n"), "")
    return bind_once(
        F.struct(
            words.alias("words"), lines.alias("lines"), F.length(text).alias("chars")
        ),
        compute_features,
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 30_000
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_training_rows` rows of `labels` (`doc_id`, `label`; 1 is high quality).

    Features are computed in Spark, so only a few values per sampled document are collected to the driver.
    """
    sample_df = labelled_sample(docs, labels, max_training_rows)
    table = sample_df.select(
        "label", F.inline(F.array(text_statistics(F.col("text"))))
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    columns = {name: table[name].to_numpy() for name in table.column_names}
    targets = columns.pop("label")
    return fit_rules(columns, targets)


def with_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add text `statistics` and a quality `score` from 0 to 1, in a single pass with no Python UDFs.

    Each row is scored independently on its full text, so document ids and duplicate rows have no effect. Null
    text is treated as empty, and empty input returns no rows.
    """
    features_df = docs.withColumn("statistics", once(text_statistics(null_to_empty())))
    return features_df.withColumn("score", model.score(F.col("statistics")))
