"""Compute exact counts of all frequent phrases in a corpus, stored as one count transducer per prefix range.

A path is a language followed by the words starting at one text position. Each shard sorts and range-partitions
its paths and builds a transducer per range, so a phrase is shuffled at most once per shard, regardless of
its frequency. The transducers for each range are then merged by a union that sums their weights.

If a range is too large for one task, its transducers are first merged in buckets and split into finer
ranges, repeating as needed. This keeps the data per task roughly constant at any corpus size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.batches import (
    byte_chunks,
    flatten_bytes,
    prefer_small_batches,
)
from tillworks.llm.common.rows import stored
from tillworks.llm.common.texts import ascii_lower
from tillworks.llm.common.words import split_words
from tillworks.llm.phrases.automaton import (
    NO_WORD,
    Automaton,
    Paths,
    alphabet,
    compose,
    phrase_counts,
    union,
)
from tillworks.operators.ordered import OrderedGroups

# Phrases never span these characters. Spaces and tabs also separate words.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

_TRANSDUCER_SCHEMA = "range long, origin long, automaton binary"
_COUNT_SCHEMA = "lang string, phrase string, count long"
_SAMPLES_PER_RANGE = 32
_SAMPLE_CHARS = 200
_DELIMITER_MASK = bytes(chr(code) in PHRASE_DELIMITERS for code in range(256))


@dataclass(frozen=True)
class MergeConfig:
    """Shard and task sizing options. These do not affect the results."""

    # Target bytes of input text per shard and per merge task.
    shard_bytes: int = 4 << 20
    task_bytes: int = 8 << 20
    # Number of ranges that each task splits its output into.
    fan_out: int = 128


class PhraseCounts:
    """Counts of phrases of up to `max_words` words that occur at least `min_count` times in a `lang`'s `text`.

    Neither column may be null. The count of the empty phrase is the language's total word count.
    """

    def __init__(
        self,
        texts: DataFrame,
        max_words: int,
        min_count: int,
        size: MergeConfig = MergeConfig(),
    ):
        prefer_small_batches(texts.sparkSession)
        self._max_words = max_words
        self._min_count = min_count
        self._size = size
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        self._tasks = math.ceil(total_bytes / size.task_bytes)
        self._levels = next(
            levels for levels in count(1) if size.fan_out**levels >= self._tasks
        )
        self._cuts = _sample_range_boundaries(
            texts, total_bytes, size.fan_out**self._levels, max_words
        )

        def merge_range(table: pa.Table) -> pa.Table:
            return _transducer_rows(
                union(_deserialize_automata(table), min_count),
                [],
                table["range"][0].as_py(),
                0,
            )

        self._transducers = stored(
            self._by_range(texts)
            .groupBy("range")
            .applyInArrow(merge_range, _TRANSDUCER_SCHEMA)
        )

    def frequent(self) -> DataFrame:
        """Return each frequent `phrase` with its `lang` and `count`."""

        def decode_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _to_count_batch(phrase_counts(transducer))
                for batch in batches
                for transducer in _deserialize_automata(batch)
            )

        return self._totals(self._transducers.mapInArrow(decode_counts, _COUNT_SCHEMA))

    def within(self, texts: DataFrame) -> DataFrame:
        """Return the rows of `frequent` for all phrases contained in `texts`. A few extra phrases may be included.

        The texts are converted to acceptors, partitioned into the same ranges and composed with each range's transducer.
        """

        def look_up_counts(acceptors: pa.Table, transducers: pa.Table) -> pa.Table:
            if not len(transducers):
                return pa.table({})
            return pa.table(
                _to_count_batch(
                    compose(
                        _deserialize_automata(acceptors),
                        *_deserialize_automata(transducers),
                    )
                )
            )

        cogrouped = (
            self._by_range(texts)
            .groupBy("range")
            .cogroup(self._transducers.groupBy("range"))
        )
        return self._totals(cogrouped.applyInArrow(look_up_counts, _COUNT_SCHEMA))

    def _totals(self, partial_counts: DataFrame) -> DataFrame:
        """Sum per-range counts and apply `min_count`. A prefix that spans a boundary has counts in several ranges."""
        totals = partial_counts.groupBy("lang", "phrase").agg(
            F.sum("count").alias("count")
        )
        return totals.where(F.col("count") >= self._min_count)

    def _by_range(self, texts: DataFrame) -> DataFrame:
        """Build partial count transducers for the texts, each limited to a single finest-level range."""
        fan_out = self._size.fan_out

        def merge_and_split(table: pa.Table, boundaries: pa.Table) -> pa.Table:
            if not len(table):
                return pa.table({})
            cuts = boundaries["cuts"][0].as_py() if len(boundaries) else []
            first_range = table["range"][0].as_py() * fan_out
            bucket_id = table["lot"][0].as_py()
            return _transducer_rows(
                union(_deserialize_automata(table)), cuts, first_range, bucket_id
            )

        root_boundaries = [
            [bytes(word) for word in path]
            for row in self._cuts_at_level(0).collect()
            for path in row.cuts
        ]
        build = partial(
            _build_transducers,
            cuts=root_boundaries,
            max_words=self._max_words,
            shard_bytes=self._size.shard_bytes,
        )
        transducers = texts.select("lang", "text").mapInArrow(build, _TRANSDUCER_SCHEMA)
        for level in range(1, self._levels):
            num_buckets = F.lit(math.ceil(self._tasks / fan_out**level)).cast("long")
            salted_df = transducers.withColumn(
                "lot", F.pmod(F.xxhash64("range", "origin"), num_buckets)
            )
            boundary_df = self._cuts_at_level(level).withColumn(
                "lot", F.explode(F.sequence(F.lit(0), num_buckets - 1))
            )
            cogrouped = salted_df.groupBy("range", "lot").cogroup(
                boundary_df.groupBy("range", "lot")
            )
            transducers = cogrouped.applyInArrow(merge_and_split, _TRANSDUCER_SCHEMA)
        return transducers

    def _cuts_at_level(self, level: int) -> DataFrame:
        """Return the sorted boundaries (`cuts`) that split each parent `range`, fewer than `fan_out` per range."""
        parent_stride, child_stride = (
            self._size.fan_out ** (self._levels - depth) for depth in (level, level + 1)
        )
        boundary_df = self._cuts.where(
            f"number % {child_stride} = 0 AND number % {parent_stride} <> 0"
        )
        grouped = boundary_df.groupBy(
            F.expr(f"number div {parent_stride}").alias("range")
        )
        return grouped.agg(
            F.sort_array(F.collect_list("path"))
            .cast("array<array<binary>>")
            .alias("cuts")
        )


def _sample_range_boundaries(
    texts: DataFrame, total_bytes: int, num_ranges: int, max_words: int
) -> DataFrame:
    """Sample text positions to pick the first `path` of each range `number`. This only affects load balancing."""
    num_samples = F.floor(
        F.octet_length("text") * (_SAMPLES_PER_RANGE * num_ranges / total_bytes)
        + F.rand(0)
    )
    exploded_df = texts.select(
        "lang", "text", F.explode(F.array_repeat(F.lit(0), num_samples.cast("int")))
    )
    excerpt = F.substring(
        "text", (F.rand(1) * F.length("text")).cast("int"), _SAMPLE_CHARS
    )
    segment = ascii_lower(
        F.regexp_extract(
            excerpt, f"[ \t{PHRASE_DELIMITERS}]+([^{PHRASE_DELIMITERS}]*)", 1
        )
    )
    path = F.concat(F.array("lang"), F.slice(F.split(segment, "[ \t]+"), 1, max_words))
    sample_df = stored(exploded_df.select(path.alias("path")))
    ranked_df = OrderedGroups.of(sample_df, [], ["path"]).numbered("place").rows()
    range_id = F.floor(F.col("place") * (num_ranges / (sample_df.count() + 1))).alias(
        "number"
    )
    return stored(ranked_df.groupBy(range_id).agg(F.min("path").alias("path")))


def _build_transducers(
    batches: Iterator[pa.RecordBatch],
    cuts: Sequence[list[bytes]],
    max_words: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for shard_id, shard in enumerate(
        _iter_shards(batches, shard_bytes), TaskContext.get().partitionId() << 32
    ):
        yield from _transducer_rows(
            _extract_paths(shard, max_words).ascending(), cuts, 0, shard_id
        ).to_batches()


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in byte_chunks(batch["text"], shard_bytes)
    ):
        buffer.append(chunk)
        if 2 * sum(chunk.nbytes for chunk in buffer) >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _extract_paths(shard: pa.RecordBatch, max_words: int) -> Paths:
    words = split_words(shard["text"], f"\t{PHRASE_DELIMITERS}".encode(), lower=True)
    is_delimiter = np.frombuffer(
        flatten_bytes(shard["text"])[0].tobytes().translate(_DELIMITER_MASK), np.bool_
    )
    doc_indices = words.owners
    segment_ids = np.flatnonzero(is_delimiter).searchsorted(words.starts) + doc_indices
    vocabulary, word_ids = alphabet(words.vocabulary, shard["lang"].cast(pa.binary()))

    labels = np.full((len(segment_ids), 1 + max_words), NO_WORD, np.int32)
    labels[:, 0], token_labels = (
        word_ids[len(words.vocabulary) + doc_indices],
        word_ids[words.ids],
    )
    for offset in range(max_words):
        valid_starts = np.flatnonzero(
            segment_ids[offset:] == segment_ids[: len(segment_ids[offset:])]
        )
        labels[valid_starts, 1 + offset] = token_labels[valid_starts + offset]
    return Paths(vocabulary, labels, np.ones(len(labels), np.int64))


def _transducer_rows(
    paths: Paths, cuts: Sequence[list[bytes]], first_range: int, origin: int
) -> pa.Table:
    serialized = {
        first_range + index: Automaton.of(range_paths).to_bytes()
        for index, range_paths in paths.split(cuts)
    }
    range_ids = pa.array(serialized.keys(), pa.int64())
    automata = pa.array(serialized.values(), pa.binary())
    return pa.table(
        {
            "range": range_ids,
            "origin": np.full(len(serialized), origin),
            "automaton": automata,
        }
    )


def _deserialize_automata(table: pa.Table | pa.RecordBatch) -> list[Automaton]:
    return [Automaton.from_bytes(value.as_py()) for value in table["automaton"]]


def _to_count_batch(phrases: Paths) -> pa.RecordBatch:
    paths = phrases.as_lists().cast(pa.list_(pa.string()))
    columns = [
        pc.list_element(paths, 0),
        pc.binary_join(pc.list_slice(paths, 1), " "),
        phrases.counts,
    ]
    return pa.record_batch(columns, ["lang", "phrase", "count"])
