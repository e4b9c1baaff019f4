"""Split conversations into windows of complete turns that fit a token budget.

A running sum assigns each turn its token offset, even in conversations too long for a single task. The
offset splits a conversation into chunks (the `chapter` column) of many windows each. Each chunk is packed
independently from its own turns, the system turn and the few preceding turns that may be repeated as context.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.chat import template
from tillworks.llm.common.batches import prefer_small_batches
from tillworks.llm.common.texts import sanitize_utf8
from tillworks.llm.common.tokenizers import (
    DEFAULT_BPE_RANKS_FILE,
    BytePairTokenizer,
    read_tokenizer,
)
from tillworks.operators.joins import union_all
from tillworks.operators.ordered import OrderedGroups, running_min, running_sum

WINDOW_SCHEMA = (
    "conv_id long, token_offset long, text string, n_tokens long, n_repeated int, "
    "loss_spans array<struct<start: int, end: int>>, over_budget boolean"
)
SUMMARY_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

_BUDGETS_PER_CHUNK = 64
_ROWS_PER_BATCH = 1000


def build_chat_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format conversations (`conv_id`, `turn`, `role`, `text`) as windows of at most `budget` tokens.

    The output follows `WINDOW_SCHEMA`. Each turn is new in exactly one window, and `token_offset` orders
    the windows of a conversation. Later windows start with `n_repeated` context turns: the system turn,
    if the conversation starts with one, and the most recent complete turns that fit in `history` tokens.
    `loss_spans` holds the code point ranges of new assistant texts only, so a repeated response is never
    trained on twice. Turns are never truncated: one that does not fit alongside the system turn gets its
    own window, flagged `over_budget`.

    A null role or text is treated as empty. Null turn numbers sort last. Rows with duplicate turn numbers
    are all kept, ordered by role and then by text hash. Rows with a null `conv_id` form a single
    conversation. Other columns are ignored, and empty input produces no windows.
    """
    return union_all(_pack_conversations(turns, budget, history, tokenizer_path))


def summarize_formatting(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Run `build_chat_windows` and `summarize_windows`, without reshuffling conversations that fit in one task."""
    colocated, *distributed = _pack_conversations(
        turns, budget, history, tokenizer_path
    )
    local_summaries = _map_groups(
        colocated, ["conv_id"], "token_offset", _summarize, SUMMARY_SCHEMA
    )
    return union_all([local_summaries, *map(summarize_windows, distributed)])


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Summarize each conversation from its windows alone, as `SUMMARY_SCHEMA` rows to validate against the input.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover all text under the loss mask, after unescaping. The digests are order-dependent,
    so the windows of a conversation are streamed one at a time, in order.
    """
    projected = windows.select(
        "conv_id", "token_offset", "text", "n_repeated", "loss_spans"
    )
    return _map_groups(
        projected.repartition("conv_id"),
        ["conv_id"],
        "token_offset",
        _summarize,
        SUMMARY_SCHEMA,
    )


def _pack_conversations(
    turns: DataFrame, budget: int, history: int, tokenizer_path: str | None
) -> list[DataFrame]:
    """Return a DataFrame of windows for conversations that fit in one task, then one for longer ones, if any."""
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget.")
    prefer_small_batches(turns.sparkSession)
    order_cols = ["unnumbered", "turn", "role", "tie"]
    system_turn = F.when(F.col("role") == template.SYSTEM, F.struct("text", "tokens"))
    rendered = _render_turns(
        turns, read_tokenizer(tokenizer_path, DEFAULT_BPE_RANKS_FILE)
    )
    first_turn = running_min(
        F.struct(*order_cols, system_turn.alias("system")), unbounded=True
    )
    with_offsets = OrderedGroups.of(rendered, ["conv_id"], order_cols).running(
        through=running_sum("tokens"), opener=first_turn
    )
    chunked_dfs = [_assign_chunks(with_offsets.whole, budget, history)]
    if with_offsets.sliced is not None:
        chunked_dfs.append(
            _assign_chunks(with_offsets.sliced, budget, history).repartition(
                "conv_id", "chapter"
            )
        )
    pack = partial(_pack_chunk, budget=budget, history=history)
    return [
        _map_groups(df, ["conv_id", "chapter"], "through", pack, WINDOW_SCHEMA)
        for df in chunked_dfs
    ]


def _render_turns(turns: DataFrame, rank_file: bytes) -> DataFrame:
    """Render each turn's templated `text`, with its token count (`tokens`) and, for assistant turns, `target` span.

    A rendered turn ends with a newline before the next marker, where the tokenizer always splits, so
    per-turn token counts sum to the token count of the window.
    """

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = BytePairTokenizer(rank_file)
        return (
            pa.array(
                [len(tokenizer.encode(text.as_py())) for text in texts], pa.int64()
            )
            for texts in batches
        )

    role = sanitize_utf8("role")
    text = sanitize_utf8("text")
    rendered = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        F.xxhash64(text).alias("tie"),
        F.concat(
            template.opening(role),
            template.escape_markers(text),
            template.turn_suffix(role),
        ).alias("text"),
    )
    body_span = F.array(
        F.length(template.opening(role)),
        F.length("text") - F.length(template.turn_suffix(role)),
    )
    return rendered.withColumns(
        {
            "tokens": count_tokens("text"),
            "target": F.when(role == template.ASSISTANT, body_span),
        }
    )


def _assign_chunks(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Assign each turn to its chunk, and replicate it to the next chunk if it may be needed there as context."""
    chunk_size = _BUDGETS_PER_CHUNK * budget
    own_chunk, last_chunk = (
        F.expr(f"(through - tokens + {lookahead}) DIV {chunk_size}")
        for lookahead in (0, history)
    )
    return turns.withColumn(
        "chapter", F.explode(F.sequence(own_chunk, last_chunk))
    ).select(
        *["conv_id", "chapter", "through", "tokens", "text", "target"],
        (F.col("chapter") == own_chunk).alias("is_new"),
        F.when(F.expr("chapter > 0 OR through = tokens"), F.col("opener.system")).alias(
            "system"
        ),
    )


def _pack_chunk(rows: Iterable[dict], budget: int, history: int) -> Iterator[dict]:
    turns = list(rows)
    ends = [turn["through"] for turn in turns]
    starts = [turn["through"] - turn["tokens"] for turn in turns]
    first_new = sum(not turn["is_new"] for turn in turns)
    while first_new < len(turns):
        system_turn = turns[0]["system"] if starts[first_new] else None
        system_tokens = system_turn["tokens"] if system_turn else 0
        # Limit the history so that the first new turn fits and the system turn is not included twice.
        min_offset = max(
            starts[first_new] - history,
            ends[first_new] - (budget - system_tokens),
            system_tokens,
        )
        history_start = bisect_left(starts, min_offset, hi=first_new)
        stop = bisect_right(
            ends, starts[history_start] + budget - system_tokens, lo=first_new + 1
        )

        context = (
            [system_turn, *turns[history_start:first_new]]
            if system_turn
            else turns[history_start:first_new]
        )
        text, loss_spans = "".join(turn["text"] for turn in context), []
        for turn in turns[first_new:stop]:
            if turn["target"]:
                loss_spans.append(
                    tuple(len(text) + offset for offset in turn["target"])
                )
            text += turn["text"]
        n_tokens = system_tokens + ends[stop - 1] - starts[history_start]
        yield {
            "conv_id": turns[0]["conv_id"],
            "token_offset": starts[first_new],
            "text": text,
            "n_tokens": n_tokens,
            "n_repeated": len(context),
            "loss_spans": loss_spans,
            "over_budget": n_tokens > budget,
        }
        first_new = stop


def _summarize(windows: Iterable[dict]) -> Iterator[dict]:
    summary = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for window in windows:
        summary["conv_id"] = window["conv_id"]
        summary["formatted_chars"] += len(window["text"])
        for role, text in islice(
            template.parse_turns(window["text"]), window["n_repeated"], None
        ):
            summary["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = template.unescape_markers(
                window["text"][span["start"] : span["end"]]
            )
            summary["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    yield summary | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_groups(
    rows: DataFrame,
    keys: list[str],
    order_col: str,
    func: Callable[[Iterable[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Stream each group's rows through `func` in sorted order. A group must not span partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        results = (
            result
            for _, group in groupby(records, itemgetter(*keys))
            for result in func(group)
        )
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return rows.sortWithinPartitions(*keys, order_col).mapInArrow(map_partition, schema)
