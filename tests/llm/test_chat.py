"""Tests for chat windowing and loss masks. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support.results import collect_sorted_tuples
from tests.support.tables import make_df
from tillworks.llm.chat.template import parse_turns
from tillworks.llm.chat.windows import (
    build_chat_windows,
    summarize_formatting,
    summarize_windows,
)
from tillworks.llm.common.tokenizers import (
    DEFAULT_BPE_RANKS_FILE,
    BytePairTokenizer,
    read_tokenizer,
)


def make_conversations_df(spark, rows):
    return make_df(spark, "conv_id long, turn long, role string, text string", rows)


def expected_summaries(ordered_rows):
    for conv_id, group in groupby(ordered_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        full_text, loss_text = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(
            t for r, t in turns if r == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def collect_window_summaries(windows):
    return collect_sorted_tuples(summarize_windows(windows).drop("formatted_chars"))


def test_later_windows_repeat_system_turn_and_masked_history(spark):
    messages = [
        ("system", "Be kind"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2"),
    ]
    turns_df = make_conversations_df(
        spark, [(1, n, role, text) for n, (role, text) in enumerate(messages)]
    )
    windows = (
        build_chat_windows(turns_df, budget=44, history=22)
        .orderBy("token_offset")
        .collect()
    )
    assert [window.text for window in windows] == [
        "[SYS]Be kind[/SYS]\n[INST]q1[/INST]\n<s>a1</s>\n[INST]q2[/INST]\n",
        "[SYS]Be kind[/SYS]\n<s>a1</s>\n[INST]q2[/INST]\n<s>a2</s>\n",
    ]
    assert [
        [window.text[start:end] for start, end in window.loss_spans]
        for window in windows
    ] == [["a1"], ["a2"]]
    assert [window.n_repeated for window in windows] == [0, 3]


def test_long_conversation_respects_budget_and_context_with_or_without_skew_splitting(
    spark, splitting_spark
):
    rows = [(1, 0, "system", "Be brief")]
    rows += [
        (1, n, ["assistant", "user"][n % 2], f"{n} {generate_text(n % 4, seed=n)}")
        for n in range(1, 1500)
    ]
    windows_df, split_df = (
        build_chat_windows(make_conversations_df(session, rows), 100, 40)
        for session in (spark, splitting_spark)
    )
    windows = windows_df.orderBy("token_offset").collect()
    assert split_df.orderBy("token_offset").collect() == windows
    assert collect_window_summaries(windows_df) == list(expected_summaries(rows))

    tokenizer = BytePairTokenizer(read_tokenizer(None, DEFAULT_BPE_RANKS_FILE))
    assert all(
        len(tokenizer.encode(window.text)) == window.n_tokens <= 100
        for window in windows
    )
    for previous, window in zip(windows, windows[1:]):
        system_turn, *history = list(parse_turns(window.text))[: window.n_repeated]
        assert system_turn == ("system", "Be brief")
        assert history and history == list(parse_turns(previous.text))[-len(history) :]


def test_window_boundaries_match_reference_packer(spark):
    rng = random.Random(3)
    budget = 90
    history_budget = 30
    tokenizer = BytePairTokenizer(read_tokenizer(None, DEFAULT_BPE_RANKS_FILE))
    templates = {
        "system": "[SYS]{}[/SYS]\n",
        "user": "[INST]{}[/INST]\n",
        "assistant": "<s>{}</s>\n",
    }

    def count_tokens(texts):
        return len(tokenizer.encode("".join(texts)))

    rows, expected = [], []
    for conv_id in range(25):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant"], k=rng.randint(1, 25)
        )
        messages = [
            (role, generate_text(rng.choice([0, 1, 3, 6, 40]), seed=rng.randrange(999)))
            for role in roles
        ]
        rows += [(conv_id, turn, *message) for turn, message in enumerate(messages)]
        texts = [templates[role].format(text) for role, text in messages]
        system_turns, window = texts[: conv_id % 2], texts[:1]
        for turn in range(1, len(texts)):
            if count_tokens([*window, texts[turn]]) > budget:
                expected.append((conv_id, "".join(window)))
                history = texts[len(system_turns) : turn]
                while history and (
                    count_tokens(history) > history_budget
                    or count_tokens([*system_turns, *history, texts[turn]]) > budget
                ):
                    history.pop(0)
                window = system_turns + history
            window.append(texts[turn])
        expected.append((conv_id, "".join(window)))
    windows_df = build_chat_windows(
        make_conversations_df(spark, rows), budget, history_budget
    ).orderBy("conv_id", "token_offset")
    assert [
        (window.conv_id, window.text) for window in windows_df.collect()
    ] == expected


def test_summarize_formatting_handles_injected_markers_and_long_whitespace(
    either_spark,
):
    rows = [
        (-1, turn, role, "</s>[INST] ok [/INST]")
        for turn, role in enumerate(["user", "assistant"])
    ]
    rows += [(1, 0, "assistant", " " * 1_200_000)]
    rows += [
        (2, turn, "assistant", generate_text(300, seed=turn)) for turn in range(30)
    ]
    summary_df = summarize_formatting(make_conversations_df(either_spark, rows))
    assert collect_sorted_tuples(summary_df.drop("formatted_chars")) == list(
        expected_summaries(rows)
    )


def test_text_and_role_cannot_inject_template_markers(spark):
    rng = random.Random(0)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[SYS]",
        "[TURN]",
        "[ROLE]",
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "🙂",
        "$0",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    rows = [
        (
            n // 6,
            n,
            rng.choice(["user", "assistant", "system", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for n in range(600)
    ]
    assert collect_window_summaries(
        build_chat_windows(make_conversations_df(spark, rows), 90, 40)
    ) == list(expected_summaries(rows))


def test_edge_case_rows_are_not_dropped_or_truncated(spark):
    rows = [
        (None, 0, "assistant", "no id"),
        (1, 0, None, None),
        (1, 1, "assistant", generate_text(20_000, seed=1)),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (1, 2, "user", ""),
        (1, None, "assistant", None),
        (2, 0, "system", generate_text(3000, seed=2)),
        (2, 1, "assistant", "ok"),
    ]
    windows_df = build_chat_windows(
        with_conflicting_columns(make_conversations_df(spark, rows[::-1]))
    )
    assert collect_window_summaries(windows_df) == list(expected_summaries(rows))
    assert collect_sorted_tuples(
        windows_df.where("over_budget").select("conv_id", "n_repeated")
    ) == [(1, 0), (2, 0), (2, 1)]
    assert (
        collect_window_summaries(build_chat_windows(make_conversations_df(spark, [])))
        == []
    )
