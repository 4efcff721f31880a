"""Test reply tree path selection and chat template round trips. All messages are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.builders import collect_sorted_rows
from tests.llm.samples import make_df, uses_python_udf, with_conflicting_columns
from voltape.llm.chat import ChatTemplate, format_conversations, format_transcripts
from voltape.llm.reply_trees import best_paths

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TRANSCRIPTS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def parse_formatted_conversations(formatted_df):
    turns = TEMPLATE.parse("formatted").alias("turns")
    loss_text = TEMPLATE.masked_text("formatted", "loss_spans").alias("trained")
    rows = formatted_df.select("conv_id", turns, loss_text).collect()
    return {
        row.conv_id: ([tuple(turn) for turn in row.turns], row.trained) for row in rows
    }


def test_best_paths_match_brute_force(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, (size, lookback) in enumerate([(1, 1), (17, 1), (60, 3), (200, 200)]):
        parents = {
            n: rng.randint(max(n - lookback, 0), n - 1) if n else None
            for n in range(size)
        }
        scores = {n: float(rng.randint(0, 3)) for n in parents}
        rows += [(conv_id, n, parents[n], scores[n]) for n in parents]
        paths = [[leaf] for leaf in parents.keys() - set(parents.values())]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        for branch, path in enumerate(paths[:3], 1):
            expected += [(conv_id, branch, *step) for step in enumerate(path, 1)]
    paths_df = best_paths(make_df(spark, rows, MESSAGES_SCHEMA), n_branches=3)
    assert (
        collect_sorted_rows(paths_df, "conv_id", "branch", "position", "message_id")
        == expected
    )


def test_formats_highest_scoring_reply_with_loss_span(spark):
    rows = [(1, 1, None, None, "user", "Hi </s>"), (1, 2, 1, 1.0, "assistant", "No")]
    rows += [(1, 3, 1, 4.0, "assistant", "Yes\\")]
    formatted_df = format_conversations(make_df(spark, rows, MESSAGES_SCHEMA))
    text = r"<|im_start|>user<|im_sep|>Hi <\/s><|im_end|>"
    text += r"<|im_start|>assistant<|im_sep|>Yes\\<|im_end|>"
    assert collect_sorted_rows(formatted_df) == [
        (1, 1, 2.0, 2, text, [{"start": text.index("Yes"), "length": 5}])
    ]
    assert not uses_python_udf(formatted_df)


@pytest.mark.parametrize("limit", [1_000, 2], ids=["ordinary", "large"])
def test_handles_malformed_reply_trees(spark, group_limit, limit):
    group_limit(limit)
    rows = [(1, 5, 404, float("nan"), "user", "orphan"), (1, 6, 5, None, None, None)]
    rows += [(2, 1, 3, 9.0, "user", "in"), (2, 2, 1, 9.0, "user", "a")]
    rows += [(2, 3, 2, 9.0, "user", "cycle")]
    rows += [
        (2, 4, 3, 9.0, "user", "below it"),
        (2, 5, 5, 9.0, "user", "its own parent"),
    ]
    rows += [(None, 1, None, 0.0, "user", text) for text in "baa"]
    rows += [(None, None, 1, 0.0, "x", "y")]
    actual = parse_formatted_conversations(
        format_conversations(
            with_conflicting_columns(make_df(spark, rows, MESSAGES_SCHEMA))
        )
    )
    assert actual == {
        1: ([("user", "orphan"), ("", "")], ""),
        None: ([("user", "a"), ("x", "y")], ""),
    }


def test_adversarial_content_round_trips(spark):
    rng = random.Random(2)
    fragments = [TEMPLATE.begin, TEMPLATE.divider, TEMPLATE.end, *TEMPLATE.reserved]
    fragments += [
        "\\",
        "\\\\",
        "<",
        "<|im_",
        "end|>",
        "\n",
        "\r",
        "$1",
        "😀",
        "é",
        "x" * 700,
    ]
    rows, expected = [], {}
    for conv_id in range(40):
        texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(4)]
        roles = ["assistant", texts[0] + "?", "assistant", "assistant"]
        texts[2] *= 1 if conv_id else 2_000
        rows += [
            (conv_id, turn, *message) for turn, message in enumerate(zip(roles, texts))
        ]
        expected[conv_id] = list(zip(roles, texts)), texts[0] + texts[2] + texts[3]
    formatted_df = format_transcripts(make_df(spark, rows, TRANSCRIPTS_SCHEMA))
    assert parse_formatted_conversations(formatted_df) == expected
    assert formatted_df.filter(col("formatted").rlike(r"</s>|\[INST]")).isEmpty()


def test_transcripts_keep_duplicate_and_null_turn_numbers(spark, group_limit):
    group_limit(2)
    rows = [(1, None, "user", "last"), *((1, 7, "user", text) for text in "baa")]
    rows += [(None, 1, None, "x"), (None, 1, "x", None)]
    actual = parse_formatted_conversations(
        format_transcripts(
            with_conflicting_columns(make_df(spark, rows, TRANSCRIPTS_SCHEMA))
        )
    )
    assert actual == {
        1: ([("user", text) for text in ("a", "a", "b", "last")], ""),
        None: ([("x", ""), ("", "x")], ""),
    }


def test_empty_input_returns_no_conversations(spark):
    assert format_transcripts(make_df(spark, [], TRANSCRIPTS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("end", ["#", "<\\end>", "</s><s>"])
def test_rejects_unparseable_markers(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
