"""Test preference pair formatting against a reference implementation. All chat turns are synthetic."""

from itertools import takewhile

import pytest

from pairloom.functions.prompts import ChatTemplate
from pairloom.llm import jobs
from pairloom.llm.preferences import format_preferences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_arrow_table, write_tables

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
START_TURN, END_TURN = 50258, 50257
TEMPLATE = ChatTemplate(opening="<s>")

QUESTION = ("user", "Why?")
GOOD = ("assistant", "Because.")
BAD = ("assistant", "No <|endoftext|>")
LONG_CONVERSATION = [
    ("user" if n % 2 else "assistant", f"turn {n}") for n in range(1200)
]
PAIRS = [
    (
        [("system", "Be brief."), QUESTION, GOOD],
        [("system", "Be brief."), QUESTION, BAD],
    ),
    ([QUESTION, GOOD, QUESTION, GOOD], [QUESTION, BAD, QUESTION, GOOD]),
    ([QUESTION, GOOD], [QUESTION, GOOD]),
    ([QUESTION, GOOD], [QUESTION, GOOD, QUESTION, BAD]),
    ([QUESTION, GOOD], [("system", "Why?"), GOOD]),
    ([QUESTION, GOOD], []),
    (
        [(None, "Why?"), *(("assistant", text) for text in EDGE_CASE_TEXTS)],
        [QUESTION, ("assistant", generate_text(0, 50_000))],
    ),
    ([*LONG_CONVERSATION, GOOD], [*LONG_CONVERSATION[:1100], BAD]),
]


def expected_row(chosen, rejected):
    chosen, rejected = (
        [(role or "user", text or "") for role, text in turns]
        for turns in (chosen, rejected)
    )
    n_shared = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
    )
    texts = list(
        {
            "<s>",
            *(part for role, text in chosen + rejected for part in (f"{role}\n", text)),
        }
    )
    ids_by_text = dict(
        zip(texts, get_reference_token_ids(jobs.BYTE_VOCABULARY, texts, plain=True))
    )

    def render_turns(turns, add_opening):
        text, ids = (
            ("<s>", [*ids_by_text["<s>"]]) if add_opening and turns else ("", [])
        )
        mask = [0] * len(ids)
        for role, content in turns:
            header = [START_TURN, *ids_by_text[f"{role}\n"]]
            body = [*ids_by_text[content], END_TURN]
            text += f"<|start_turn|>{role}\n{content}<|eot_id|>"
            ids += header + body
            mask += [0] * len(header) + [int(role == "assistant")] * len(body)
        return text, ids, mask

    completions = [
        render_turns(turns[n_shared:], not n_shared) for turns in (chosen, rejected)
    ]
    is_trainable = all(any(mask) for _, _, mask in completions)
    return [
        n_shared,
        *render_turns(chosen[:n_shared], True)[:2],
        *completions[0],
        *completions[1],
    ], is_trainable


@pytest.mark.parametrize(
    ("limits", "n_parts"),
    [({}, 1), ({"turns_per_row": 256}, 5), ({"turns_per_row": 1201}, 1)],
)
def test_formatting_matches_reference_with_sparse_and_mismatched_turn_numbers(
    spark, limits, n_parts
):
    def make_turns_df(side):
        turns = [
            (conv_id, n, turn)
            for conv_id, pair in enumerate(PAIRS)
            for n, turn in enumerate(pair[side])
        ]
        rows = [(conv_id, [1000 * n, n + 1][side], *turn) for conv_id, n, turn in turns]
        return with_conflicting_columns(
            spark.createDataFrame(
                [*rows[::-1], rows[0], rows[-1], (None, 0, *GOOD)], TURN_SCHEMA
            )
        )

    rows = sorted(
        format_preferences(
            make_turns_df(0), make_turns_df(1), jobs.BYTE_VOCABULARY, TEMPLATE, **limits
        ).collect()
    )

    assert len(rows) == len(PAIRS) - 1 + n_parts
    for conv_id, pair in enumerate(PAIRS):
        first, *rest = parts = [row for row in rows if row.conv_id == conv_id]
        concatenated, (expected, is_trainable) = list(first[3:-1]), expected_row(*pair)
        for part in rest:
            concatenated = [acc + value for acc, value in zip(concatenated, part[3:-1])]
        assert concatenated == expected
        assert {(row.n_parts, row.trainable) for row in parts} == {
            (len(parts), is_trainable and not rest)
        }


def test_handles_duplicate_and_null_turn_numbers_and_empty_input(
    spark, tmp_path, capsys
):
    prompt_rows = [(1, 0, "user", "b"), (1, 0, "user", "a")]
    tables = {
        "chosen": [(1, None, *GOOD), *prompt_rows],
        "rejected": [(1, None, *BAD), *prompt_rows],
    }
    data_dir = write_tables(
        tmp_path,
        **{
            name: to_arrow_table("conversations", rows) for name, rows in tables.items()
        },
    )

    pairs_df = jobs.build_preference_pairs(spark, data_dir)

    pairs_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    [pair] = pairs_df.collect()
    assert (
        pair.prompt == "<|start_turn|>user\na<|eot_id|><|start_turn|>user\nb<|eot_id|>"
    )
    assert (
        pair.chosen == "<|start_turn|>assistant\nBecause.<|eot_id|>" and pair.trainable
    )
    empty_df = spark.createDataFrame([], TURN_SCHEMA)
    assert format_preferences(empty_df, empty_df, jobs.BYTE_VOCABULARY).count() == 0
