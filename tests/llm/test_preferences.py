"""Test shared prompts and completion masks in preference pairs. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from goalpost.llm.preferences import format_preferences
from goalpost.llm.queries import BYTE_TOKENIZER
from goalpost.llm.tokenizing import JsonTokenizer
from goalpost.operators import series
from tests.llm.samples import library_tokenizer, generate_text
from tests.support import assert_same_rows, create_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return JsonTokenizer(BYTE_TOKENIZER, plain_specials=True)


def table(spark, conversations):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    return create_df(spark, TURN_SCHEMA, rows[::-1])


def chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_pair(chosen, rejected):
    prefix_len = 0
    while (
        prefix_len < min(len(chosen), len(rejected))
        and chosen[prefix_len] == rejected[prefix_len]
    ):
        prefix_len += 1
    completions = chosen[prefix_len:], rejected[prefix_len:]
    replies = (
        [text for role, text in completion if role == "assistant"]
        for completion in completions
    )
    targets = ["".join(f"{text}<|im_end|>" for text in texts) for texts in replies]
    status = "identical" if chosen == rejected else "ok" if all(targets) else "no_reply"
    return (
        status,
        prefix_len,
        chatml(chosen[:prefix_len]),
        *map(chatml, completions),
        *targets,
    )


def collect_decoded_pairs(formatted):
    """Yield each pair in ``reference_pair`` format, with parts concatenated and token IDs decoded."""
    decode = library_tokenizer(BYTE_TOKENIZER).decode
    parts = defaultdict(list)
    for row in sorted(formatted.toArrow().to_pylist(), key=lambda row: row["part"]):
        parts[row["conv_id"], row["status"], row["n_prompt_turns"]].append(row)
    for key, rows in parts.items():
        texts, targets = [], []
        for column in ("prompt", "chosen", "rejected"):
            ids = [token_id for row in rows for token_id in row[f"{column}_ids"]]
            texts.append("".join(row[column] for row in rows))
            assert decode(ids) == texts[-1]
            if column != "prompt":
                mask = [
                    is_target for row in rows for is_target in row[f"{column}_mask"]
                ]
                targets.append(
                    decode(
                        [
                            token_id
                            for token_id, is_target in zip(ids, mask, strict=True)
                            if is_target
                        ]
                    )
                )
        yield *key, *texts, *targets


def generate_pairs(count, longest):
    rng = random.Random(count)

    def generate_turns(max_turns):
        roles = ["user", "assistant", "assistant"]
        texts = ["yes", "", " é\n", "<|endoftext|>"]
        length = rng.randint(0, max_turns)
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(length)]

    prompts = [[("system", "be brief"), *generate_turns(longest)] for _ in range(count)]
    return [[prompt + generate_turns(3) for prompt in prompts] for _ in range(2)]


def test_random_pairs_match_reference(spark, tokenizer):
    chosen, rejected = generate_pairs(200, longest=3)
    formatted = format_preferences(
        table(spark, chosen), table(spark, rejected), tokenizer
    )
    expected = [
        (conv_id, *reference_pair(*pair))
        for conv_id, pair in enumerate(zip(chosen, rejected))
    ]
    assert_same_rows(collect_decoded_pairs(formatted), expected)
    assert {row[1] for row in expected} == {"ok", "identical", "no_reply"}


def test_large_conversation_is_split_into_parts_losslessly(
    spark, tokenizer, monkeypatch
):
    monkeypatch.setattr(series, "MIN_SLICE_ROWS", 50)
    chosen, rejected = generate_pairs(3, longest=900)
    chosen[0].append(("assistant", generate_text(5000, 0)))
    input_dfs = table(spark, chosen), table(spark, rejected)
    formatted = format_preferences(*input_dfs, tokenizer, part_bytes=2000).cache()
    expected = [
        (conv_id, *reference_pair(*pair))
        for conv_id, pair in enumerate(zip(chosen, rejected))
    ]
    assert_same_rows(collect_decoded_pairs(formatted), expected)
    assert (
        formatted.count() > 20 and formatted.filter("length(prompt) > 2100").isEmpty()
    )
    formatted.unpersist()


def test_handles_edge_case_turns(spark, tokenizer):
    shared = [
        (1, None, None, None),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    chosen = [
        *shared,
        (1, 9, "assistant", "x<|im_end|>"),
        (None, 0, "assistant", "alone"),
    ]
    input_dfs = [
        create_df(spark, TURN_SCHEMA, rows).selectExpr(
            "*", "7 AS side", "'x' AS status"
        )
        for rows in (chosen, [*shared[:3], (1, 9, "assistant", "y")])
    ]
    formatted = format_preferences(*input_dfs, tokenizer)
    prompt = chatml([("unknown", ""), ("user", "a"), ("user", "b")])
    assert_same_rows(
        formatted.select("conv_id", "status", "prompt", "chosen"),
        [
            (1, "ok", prompt, chatml([("assistant", "x< |im_end|>")])),
            (None, "no_reply", "", chatml([("assistant", "alone")])),
        ],
    )
    assert format_preferences(table(spark, []), table(spark, []), tokenizer).isEmpty()
