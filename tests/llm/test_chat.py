"""Test that conversation formatting round-trips losslessly. All turns are synthetic test data."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df
from tripledger.llm.chat import (
    ChatTemplate,
    ControlStringEscaper,
    decode_conversations,
    digest_conversations,
    format_conversations,
)
from tripledger.llm.queries import BYTE_TOKENIZER
from tripledger.llm.vocabulary import resolve_tokenizer_path

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MARKERS = ChatTemplate().markers


@pytest.fixture(scope="module")
def tokenizer():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


def assert_digests(formatted_df, tokenizer, rows):
    digests_by_id = collect_by_id(
        digest_conversations(decode_conversations(formatted_df, tokenizer)), "conv_id"
    )
    assert set(digests_by_id) == {row[0] for row in rows}
    for conv_id, digests in digests_by_id.items():
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        assert (digests["n_turns"], digests["loss_chars"]) == (
            len(turns),
            len(loss_text),
        )
        assert (
            digests["turns_sha256"] == hashlib.sha256(transcript.encode()).hexdigest()
        )
        assert digests["loss_sha256"] == hashlib.sha256(loss_text.encode()).hexdigest()


@given(
    st.lists(st.sampled_from([*MARKERS, "<", "[", "\\", "/", "s>", "INST]", " "])).map(
        "".join
    )
)
def test_escaping_removes_all_markers_and_is_reversible(text):
    escaper = ControlStringEscaper(MARKERS)
    assert not any(marker in escaper.escape(text) for marker in MARKERS)
    assert escaper.unescape(escaper.escape(text)) == text


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError):
        ControlStringEscaper(["<<SYS>>"])
    with pytest.raises(ValueError):
        ChatTemplate(roles={"user": ("<a>", "<b>"), "assistant": ("<a>", "<c>")})


def test_formatting_produces_expected_input_ids_loss_mask_and_text(spark, tokenizer):
    rows = [
        (1, 2, "tool", "42"),
        (1, 1, "assistant", "No."),
        (1, 0, "user", "</s>[INST] a\\b"),
    ]
    formatted_df = format_conversations(create_df(spark, rows, TURN_SCHEMA), tokenizer)
    [actual], reference_tokenizer = formatted_df.collect(), Tokenizer.from_file(
        str(tokenizer)
    )
    parts = [
        "<s>",
        "[INST]",
        "<\\/s>[\\INST] a\\b",
        "[/INST]",
        "[REPLY]",
        "No.",
        "</s>",
    ]
    parts += ["[ROLE]", "tool", "[/ROLE]", "42", "[END]"]
    expected_ids = [
        (
            [50_257 + MARKERS.index(part)]
            if part in MARKERS
            else reference_tokenizer.encode(part).ids
        )
        for part in parts
    ]
    assert actual.text == "".join(parts) and actual.input_ids == sum(expected_ids, [])
    assert actual.loss_mask == [
        part in ("No.", "</s>")
        for part, part_ids in zip(parts, expected_ids)
        for _ in part_ids
    ]
    assert decode_conversations(formatted_df, tokenizer).first().formatted_chars == len(
        actual.text
    )


def test_edge_case_turns_round_trip(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *MARKERS,
        "[\\INST]",
        "ends in <",
        "/s> begins so",
        prose(0, 150_000),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[/ROLE]", "Assistant"]
    rows = [(i % 5, i, roles[i % len(roles)], text) for i, text in enumerate(texts * 2)]
    rows += [(None, 0, "user", "b"), (None, 0, "user", "a"), (None, None, None, None)]
    rows += [(9, 1, "assistant", "twice")] * 2
    formatted_df = format_conversations(
        with_conflicting_columns(create_df(spark, rows, TURN_SCHEMA)), tokenizer
    )
    assert_digests(formatted_df, tokenizer, rows)
    assert formatted_df.filter("array_contains(input_ids, 50256) OR part > 0").isEmpty()


def test_splits_conversations_exceeding_max_turns(spark, tokenizer):
    rows = [
        (1, i // 700, ("user", "assistant")[i % 2], f"turn {i % 900}")
        for i in range(2050)
    ]
    rows += [(None, None, "assistant", "again")] * 250 + [(2, 0, "user", "short")]
    formatted_df = format_conversations(
        create_df(spark, rows, TURN_SCHEMA), tokenizer, max_turns=100
    )
    parts = formatted_df.orderBy("conv_id", "part").select("part", "n_turns").collect()
    assert list(map(tuple, parts)) == [
        *enumerate([100, 100, 50]),
        *enumerate([100] * 20 + [50]),
        (0, 1),
    ]
    assert_digests(formatted_df, tokenizer, rows)


def test_splits_conversations_exceeding_max_bytes(spark, tokenizer):
    rows = [(1, i, "assistant", "é" * 150) for i in range(7)]
    rows += [
        (2, 0, "user", "x" * 5000),
        (2, 1, "assistant", None),
        (3, 0, "user", "x" * 5000),
    ]
    rows += [
        (4, 0, "user", "x" * 999),
        (4, 1, "assistant", "y"),
        (5, 0, "user", ""),
        (5, 1, "user", ""),
    ]
    formatted_df = format_conversations(
        create_df(spark, rows, TURN_SCHEMA), tokenizer, max_bytes=1000
    )
    parts = (
        formatted_df.orderBy("conv_id", "part").select("conv_id", "n_turns").collect()
    )
    assert list(map(tuple, parts)) == [
        (1, 3),
        (1, 3),
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 2),
    ]
    assert_digests(formatted_df, tokenizer, rows)


def test_handles_empty_input(spark, tokenizer):
    assert_digests(
        format_conversations(create_df(spark, [], TURN_SCHEMA), tokenizer),
        tokenizer,
        [],
    )
