"""Test that BPE encoding matches tiktoken and that decoding round-trips exactly."""

from __future__ import annotations

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm import bpe, jobs
from loadcast.llm.split_pattern import SplitPattern, unknown_to_tiktoken
from loadcast.llm.vocabulary import Vocabulary
from loadcast.session import small_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    in_document_order,
    generate_text,
    with_edge_case_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"  \n\t'''srelvdmt0a.,é漢🙂 \x1ć²",
    "'ll",
    "'re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / jobs.RANK_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=bpe.GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.load_tokenizer(spark)


@pytest.mark.parametrize("chunking", [{}, {"chunk_chars": 37, "overlap_chars": 9}])
def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer, library, chunking):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 400)))
        for _ in range(100)
    ]
    # A letter and a digit that were added to Unicode after version 16.
    texts.append("\u088f's \U00011de0'll " * 20)
    rows = with_edge_case_rows(
        [*texts, " " * 500 + "a", "".join(generate_text(1, 300).split()), "9" * 777]
    )
    encoded = tokenizer.encode(documents(spark, rows), **chunking)
    actual = in_document_order(
        encoded.withColumn("decoded", tokenizer.decode("token_ids"))
    )
    assert set(CONFLICTING_COLUMNS) < set(encoded.columns)
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    for row in actual:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "1234"]), max_size=60).map("".join),
    st.integers(1, 20),
    st.integers(0, 12),
    st.sampled_from([bpe.GPT2_PATTERN, r"\p{N}{1,3}|\p{L}+|[^\p{L}\p{N}]"]),
)
def test_merged_chunks_match_unchunked_pretokenization(
    text, chunk_size, overlap, pattern
):
    (chunks,) = bpe._split_into_chunks(pa.array([text]), chunk_size, overlap)
    starts = pa.array(range(0, len(text), chunk_size))
    boundaries = bpe._find_piece_boundaries(
        pa.array(chunks), starts, SplitPattern(pattern)
    )
    assert bpe._merge_chunks(text, boundaries, regex.compile(pattern)) == regex.findall(
        pattern, text
    )


def test_splitting_matches_tiktoken_for_all_letters_and_digits(rank_file, library):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    text = "".join(f"{character}'s " for character in characters)
    pattern = SplitPattern(bpe.GPT2_PATTERN, unknown_to_tiktoken()).compiled_for(
        pa.array([text])
    )
    ids = Vocabulary.parse(rank_file).encode(pa.array(pattern.findall(text))).flatten()
    assert ids.equals(pa.array(library.encode_ordinary(text), ids.type))


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, tokenizer, library):
    partial_utf8_id = library.encode_single_token(b"\xc3")
    id_lists = [[partial_utf8_id], [], None, [1, None], [-1], [10**6]]
    df = small_table(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    actual = in_document_order(df.withColumn("decoded", tokenizer.decode("ids")))
    assert [row["decoded"] for row in actual] == [b"\xc3", b"", None, None, None, None]


def test_rejects_vocabulary_with_missing_byte_token(rank_file):
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.parse(b"\n".join(rank_file.splitlines()[1:]))
