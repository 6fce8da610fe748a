"""Test token counts and byte-level BPE against the ``tokenizers`` and ``tiktoken`` libraries."""

import base64
import hashlib
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from smeltery.llm import queries
from smeltery.llm.batches import MemoizedFunction
from smeltery.llm.byte_bpe import LONG_WORD_BYTES, SPLIT_PATTERN, ByteBpe
from smeltery.llm.token_counts import count_tokens, find_single_token_words
from smeltery.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    preserved_columns,
    with_clashing_columns,
)


def random_texts():
    rng = random.Random(0)
    fragments = [*" \n\t\r  ᠎\x1c'sSedt1!é́Σ中😀", "  ", "'ll", "the", "<|endoftext|>"]
    mixed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ]
    boundary_length_words = [
        "".join(rng.choices("aabeinst", k=LONG_WORD_BYTES + offset))
        for offset in (-1, 0, 1, 2, 500)
    ]
    multiscript_texts = [
        " ".join(
            f"a{chr(code_point)} {chr(code_point)}" for code_point in range(0, 0x530)
        )
    ]
    return mixed_texts + boundary_length_words + multiscript_texts


def tiktoken_encoding(name):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_counts_match_tokenizers_library(spark, name):
    texts = EDGE_CASE_TEXTS + random_texts()
    path = vocabulary_path(name)
    encoded = Tokenizer.from_file(path).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [
        (len((text or "").encode()), len(tokens))
        for text, tokens in zip(texts, encoded, strict=True)
    ]
    assert (
        collect_by_id(
            count_tokens(make_documents(spark, texts), path), "n_bytes", "n_tokens"
        )
        == expected
    )


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    assert find_single_token_words(tokenizer) == {"a", "b", "c", "ab", "bc"}
    assert collect_by_id(
        count_tokens(make_documents(spark, ["abc", "bc ab"]), path), "n_tokens"
    ) == [2, 2]


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Digits()
    tokenizer.save(path := str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="start anew at a space"):
        count_tokens(make_documents(spark, ["a a"]), path)


def test_token_ids_match_tiktoken_and_round_trip(spark, codec):
    texts = EDGE_CASE_TEXTS + random_texts()
    encoding = tiktoken_encoding(queries.BYTE_VOCABULARY)
    expected = [
        (encoding.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert (
        collect_by_id(
            codec.decode(codec.encode(make_documents(spark, texts))),
            "token_ids",
            "decoded",
        )
        == expected
    )


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(spark, codec):
    # An apostrophe starts a contraction after a letter or digit, but is grouped with a preceding symbol.
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 61)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points]
    encoding = tiktoken_encoding(queries.BYTE_VOCABULARY)
    assert collect_by_id(
        codec.encode(make_documents(spark, texts)), "token_ids"
    ) == list(map(encoding.encode_ordinary, texts))


def test_decode_matches_tiktoken_and_rejects_unknown_ids(spark, codec):
    token_ids = random.Random(1).choices(range(50_256), k=5000)
    tokens_df = spark.createDataFrame(
        [(0, token_ids), (1, None), (2, [])], "doc_id int, token_ids array<int>"
    )
    expected_bytes = tiktoken_encoding(queries.BYTE_VOCABULARY).decode_bytes(token_ids)
    assert collect_by_id(codec.decode(tokens_df), "decoded") == [
        expected_bytes,
        b"",
        b"",
    ]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        codec.decode(spark.sql("SELECT array(1, 99999) AS token_ids")).collect()


def test_tokenization_preserves_columns_avoids_shuffle_and_handles_empty_input(
    spark, codec
):
    def count_and_round_trip(docs_df):
        return codec.decode(
            codec.encode(
                count_tokens(docs_df, vocabulary_path(queries.WORD_VOCABULARY))
            )
        )

    result_df = count_and_round_trip(
        with_clashing_columns(make_documents(spark, ["one two"]))
    )
    assert preserved_columns(result_df) == set(CLASHING_NAMES) - {"token_ids"}
    assert "Exchange" not in get_executed_plan(result_df)
    assert count_and_round_trip(make_documents(spark, [])).collect() == []


def test_memoized_function_returns_same_results_when_cache_overflows():
    computed_inputs = []

    def compute_lengths(strings):
        computed_inputs.extend(strings.to_pylist())
        return pa.array(map(len, strings.to_pylist()), pa.int64())

    words = pa.array([b"a", b"bcd", b"a", b"ef"], pa.large_binary())
    default_cache_fn = MemoizedFunction(compute_lengths)
    small_cache_fn = MemoizedFunction(compute_lengths, max_bytes=1)
    assert [default_cache_fn(words).to_pylist() for _ in range(2)] == [[1, 3, 1, 2]] * 2
    assert computed_inputs == [b"a", b"bcd", b"ef"]
    assert [small_cache_fn(words).to_pylist() for _ in range(2)] == [[1, 3, 1, 2]] * 2


def test_token_queries_cover_every_document(spark, small_dir):
    texts = collect_by_id(queries.read_table(spark, small_dir, "documents"), "text")
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    counts = [
        len(tokens)
        for tokens in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert collect_by_id(
        queries.token_counts(spark, small_dir), "n_tokens", "over_limit"
    ) == [(n, n > 2048) for n in counts]

    token_ids = tiktoken_encoding(queries.BYTE_VOCABULARY).encode_ordinary_batch(texts)
    expected = [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for ids, text in zip(token_ids, texts, strict=True)
    ]
    assert (
        collect_by_id(
            queries.token_round_trip(spark, small_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
