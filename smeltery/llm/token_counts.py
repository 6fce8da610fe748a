"""Count BPE tokens without building the full encoding.

Before any text is read, each vocabulary entry is tokenized on its own to find the *single-token words*.
Vocabulary membership is not enough, because an entry may be unreachable through the merge rules.
A pre-token that is a single-token word counts as one token, and BPE merges run only on the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from smeltery.llm.batches import (
    MemoizedFunction,
    map_slices,
    segment_sums,
    split_before_spaces,
    text_or_empty,
)
from smeltery.llm.vocabularies import read_vocabulary

# Covers each kind of pre-token, separated by spaces.
_PROBE_TEXT = "It 's  a test , of 12 3 spaced\n words !  Ünd 字 "


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to each row, without a shuffle.

    The count matches the length of the ``tokenizers`` library's encoding, without truncation, padding or
    BOS/EOS tokens. A special token that appears in a text counts as one token. Null and empty texts
    have zero tokens, duplicate rows are preserved, and empty input returns an empty result.

    Args:
        docs: Input documents.
        tokenizer_path: Path to a ``tokenizers`` JSON file for a BPE model that starts a new pre-token at a
            space. Other tokenizers raise ``ValueError``.
        text: Column containing the text.
    """
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(spark, tokenizer_path)
    tokenizer = _load(tokenizer_json)
    single_token_words = find_single_token_words(tokenizer)
    _require_context_independent(tokenizer)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (tokenizer_json, single_token_words)
    )

    def compute_counts(slices: Iterator[pa.Array]) -> Iterator[dict]:
        tokenizer_json, single_token_words = tokenizer_broadcast.value
        count_word_tokens = MemoizedFunction(
            _WordCounter(_load(tokenizer_json), single_token_words)
        )
        for texts in slices:
            words, offsets = split_before_spaces(texts)
            yield {
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": segment_sums(count_word_tokens(words).to_numpy(), offsets),
            }

    return map_slices(
        docs, text_or_empty(text), "n_bytes bigint, n_tokens bigint", compute_counts
    )


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens in the vocabulary that the model encodes as exactly one token."""
    model = tokenizer.model
    if not isinstance(model, BPE) or model.dropout:
        raise ValueError("the tokenizer must be a BPE model without dropout")
    suffix = model.end_of_word_suffix or ""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    candidates = (
        entry.removesuffix(suffix) for entry in vocab if entry.endswith(suffix)
    )
    return frozenset(word for word in candidates if len(model.tokenize(word)) == 1)


class _WordCounter:
    """Callable that returns the token count of each word in an array."""

    def __init__(
        self, tokenizer: Tokenizer, single_token_words: frozenset[str] = frozenset()
    ) -> None:
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._around_added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        ).split
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = single_token_words

    def __call__(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._count(word.decode(errors="replace")) for word in words.to_pylist()],
            pa.int64(),
        )

    def pre_tokens(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._pre_tokenize(self._normalize(text))]

    def _count(self, word: str) -> int:
        parts = self._around_added(word)
        count = len(parts) - 1
        for part in parts:
            for pre_token in self.pre_tokens(part):
                count += 1 if pre_token in self._whole else len(self._merge(pre_token))
        return count


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if tokenizer.pre_tokenizer is None:
        raise ValueError("the tokenizer must have a pre-tokenizer")
    return tokenizer


def _require_context_independent(tokenizer: Tokenizer) -> None:
    """Raise ``ValueError`` if a word's tokenization depends on the surrounding words."""
    for token in tokenizer.get_added_tokens_decoder().values():
        is_normalized = token.normalized and tokenizer.normalizer is not None
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or is_normalized
            or " " in token.content
        ):
            raise ValueError(
                f"the added token {token.content!r} depends on its surroundings"
            )
    pre_tokenize = _WordCounter(tokenizer).pre_tokens
    words, _ = split_before_spaces(pa.array([_PROBE_TEXT]))
    if [
        piece for word in words.to_pylist() for piece in pre_tokenize(word.decode())
    ] != pre_tokenize(_PROBE_TEXT):
        raise ValueError("the tokenizer's pre-tokens must start anew at a space")
