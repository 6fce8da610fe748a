"""Byte-level BPE implemented as SQL queries, run by an in-process DuckDB in each partition.

Encoding explodes the distinct words into one row per token. A recursive query joins adjacent token
pairs to the merge table and merges each word's leftmost lowest-rank pair, until no mergeable pairs
remain. Decoding joins the ids to the vocabulary and concatenates the tokens with an ordered aggregate.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cached_property, partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from smeltery.llm.batches import (
    MemoizedFunction,
    to_binary_array,
    split_segments,
    map_slices,
    sizes_to_offsets,
    to_byte_buffer,
    split_before_spaces,
    text_or_empty,
)
from smeltery.llm.vocabularies import read_vocabulary

# Pre-tokenization pattern that the rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LETTER, _DIGIT = r"\p{L}", r"\p{N}"

# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words use
# a heap-based implementation of the same merge rule.
LONG_WORD_BYTES = 128
_BYTES_PER_QUERY = 1 << 18
_IDS = pa.large_list(pa.int32())

# A token spans the bytes from `start` to `stop`, and its id is its rank. A merge drops the left
# token of the pair, extends the right one, and updates `next_id` on the preceding token.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, finished) AS (
    SELECT word, start, start + 1, id, next_id, false FROM letters
    UNION ALL (
        WITH best AS (
            SELECT word AS best_word,
                   min((merged::BIGINT << 32) | (start::BIGINT << 16) | stop) AS choice,
                   (choice >> 32)::INTEGER AS new_id,
                   ((choice >> 16) & 65535)::INTEGER AS pair_start,
                   (choice & 65535)::INTEGER AS pair_middle
            FROM tokens JOIN merges ON id = left_id AND next_id = right_id
            WHERE NOT finished
            GROUP BY word
        )
        SELECT word,
               CASE WHEN start = pair_middle THEN pair_start ELSE start END,
               stop,
               CASE WHEN start = pair_middle THEN new_id ELSE id END,
               CASE WHEN stop = pair_start THEN new_id ELSE next_id END,
               choice IS NULL
        FROM tokens LEFT JOIN best ON word = best_word
        WHERE NOT finished AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, start, id FROM tokens WHERE finished
"""

DECODE_TOKENS_SQL = """
SELECT unhex(string_agg(digits, '' ORDER BY place)) AS bytes
FROM run_tokens JOIN vocabulary USING (id)
GROUP BY run
ORDER BY run
"""


class ByteBpe:
    """Encodes and decodes columns with the vocabulary of a ``.tiktoken`` rank file.

    Neither operation shuffles. Duplicate rows are preserved, and empty input gives empty output.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        entries = (
            line.rpartition(" ")
            for line in read_vocabulary(spark, ranks_path).splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{ranks_path} lacks a token for some byte")
        self._tables = spark.sparkContext.broadcast(
            (_vocabulary_table(ranks), _merge_table(ranks))
        )

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``token_ids``, matching tiktoken without special tokens. Null and empty texts get an empty array."""

        def encode(codec: _Codec, texts: pa.Array) -> dict:
            return {"token_ids": codec.encode(texts)}

        return self._apply(
            docs, text_or_empty(text_column), "token_ids array<int>", encode
        )

    def decode(self, df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add ``decoded``, the bytes decoded from the token ids. A null array decodes to empty bytes.

        A null or out-of-vocabulary id fails the job.
        """

        def decode(codec: _Codec, id_lists: pa.Array) -> dict:
            return {"decoded": codec.decode(id_lists)}

        return self._apply(
            df,
            F.coalesce(F.col(ids_column).cast("array<int>"), F.array()),
            "decoded binary",
            decode,
        )

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Run :meth:`encode` then :meth:`decode`, using one Python worker and database per task instead of two."""

        def round_trip(codec: _Codec, texts: pa.Array) -> dict:
            token_ids = codec.encode(texts)
            return {"token_ids": token_ids, "decoded": codec.decode(token_ids)}

        return self._apply(
            docs,
            text_or_empty(text_column),
            "token_ids array<int>, decoded binary",
            round_trip,
        )

    def _apply(
        self,
        df: DataFrame,
        values: Column,
        schema: str,
        transform: Callable[[_Codec, pa.Array], dict],
    ) -> DataFrame:
        tables = self._tables

        def process_partition(slices: Iterator[pa.Array]) -> Iterator[dict]:
            with closing(_Codec(*tables.value)) as codec:
                yield from map(partial(transform, codec), slices)

        return map_slices(df, values, schema, process_partition)


def split_words(texts: list[str]) -> list[list[str]]:
    """Split each text into the matches of ``SPLIT_PATTERN``.

    ``regex`` may support a newer Unicode version than the tokenizer libraries, which treat newly added
    letters and digits as symbols. Any found in the texts are excluded from the pattern's character classes.
    """
    alnum_pattern = f"{_LETTER}|{_DIGIT}"
    alnum_chars = "".join(
        regex.findall(alnum_pattern, "".join(sorted(set("".join(texts)))))
    )
    pattern = SPLIT_PATTERN
    if unsupported_chars := normalizers.Replace(Regex(alnum_pattern), "").normalize_str(
        alnum_chars
    ):
        for char_class in (_LETTER, _DIGIT):
            pattern = pattern.replace(
                char_class, f"[{char_class}--[{unsupported_chars}]]"
            )
    return list(map(regex.compile(pattern, regex.VERSION1).findall, texts))


def _vocabulary_table(ranks: dict[bytes, int]) -> pa.Table:
    return pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "token": pa.array(ranks, pa.large_binary()),
        }
    )


def _merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token."""
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    return pa.table(
        list(np.array(merges, np.int32).reshape(-1, 3).T),
        names=["left_id", "right_id", "merged"],
    )


class _Codec:
    """Per-partition encoder and decoder with its own DuckDB connection and result caches."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table) -> None:
        self._tokens = vocabulary["token"].combine_chunks()
        self._ids = vocabulary["id"].combine_chunks()
        self._byte_ids = self._ids_of(
            to_binary_array(np.arange(256, dtype=np.uint8), np.arange(257))
        ).to_numpy()
        self._word_openers = self._ids.filter(
            pc.starts_with(self._tokens, " ")
        ).to_numpy()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(vocabulary).project(
            "id, hex(token) AS digits"
        ).create("vocabulary")
        self._merged_words = MemoizedFunction(self._merge_words)
        self._encoded_parts = MemoizedFunction(self._encode_parts)
        self._spelled_runs = MemoizedFunction(self._spell_runs)

    def close(self) -> None:
        self._database.close()
        del self._merged_words, self._encoded_parts, self._spelled_runs

    def encode(self, texts: pa.Array) -> pa.Array:
        parts, offsets = split_before_spaces(texts)
        return _concat_lists(self._encoded_parts(parts), offsets).cast(
            pa.list_(pa.int32())
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Split the ids into runs at word-initial tokens and decode each distinct run once."""
        ids = id_lists.flatten()
        if not pc.all(pc.is_in(ids, self._ids), min_count=0).as_py():
            raise ValueError("a token id is null or not in the vocabulary")
        ids = ids.to_numpy()
        offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        runs, first_runs = split_segments(
            ids, offsets, np.isin(ids, self._word_openers)
        )
        data, run_offsets = to_byte_buffer(self._spelled_runs(runs))
        return to_binary_array(data, run_offsets[first_runs]).cast(pa.binary())

    def _ids_of(self, tokens: pa.Array) -> pa.Array:
        return self._ids.take(pc.index_in(tokens, self._tokens))

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        word_lists = split_words(
            [part.decode(errors="replace") for part in parts.to_pylist()]
        )
        words = pa.array(word_lists, pa.large_list(pa.large_string()))
        return _concat_lists(
            self._merged_words(words.values.cast(pa.large_binary())),
            words.offsets.to_numpy(),
        )

    def _merge_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. A word already in the vocabulary is never split."""
        data, offsets = to_byte_buffer(words)
        sizes = np.diff(offsets)
        whole_word_ids = self._ids_of(words).fill_null(-1).to_numpy()
        # The id of the token that starts at each byte, or -1 inside a token.
        id_at = np.full(len(data), -1, np.int32)
        id_at[offsets[:-1]] = whole_word_ids

        short_indices = np.flatnonzero(
            (whole_word_ids < 0) & (sizes <= LONG_WORD_BYTES)
        )
        for batch in np.split(
            short_indices,
            np.flatnonzero(np.diff(offsets[short_indices] // _BYTES_PER_QUERY)) + 1,
        ):
            tokens = self._contract(words.take(batch))
            id_at[offsets[batch][tokens["word"]] + tokens["start"]] = tokens["id"]
        for index in np.flatnonzero((whole_word_ids < 0) & (sizes > LONG_WORD_BYTES)):
            for start, token_id in _merge_with_heap(words[index].as_py(), self._ranks):
                id_at[offsets[index] + start] = token_id
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(id_at >= 0)[offsets], id_at[id_at >= 0], _IDS
        )

    def _contract(self, words: pa.Array) -> dict[str, np.ndarray]:
        data, offsets = to_byte_buffer(words)
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        ids = self._byte_ids[data]
        next_ids = np.roll(ids, -1)
        next_ids[offsets[1:] - 1] = -1
        starts = (np.arange(len(data)) - offsets[word_idx]).astype(np.int32)
        self._database.register(
            "letters",
            pa.table(
                {"word": word_idx, "start": starts, "id": ids, "next_id": next_ids}
            ),
        )
        return self._database.execute(BPE_MERGE_SQL).fetchnumpy()

    def _spell_runs(self, runs: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(runs)
        ids = data.view(np.int32)
        run_idx = np.repeat(
            np.arange(len(runs), dtype=np.int32), np.diff(offsets) // ids.itemsize
        )
        positions = np.arange(len(ids), dtype=np.int32)
        self._database.register(
            "run_tokens", pa.table({"run": run_idx, "place": positions, "id": ids})
        )
        return (
            self._database.sql(DECODE_TOKENS_SQL)
            .to_arrow_table()["bytes"]
            .cast(pa.large_binary())
            .combine_chunks()
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(zip(self._tokens.to_pylist(), self._ids.to_pylist(), strict=True))


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists within each segment delimited by ``offsets``."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.take(offsets), lists.values, _IDS
    )


def _merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> Iterator[tuple[int, int]]:
    """Apply BPE merges to one long word and return each token's start offset and id."""
    size = len(word)
    stops = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        if start >= 0 and stops[start] < size:
            stop = stops[stops[start]]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = stops[start]
        if start < middle < size and stops[middle] == stop:
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return (
        (start, ranks[word[start:stop]]) for start, stop in enumerate(stops) if stop
    )
