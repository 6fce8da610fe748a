"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Information Theory, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text, which a
suffix automaton finds in one pass. Phrases per byte, times the bits needed to encode a phrase,
estimates the cross entropy. The language with the lowest estimate is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.batches import (
    map_slices,
    sizes_to_offsets,
    to_byte_buffer,
    segment_sums,
    text_or_empty,
)
from smeltery.runtime import materialize, ship_library, repartition_for_fanout

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 512 << 20

_LETTER = r"\p{L}"
_PASSAGE = r"(?s).{1,256}"
# The full text is parsed, vectorised over chunks of this size. Phrases do not cross chunk boundaries.
CHUNK_BYTES = 512
_PADDING = 0
_PARSER_SCHEMA = "lang string, columns binary, moves binary, phrase_bits double"
_SPACE = ord(" ")
# Map non-letter ASCII bytes to spaces, since they carry no language signal.
_BYTE_NORMALISATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Parser:
    """A reference text's suffix automaton, with built-in transitions to restart after a mismatch.

    Attributes:
        columns: Each byte's column in ``moves``. Column 0 is for padding, and 1 for bytes not in the reference.
        moves: The flattened transition table, states by columns. An entry is twice the offset of the next
            state's row, plus 1 if the byte starts a new phrase. Row 0 is the initial state, outside any phrase.
        phrase_bits: Bits needed to encode a phrase, as either a position in the reference or a literal byte.
    """

    columns: np.ndarray
    moves: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, reference: bytes) -> Parser:
        """Build a parser from a normalised reference text."""
        alphabet = sorted(set(reference))
        columns = np.ones(256, np.int32)
        columns[[_PADDING, *alphabet]] = [0, *range(2, len(alphabet) + 2)]
        edges = build_suffix_automaton(
            columns[np.frombuffer(reference, np.uint8)].tolist()
        )
        targets = np.zeros((len(edges), len(alphabet) + 2), np.int32)
        for state, out_edges in enumerate(edges):
            for column, target in out_edges.items():
                targets[state, column] = target
        targets[:, 0] = np.arange(len(edges))
        starts_phrase = targets == 0
        starts_phrase[0], starts_phrase[:, 0] = True, False
        transitions = (
            np.where(starts_phrase, targets[0], targets) * (2 * targets.shape[1])
            + starts_phrase
        )
        return cls(columns, transitions.ravel(), float(np.log2(len(reference) + 256)))

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a padded byte matrix."""
        transition, counts = np.zeros((2, chunks.shape[1]), np.int32)
        for symbols in chunks:
            transition = self.moves.take((transition >> 1) + self.columns.take(symbols))
            counts += transition & 1
        return counts


def build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's edges in the suffix automaton. Paths from state 0 match the substrings of ``symbols``."""
    edges: list[dict[int, int]] = [{}]
    links, depths, last = [-1], [0], 0

    def add_state(out_edges: dict[int, int], link: int, depth: int) -> int:
        edges.append(out_edges)
        links.append(link)
        depths.append(depth)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol], state = last, links[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if depths[target] == depths[state] + 1:
            links[last] = target
            continue
        clone = links[last] = links[target] = add_state(
            dict(edges[target]), links[target], depths[state] + 1
        )
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol], state = clone, links[state]
    return edges


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language identification model with one parser per language, sorted by language name."""

    parsers: dict[str, Parser]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        max_rows: int = 1000,
        reference_bytes: int = 1 << 16,
    ) -> LanguageIdentifier:
        """Build each language's automaton in its own task, from a bounded, deterministic sample.

        Rows with a null label or no letters are ignored, and passages are deduplicated.
        Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels or a model over ``MAX_MODEL_BYTES``.

        Args:
            train_df: Texts labelled with their language.
            text_column: Name of the text column.
            label_column: Name of the language label column.
            max_rows: Maximum number of rows to sample per language.
            reference_bytes: Target size of each language's reference text, built from passages across the sample.
        """
        ship_library(train_df.sparkSession)
        df = train_df.select(
            F.col(label_column).cast("string").alias("lang"),
            F.make_valid_utf8(text_column).alias("text"),
        )
        sample = _sample_per_language(
            df.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)),
            max_rows,
        )
        passages = sample.select(
            "lang",
            F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0)).alias("text"),
        )
        preceding_window = (
            Window.partitionBy("lang")
            .orderBy(F.xxhash64("text"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        references = (
            passages.distinct()
            .withColumn(
                "offset",
                F.zeroifnull(F.sum(F.octet_length("text")).over(preceding_window)),
            )
            .filter(F.col("offset") < reference_bytes)
        )
        by_language = repartition_for_fanout(references, "lang").groupBy("lang")
        parsers_df = materialize(
            by_language.applyInArrow(_build_parser, _PARSER_SCHEMA)
        )
        if (
            parsers_df.agg(F.sum(F.octet_length("moves"))).first()[0] or 0
        ) > MAX_MODEL_BYTES:
            raise ValueError(
                "the automata are too large to broadcast; lower reference_bytes"
            )
        return cls(
            {
                lang: Parser(
                    np.frombuffer(columns, np.int32),
                    np.frombuffer(transitions, np.int32),
                    phrase_bits,
                )
                for lang, columns, transitions, phrase_bits in sorted(
                    parsers_df.collect()
                )
            }
        )

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's normalised probability, without a shuffle.

        Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
        Ties go to the first language by name. Duplicate rows are preserved, and empty input gives empty output.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_partition(slices: Iterator[pa.Array]) -> Iterator[dict]:
            return map(model.value.identify, slices)

        return map_slices(
            docs,
            F.make_valid_utf8(text_or_empty(text_column)),
            "lang_pred string, score double",
            predict_partition,
        )

    def identify(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the predicted language and score for each text in an in-memory Arrow array."""
        if not self.parsers:
            return {
                "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
                "score": pa.repeat(0.0, len(texts)),
            }
        chunks, offsets = _build_chunk_matrix(*normalise_texts(texts))
        # Text length is the same for every language, so total bits give the same ranking as bits per byte.
        parsers = self.parsers.values()
        bits = np.array(
            [
                segment_sums(parser.count_phrases(chunks), offsets) * parser.phrase_bits
                for parser in parsers
            ]
        )
        has_letter = pc.match_substring_regex(texts, _LETTER)
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(self.parsers).take(bits.argmin(axis=0)),
                UNDETERMINED,
            ),
            "score": pc.if_else(
                has_letter, 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0), 0.0
            ),
        }


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, with one space before, between and after words."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )
    data = _BYTE_NORMALISATION_TABLE[data]
    is_repeated_space = (data == _SPACE) & (np.roll(data, 1) == _SPACE)
    is_repeated_space[offsets[:-1]] = False
    return data[~is_repeated_space], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )


def _build_chunk_matrix(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded matrix with one column per chunk, and each text's column offset."""
    chunk_offsets = sizes_to_offsets(-(-np.diff(offsets) // CHUNK_BYTES))
    padded = np.full(chunk_offsets[-1] * CHUNK_BYTES, _PADDING, np.uint8)
    for dest_start, start, stop in zip(
        chunk_offsets[:-1] * CHUNK_BYTES, offsets[:-1], offsets[1:], strict=True
    ):
        padded[dest_start : dest_start + stop - start] = data[start:stop]
    return np.ascontiguousarray(padded.reshape(-1, CHUNK_BYTES).T), chunk_offsets


def _sample_per_language(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts per language, taking the minimum hash in each of that many buckets.

    Only hashes are shuffled to select the sample, and duplicates do not increase a text's chance of selection.
    """
    hashed_df = df.withColumn("draw", F.xxhash64("text"))
    by_bucket = hashed_df.groupBy("lang", F.pmod("draw", F.lit(max_rows)))
    sampled_hashes = materialize(
        by_bucket.agg(F.min("draw").alias("draw")).select("lang", "draw")
    )
    if sampled_hashes.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    return hashed_df.join(
        F.broadcast(sampled_hashes), ["lang", "draw"], "left_semi"
    ).distinct()


def _build_parser(passages: pa.Table) -> pa.Table:
    reference, _ = normalise_texts(passages.sort_by("offset")["text"].combine_chunks())
    parser = Parser.of(reference.tobytes())
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "columns": [parser.columns.tobytes()],
            "moves": [parser.moves.tobytes()],
            "phrase_bits": [parser.phrase_bits],
        }
    )
