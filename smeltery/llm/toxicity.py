"""Toxicity classification with two interpolated Kneser-Ney bigram models, for toxic and ordinary (non-toxic) text.

A text's margin is its per-token log-likelihood under the toxic model minus that under the ordinary model:

    P_c(w | v) = max(C_c(v w) - D, 0) / C_c(v) + backoff_c(v) * P_c(w)
    P_c(w)     = max(N_c(. w) - D, 0) / N_c    + backoff_c    * P_shared(w)

``N_c(. w)`` and ``C_c(v w)`` are continuation counts: the number of distinct tokens preceding the token or
bigram in class ``c``, so duplicate documents and passages count once. ``P_shared`` pools mass from both
classes: the discounts ``D``, and the counts of all n-grams that are too rare or too evenly distributed
to be discriminative. These n-grams have the same weight under both models, so sampling noise across
thousands of ordinary words cannot outweigh a single insult in a long text.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.batches import (
    map_slices,
    sizes_to_offsets,
    iter_slices,
    text_or_empty,
)
from smeltery.llm.perfect_hash import splitmix64
from smeltery.runtime import (
    materialize,
    ship_library,
    create_small_df,
    repartition_for_fanout,
)

DISCOUNT = 0.75
STEM_LETTERS = 5
# Maximum occurrences of an n-gram per document that count as evidence of its class.
USES_PER_DOCUMENT = 4
# Maximum n-grams of each order with class-specific counts. With the hash buckets, this bounds the model size.
MAX_EXPRESSIONS = 100_000
SHARED_CELLS = 1 << 18

_CLASSES = ("ordinary", "toxic")
_START_TOKEN = 0
_LIKELIHOOD_SCHEMA = "ordinary_log_likelihood double, toxic_log_likelihood double"


@dataclass(frozen=True)
class KneserNeyModels:
    """Language models for both classes. Each matrix has one row per class, ordinary first.

    Attributes:
        tokens: Tokens with class-specific counts.
        unigrams: ``P_c(w)`` for those tokens, followed by the hash buckets shared by all other tokens.
        pairs: Bigrams with class-specific counts.
        discounted: The first term of ``P_c(w | v)`` for those bigrams, followed by a default of 0.
        contexts: The first tokens of those bigrams.
        backoffs: ``backoff_c(v)`` for those contexts, followed by a default of 1.
    """

    tokens: pa.Array
    unigrams: np.ndarray
    pairs: pa.Array
    discounted: np.ndarray
    contexts: pa.Array
    backoffs: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, min_evidence: float, min_ratio: float
    ) -> KneserNeyModels:
        """Fit on ``text`` and boolean ``is_toxic`` columns. Only the size-bounded model is collected to the driver."""
        bigram_counts = materialize(_pair_counts(examples))
        unigram_counts = materialize(_token_counts(bigram_counts))
        totals = np.array(
            unigram_counts.agg(
                *(F.greatest(F.sum(name), F.lit(1)) for name in _CLASSES)
            ).first()
        )
        odds = float(totals[1] / totals[0])

        top_unigrams = _select_discriminative_ngrams(
            unigram_counts, ["token"], F.lit(odds), min_evidence, min_ratio
        )
        buckets = (
            unigram_counts.groupBy(F.pmod("token", F.lit(SHARED_CELLS)))
            .agg(F.expr("sum(ordinary + toxic)"))
            .toArrow()
        )
        tokens = top_unigrams["token"].to_numpy()
        counts = _class_count_matrix(top_unigrams)
        discounted_counts = np.maximum(counts - DISCOUNT, 0)
        pooled_counts = np.bincount(
            buckets[0].to_numpy(), buckets[1].to_numpy(), SHARED_CELLS
        )
        pooled_counts = pooled_counts - np.bincount(
            tokens % SHARED_CELLS, counts.sum(axis=0), SHARED_CELLS
        )
        shared_counts = np.concatenate(
            [(counts - discounted_counts).sum(axis=0), pooled_counts + DISCOUNT]
        )
        unigram_probs = np.outer(
            1 - discounted_counts.sum(axis=1) / totals,
            shared_counts / shared_counts.sum(),
        )
        unigram_probs[:, : len(tokens)] += discounted_counts / totals[:, None]

        # A bigram is discriminative only if it adds information beyond its two unigrams.
        lifts = list(
            zip(
                tokens.tolist(),
                ((counts[1] + odds) / (counts[0] + 1) / odds).tolist(),
                strict=True,
            )
        )
        with_lifts = bigram_counts
        for join_key in ("previous", "token"):
            lift_df = create_small_df(
                bigram_counts.sparkSession,
                {join_key: "int", f"{join_key}_lift": "double"},
                lifts,
            )
            with_lifts = with_lifts.join(F.broadcast(lift_df), join_key, "left").fillna(
                {f"{join_key}_lift": 1.0}
            )
        bigram_odds = F.col("previous_lift") * F.col("token_lift") * odds
        top_bigrams = _select_discriminative_ngrams(
            with_lifts, ["previous", "token"], bigram_odds, min_evidence, min_ratio
        )
        return cls(
            pa.array(tokens), unigram_probs, *_bigram_level(top_bigrams, bigram_counts)
        )

    def probabilities(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return ``P_c(token | previous)`` with one row per class."""
        indices = _places(tokens, self.tokens)
        probs = self.unigrams.take(
            np.where(indices < 0, len(self.tokens) + tokens % SHARED_CELLS, indices),
            axis=1,
        )
        probs *= self.backoffs.take(_places(previous, self.contexts), axis=1)
        return probs + self.discounted.take(
            _places(_pack_pairs(previous, tokens), self.pairs), axis=1
        )

    def log_likelihoods(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's mean per-token log-likelihood under both models, or null if it has no tokens."""
        tokens, row_indices = tokenize(texts)
        n_tokens = np.bincount(row_indices, minlength=len(texts))
        log_probs = np.log(
            self.probabilities(_previous_tokens(tokens, row_indices), tokens)
        )
        means = (
            np.bincount(row_indices, class_logp, len(texts)) / np.maximum(n_tokens, 1)
            for class_logp in log_probs
        )
        return {
            f"{name}_log_likelihood": pa.array(mean, mask=n_tokens == 0)
            for name, mean in zip(_CLASSES, means, strict=True)
        }


@dataclass(frozen=True)
class ToxicityClassifier:
    """Likelihood-ratio classifier. A margin of ``threshold`` scores 0.5, and ``threshold + scale`` scores 0.75."""

    models: KneserNeyModels
    threshold: float | None
    scale: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_rows_per_class: int = 5000,
        min_evidence: float = 30.0,
        min_ratio: float = 4.0,
    ) -> ToxicityClassifier:
        """Train on a bounded, deterministic sample of the labelled documents.

        Null ids and labels other than 0 or 1 are ignored. Labels are deduplicated by id, and an id is toxic if
        any of its labels is 1. The threshold minimizes errors under the class distribution of the full label set.

        Args:
            docs: Documents that the labels refer to.
            labels: Document ids and their labels.
            id_column: Join key between ``docs`` and ``labels``.
            text: Column containing the text.
            label: Column containing 1 for toxic and 0 for ordinary.
            max_rows_per_class: Maximum sample size per class.
            min_evidence: Minimum G statistic for an n-gram to keep class-specific counts.
            min_ratio: Minimum likelihood ratio between the classes that the n-gram must also reach.
        """
        valid_labels = labels.select(
            F.col(id_column).alias("id"), F.col(label).try_cast("int").alias("label")
        )
        valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        valid_labels = materialize(
            valid_labels.groupBy("id").agg((F.max("label") == 1).alias("is_toxic"))
        )
        ordinary, toxic = (
            valid_labels.filter(F.col("is_toxic") == is_toxic)
            .orderBy(F.xxhash64("id"), "id")
            .limit(max_rows_per_class)
            for is_toxic in (False, True)
        )
        texts = docs.select(
            F.col(id_column).alias("id"), _text_to_binary(text).alias("text")
        )
        sample = repartition_for_fanout(
            texts.join(F.broadcast(ordinary.union(toxic)), "id"), "id"
        )
        examples = materialize(
            sample.groupBy("id", "is_toxic").agg(F.max("text").alias("text"))
        )

        models = KneserNeyModels.fit(examples, min_evidence, min_ratio)
        margins = (
            _with_likelihoods(examples, models, "text")
            .select("is_toxic", _log_likelihood_ratio())
            .toArrow()
            .drop_null()
        )
        class_sizes = dict(valid_labels.groupBy("is_toxic").count().collect())
        return cls(
            models,
            *_fit_calibration(
                margins[0].to_numpy(), margins[1].to_numpy(), class_sizes
            ),
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add both log-likelihoods, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5), without a shuffle.

        Null texts and texts with no words get null likelihoods and score 0. All texts score 0 if training
        could not separate the classes. Duplicate rows are preserved, and empty input returns an empty result.
        """
        scaled_margin = (
            _log_likelihood_ratio() - F.lit(self.threshold).cast("double")
        ) / self.scale
        scored = _with_likelihoods(docs, self.models, text)
        scored = scored.withColumn(
            "score",
            F.coalesce(
                0.5 + 0.5 * scaled_margin / (1 + F.abs(scaled_margin)), F.lit(0.0)
            ),
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Filter out the rows that :meth:`score` predicts as toxic, leaving the rest unchanged."""
        if self.threshold is None:
            return docs
        models_broadcast = docs.sparkSession.sparkContext.broadcast(self.models)
        threshold = self.threshold

        def is_toxic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in iter_slices(batch):
                    ordinary, toxic = models_broadcast.value.log_likelihoods(
                        batch[row_slice]
                    ).values()
                    yield pc.greater_equal(
                        pc.subtract(toxic, ordinary), threshold
                    ).fill_null(False)

        ship_library(docs.sparkSession)
        return docs.filter(~F.arrow_udf(is_toxic, "boolean")(_text_to_binary(text)))


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize UTF-8 byte strings, returning each token's 32-bit hash and row index.

    A word is a case-insensitive run of letters, marks and digits. Long words are preceded by a stem
    token so that unseen forms of known words are recognised.
    """
    strings = [text.decode(errors="replace") + " " for text in texts.to_pylist()]
    code_points = _lowercase_table()[
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    ]
    starts, stops = (
        np.flatnonzero(np.diff(code_points != 0, prepend=False)).reshape(-1, 2).T
    )
    lengths = stops - starts
    offsets = sizes_to_offsets(lengths)[:-1]
    # Each hash sums one pseudorandom value per (character, position), so a single prefix sum yields all hashes.
    positions = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    prefix_sums = sizes_to_offsets(
        splitmix64(
            (positions << 32 | code_points[code_points != 0]).view(np.uint64)
        ).view(np.int64)
    )
    word_hashes = prefix_sums[offsets + lengths] - prefix_sums[offsets]
    stem_hashes = ~(
        prefix_sums[offsets + np.minimum(lengths, STEM_LETTERS)] - prefix_sums[offsets]
    )

    token_mask = np.column_stack([lengths > STEM_LETTERS, np.ones(len(lengths), bool)])
    row_offsets = np.searchsorted(
        starts, sizes_to_offsets([len(string) for string in strings])
    )
    n_tokens = np.diff(sizes_to_offsets(token_mask[:, 0] + 1)[row_offsets])
    return np.column_stack([stem_hashes, word_hashes])[token_mask].astype(
        np.int32
    ), np.repeat(np.arange(len(strings)), n_tokens)


@cache
def _lowercase_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-word characters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ),
        np.int32,
    )


def _text_to_binary(text: str) -> Column:
    return text_or_empty(text).cast("binary")


def _log_likelihood_ratio() -> Column:
    return F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")


def _with_likelihoods(docs: DataFrame, models: KneserNeyModels, text: str) -> DataFrame:
    models_broadcast = docs.sparkSession.sparkContext.broadcast(models)
    return map_slices(
        docs,
        _text_to_binary(text),
        _LIKELIHOOD_SCHEMA,
        lambda slices: map(models_broadcast.value.log_likelihoods, slices),
    )


def _previous_tokens(tokens: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return each token's predecessor, or ``_START_TOKEN`` for the first token in a row."""
    return np.where(
        np.diff(row_indices, prepend=-1) != 0, _START_TOKEN, np.roll(tokens, 1)
    )


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second.view(np.uint32)


def _places(values: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _class_count_matrix(counts: pa.Table) -> np.ndarray:
    return np.array([counts[name].to_numpy() for name in _CLASSES], float)


def _is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each key."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            tokens, row_indices = tokenize(batch["text"][row_slice])
            previous = _previous_tokens(tokens, row_indices)
            row_bigram_keys = (
                splitmix64(_pack_pairs(previous, tokens).view(np.uint64)).view(np.int64)
                ^ row_indices
            )
            yield pa.record_batch(
                {
                    "is_toxic": batch["is_toxic"][row_slice].take(row_indices),
                    "before": _previous_tokens(previous, row_indices),
                    "previous": previous,
                    "token": tokens,
                    "pair_is_new": _is_first_occurrence(row_bigram_keys),
                    "token_is_new": _is_first_occurrence(
                        _pack_pairs(row_indices, tokens)
                    ),
                }
            )


def _pair_counts(examples: DataFrame) -> DataFrame:
    """Count distinct predecessors, documents, and first-in-document token occurrences per bigram and class."""
    ship_library(examples.sparkSession)
    trigrams = examples.select("is_toxic", "text").mapInArrow(
        _extract_trigrams,
        "is_toxic boolean, before int, previous int, token int, pair_is_new boolean, token_is_new boolean",
    )
    trigram_counts = trigrams.groupBy("is_toxic", "before", "previous", "token").agg(
        F.count_if("pair_is_new").alias("documents"),
        F.count_if("token_is_new").alias("token_documents"),
    )
    return trigram_counts.groupBy("previous", "token").agg(
        *(
            F.sum(
                F.when(F.col("is_toxic") == (name == "toxic"), amount).otherwise(0)
            ).alias(name + suffix)
            for name in _CLASSES
            for suffix, amount in {
                "": 1,
                "_documents": F.col("documents"),
                "_firsts": F.col("token_documents"),
            }.items()
        )
    )


def _token_counts(bigram_counts: DataFrame) -> DataFrame:
    """Compute the continuation count and document frequency per token and class."""
    return bigram_counts.groupBy("token").agg(
        *(F.count_if(F.col(name) > 0).alias(name) for name in _CLASSES),
        *(F.sum(f"{name}_firsts").alias(f"{name}_documents") for name in _CLASSES),
    )


def _select_discriminative_ngrams(
    counts: DataFrame,
    keys: list[str],
    odds: Column,
    min_evidence: float,
    min_ratio: float,
) -> pa.Table:
    """Select n-grams whose toxic odds differ from ``odds`` significantly (G-test) and by at least ``min_ratio`` times.

    Occurrences count as independent evidence only in distinct contexts, and are capped per document.
    """
    ordinary, toxic = (
        F.least(name, USES_PER_DOCUMENT * F.col(f"{name}_documents"))
        for name in _CLASSES
    )
    expected_ordinary = (ordinary + toxic) / (1 + odds)
    class_counts = ((ordinary, expected_ordinary), (toxic, expected_ordinary * odds))
    g_statistic = 2 * sum(
        F.zeroifnull(observed * F.ln(observed / expected))
        for observed, expected in class_counts
    )
    meets_min_ratio = (toxic >= ordinary * odds * min_ratio) | (
        toxic * min_ratio <= ordinary * odds
    )
    candidates = counts.filter(meets_min_ratio).select(
        *keys, *_CLASSES, g_statistic.alias("evidence")
    )
    ranked = candidates.filter(F.col("evidence") >= min_evidence).orderBy(
        F.desc("evidence"), *keys
    )
    return ranked.limit(MAX_EXPRESSIONS).toArrow()


def _bigram_level(
    top_bigrams: pa.Table, bigram_counts: DataFrame
) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """Compute ``pairs``, ``discounted``, ``contexts`` and ``backoffs`` for :class:`KneserNeyModels`."""
    contexts, context_indices = np.unique(
        top_bigrams["previous"].to_numpy(), return_inverse=True
    )
    contexts_df = create_small_df(
        bigram_counts.sparkSession,
        {"previous": "int"},
        [[context] for context in contexts.tolist()],
    )
    totals = (
        bigram_counts.join(F.broadcast(contexts_df), "previous")
        .groupBy("previous")
        .agg(*(F.sum(c).alias(c) for c in _CLASSES))
    )
    totals = _class_count_matrix(totals.toArrow().sort_by("previous"))
    discounted = np.maximum(
        _class_count_matrix(top_bigrams) - DISCOUNT, 0
    ) / np.maximum(totals[:, context_indices], 1)
    backoffs = np.array(
        [
            1.0 - np.bincount(context_indices, probs, len(contexts) + 1)
            for probs in discounted
        ]
    )
    keys = _pack_pairs(
        top_bigrams["previous"].to_numpy(), top_bigrams["token"].to_numpy()
    )
    return (
        pa.array(keys),
        np.pad(discounted, [(0, 0), (0, 1)]),
        pa.array(contexts),
        backoffs,
    )


def _fit_calibration(
    is_toxic: np.ndarray, margins: np.ndarray, class_sizes: dict[bool, int]
) -> tuple[float | None, float]:
    """Return the threshold that minimizes errors, and a scale at which the median ordinary text scores 0.05."""
    values, inverse_indices = np.unique(margins.round(9), return_inverse=True)
    if len(values) < 2 or is_toxic.all() or not is_toxic.any():
        return None, 1.0
    weights = np.where(
        is_toxic,
        class_sizes[True] / is_toxic.sum(),
        -class_sizes[False] / (~is_toxic).sum(),
    )
    # Raising the threshold past a toxic row adds a false negative; past an ordinary row, it removes a false positive.
    best_index = np.cumsum(np.bincount(inverse_indices, weights))[:-1].argmin()
    threshold = (values[best_index] + values[best_index + 1]) / 2
    return float(threshold), float(
        max(threshold - np.median(margins[~is_toxic]), threshold - values[best_index])
        / 9
    )
