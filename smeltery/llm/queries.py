"""Queries that run the corpus operators with standard settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding). Texts and token ids are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.batches import text_or_empty
from smeltery.llm.byte_bpe import ByteBpe
from smeltery.llm.exact_dedup import exact_duplicate_groups
from smeltery.llm.language import LanguageIdentifier
from smeltery.llm.line_dedup import drop_repeated_lines
from smeltery.llm.mixing import schedule_sources, tempered_weights
from smeltery.llm.neighbours import PermutationIndex
from smeltery.llm.sharding import assign_shards, with_text_metadata
from smeltery.llm.simhash import near_duplicate_groups
from smeltery.llm.token_counts import count_tokens
from smeltery.llm.toxicity import ToxicityClassifier
from smeltery.llm.vocabularies import vocabulary_path
from smeltery.runtime import materialize, repartition_small_scan

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train a toxicity classifier on the labels in the training split."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityClassifier.fit(
        read_table(spark, data_dir, "documents"), train_labels
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    identifier = LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = identifier.predict(_read_texts(spark, data_dir))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a mix that weights sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs, tempered_weights(docs))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 2,048-token context window."""
    counts = count_tokens(
        _read_texts(spark, data_dir), vocabulary_path(WORD_VOCABULARY)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of roughly equal byte size."""
    checksum = F.crc32(text_or_empty("text")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", checksum)
    sharded = assign_shards(
        materialize(with_text_metadata(docs).drop("text")), n_shards=8
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier fitted on the training split."""
    scored = train_toxicity_classifier(spark, data_dir).score(
        _read_texts(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by three or more documents, and return line counts and the remaining text's digest."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the one to keep in each group."""
    groups = exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return its token count and both digests."""
    codec = ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY))
    return codec.round_trip(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document ids and texts, repartitioning small scans to parallelize expensive per-row work."""
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
