"""Pipeline that cleans, deduplicates, mixes and tokenizes raw documents into a training corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.batches import text_or_empty
from smeltery.llm.byte_bpe import ByteBpe
from smeltery.llm.line_dedup import drop_repeated_lines
from smeltery.llm.mixing import mix_sources, tempered_weights
from smeltery.llm.queries import BYTE_VOCABULARY, read_table, train_toxicity_classifier
from smeltery.llm.simhash import drop_near_duplicates
from smeltery.llm.vocabularies import vocabulary_path
from smeltery.runtime import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``. Empty texts are kept."""
    return train_toxicity_classifier(spark, sf_dir).drop_toxic(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in three or more documents, keeping each in one document.

    No rows are dropped, and ``n_chars`` is updated to match the new text.
    """
    packed_docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated = drop_repeated_lines(packed_docs, min_documents=3, min_length=20)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduplicated.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighting large ones by the square root of their size and dropping excess documents.

    Documents without a source are treated as a separate source.
    """
    return mix_sources(docs, tempered_weights(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they round-trip. Null text yields no tokens."""
    tokenizer = ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY))
    checks = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trips": F.col("decoded") == text_or_empty("text").cast("binary"),
    }
    return tokenizer.round_trip(docs).withColumns(checks).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", interleave_sources),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
