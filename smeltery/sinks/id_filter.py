"""A persistent, scalable Bloom filter of ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.sinks.ledger import ProgressFile
from smeltery.sinks.partitioned import PartitionedTable

# Each id sets six bits of one 64-bit word. At three ids per word, the false positive rate is about 0.2%.
BITS_PER_ID = 6
IDS_PER_WORD = 3
MIN_WORDS = 64


class IdBloomFilter:
    """An id membership filter with no false negatives, using a few bytes per id.

    The filter is a table of 64-bit words, built with an aggregation and probed with a join, so it never
    has to fit on one machine. Once it reaches capacity, new ids go into a generation of twice the size
    (Almeida et al., "Scalable Bloom filters", 2007). Existing ids never need to be rehashed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        types = {
            "word": "bigint",
            "bits": "bigint",
            "n_words": "bigint",
            "addition": "string",
        }
        self._stored = PartitionedTable(spark, path, types, ("addition",))
        # Approximate cumulative id count after each committed addition.
        self._sizes = ProgressFile(self._stored.location)

    def add(self, df: DataFrame, column: str) -> None:
        """Add the non-null ids in ``column`` to the filter."""
        ids_df = df.select(column).filter(F.col(column).isNotNull())
        sizes = self._sizes.load()
        n_ids = (
            max(sizes.values(), default=0)
            + ids_df.select(F.approx_count_distinct(column)).first()[0]
        )
        n_words = F.lit(_generation_size(n_ids)).cast("bigint")
        addition_id = str(len(sizes))
        words_df = ids_df.groupBy(_word_index(column, n_words).alias("word")).agg(
            F.bit_or(_bit_mask(column)).alias("bits")
        )
        self._stored.replace(
            words_df.withColumns({"n_words": n_words, "addition": F.lit(addition_id)}),
            [addition_id],
        )
        self._sizes.update({addition_id: n_ids})

    def screen(self, df: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` that is true if the filter might contain the id. Ids must be distinct."""
        sizes = self._sizes.load()
        generation_sizes = sorted(
            {_generation_size(n_ids) for n_ids in sizes.values()}
        ) or [MIN_WORDS]
        words_df = (
            self._stored.read(sizes)
            .groupBy("n_words", "word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        probes_df = df.withColumn(
            "n_words", F.explode(F.lit(generation_sizes).cast("array<bigint>"))
        )
        joined_df = lookup(
            probes_df.withColumn("word", _word_index(column, F.col("n_words"))),
            words_df,
            ["n_words", "word"],
        )
        might_contain = (
            F.col("bits").bitwiseAND(_bit_mask(column)).eqNullSafe(_bit_mask(column))
        )
        return joined_df.groupBy(*df.columns).agg(
            F.bool_or(might_contain).alias(flag_column)
        )


def _generation_size(n_ids: int) -> int:
    return max(MIN_WORDS, 1 << (n_ids // IDS_PER_WORD).bit_length())


def _word_index(column: str, n_words: Column) -> Column:
    return F.pmod(F.xxhash64(column), n_words)


def _bit_mask(column: str) -> Column:
    positions = (
        f"shiftright(xxhash64('bits', {column}), {6 * index}) & 63"
        for index in range(BITS_PER_ID)
    )
    return reduce(
        Column.bitwiseOR,
        (F.expr(f"shiftleft(1L, CAST({position} AS INT))") for position in positions),
    )
