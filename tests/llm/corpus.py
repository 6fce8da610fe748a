"""Small test corpora. All texts, including the insults, are synthetic."""

import random

from smeltery.runtime import create_small_df

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    " a  b \n c\t\r\n d  e　  f \u0085 g ",
    "It's THEIRS, we'll say; I'd 'VE 's 12345 3.14 ٣٤",
    "Straße ΟΔΟΣ İstanbul é ́x 中文字 😀😀 \U0001f1e9\U0001f1ea",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endof",
    "\x00 \x1c\x1f \x7f ﻿​ �",
    "a" * 3001 + " " * 300 + "=" * 999 + "é" * 200,
    "ends with a space ",
    "ends with a space ",
    "some words of a very long text.\n" * 150_000,
]

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "id key count mask bits shard slot node point size score value row weight block offset kept n_lines"
    " n_dropped fingerprint predicted token_ids content a.b"
).split()


def make_documents(spark, texts, ids=None, sources=None, langs=None):
    """Create a DataFrame of documents, with sequential IDs from 0 by default."""
    ids = ids or range(len(texts))
    sources = sources or ["web"] * len(texts)
    langs = langs or ["en"] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    return create_small_df(
        spark,
        DOCUMENT_TYPES,
        list(zip(ids, texts, langs, sources, lengths, strict=True)),
    )


def with_clashing_columns(docs):
    """Add a column with the sentinel value ``'mine'`` for each name in ``CLASHING_NAMES``."""
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def preserved_columns(df):
    """Return the clashing columns that still hold the sentinel value in every row."""
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    return {
        name
        for name in CLASHING_NAMES
        if name in table.column_names and set(map(str, table[name])) == {"mine"}
    }


def random_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "su", "ter", "vin", "dor", "pe", "ra", "nu"),
):
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def collect_by_id(df, *columns):
    """Collect one column as values, or several as tuples, ordered by ``doc_id``."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    column_values = [column.to_pylist() for column in table.columns[1:]]
    return (
        column_values[0]
        if len(column_values) == 1
        else list(zip(*column_values, strict=True))
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
