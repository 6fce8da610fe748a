"""Test each pipeline stage and the end-to-end run on synthetic data. The toxic term is a placeholder."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from smeltery.runtime import materialize, create_small_df
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    preserved_columns,
    with_clashing_columns,
)

FOOTER = "Subscribe to our newsletter today"
LABEL_TYPES = {"doc_id": "bigint", "toxic": "int"}


def write_tables(data_dir, docs_df, labels_df):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with labels and return its directory.

    IDs below 40 are toxic, 40 to 49 share a footer, 400 duplicates 50, and 401 is a near-duplicate of 51.
    """
    texts = [random_text(seed, 30) for seed in range(400)]
    for doc_id in range(40):
        words = texts[doc_id].split()
        words.insert(random.Random(doc_id).randrange(30), "grumble")
        texts[doc_id] = " ".join(words)
    texts[40:50] = [f"{text}\n{FOOTER}" for text in texts[40:50]]
    texts[51] = random_text(51, 20_000)
    texts += [texts[50], texts[51] + " postscript", *EDGE_CASE_TEXTS]
    sources = [
        "hot" if doc_id % 2 else ("a", "b", "c", None)[doc_id // 2 % 4]
        for doc_id in range(len(texts))
    ]
    docs_df = make_documents(spark, texts, sources=sources)
    docs_df = docs_df.union(docs_df.filter("doc_id = 60")).union(
        make_documents(spark, ["no id"], [None], [None], [None])
    )
    labels_df = create_small_df(
        spark, LABEL_TYPES, [(doc_id, int(doc_id < 40)) for doc_id in range(5, 300)]
    )
    return write_tables(
        tmp_path_factory.mktemp("planted"), with_clashing_columns(docs_df), labels_df
    )


@pytest.fixture(scope="module")
def after(spark, planted_dir):
    """Return each stage's output keyed by stage name, with the pipeline input under ``None``."""
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    stage_outputs = {None: docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, planted_dir))
    return stage_outputs


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_toxicity_stage_drops_only_toxic_documents(after):
    assert ids(after[None]) - ids(after["toxicity"]) == Counter(range(40))


def test_line_dedup_keeps_one_footer_and_updates_lengths(after):
    deduplicated_df = after["line_dedup"]
    assert ids(deduplicated_df) == ids(after["toxicity"])
    assert ids(deduplicated_df.exceptAll(after["toxicity"])) == Counter(range(40, 49))
    assert ids(
        deduplicated_df.filter(deduplicated_df.text.contains(FOOTER))
    ) == Counter([49])
    assert deduplicated_df.filter("NOT n_chars <=> length(text)").count() == 0


def test_near_dedup_keeps_one_document_per_group(after):
    blank_ids = [403, 404, 405]
    edge_case_duplicate_id = 414
    dropped_ids = ids(after["line_dedup"]) - ids(after["simhash_near_dedup"])
    assert dropped_ids == Counter([60, 400, 401, *blank_ids, edge_case_duplicate_id])


def test_source_mixing_downsamples_dominant_source(after):
    stages = ("simhash_near_dedup", "source_mixing")
    input_counts, mixed_counts = (
        dict(after[name].groupBy("source").count().collect()) for name in stages
    )
    assert mixed_counts.pop("hot") == pytest.approx(input_counts.pop("hot") / 2, abs=8)
    assert mixed_counts == pytest.approx(input_counts, abs=4)


def test_all_mixed_documents_are_encoded_and_full_run_returns_same_ids(
    spark, planted_dir, after
):
    encoded_df = after["byte_bpe"]
    assert (
        ids(encoded_df)
        == ids(encoded_df.filter("round_trips"))
        == ids(after["source_mixing"])
    )
    assert ids(corpus_pipeline.run(spark, planted_dir)) == ids(encoded_df)


def test_all_stages_except_last_preserve_schema(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert after[name].dtypes == after[None].dtypes
        assert preserved_columns(after[name]) == set(CLASHING_NAMES)


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, make_documents(spark, []), create_small_df(spark, LABEL_TYPES)
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
