"""End-to-end tests for the corpus pipeline stages."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.llm.queries import read_table
from shoptrail.sources.scratch import materialize
from tests.llm.support import read_sample_rows
from tests.support import to_multiset


def write_corpus(output_dir, sample_shop, transform):
    for table_name in ("documents", "labels"):
        arrow_table = pq.read_table(f"{sample_shop}/{table_name}.parquet")
        pq.write_table(
            transform(table_name, arrow_table), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, sample_shop, tmp_path):
    texts = dict(read_sample_rows(sample_shop, "documents", "doc_id", "text"))
    quality_labels = dict(read_sample_rows(sample_shop, "labels", "doc_id", "quality"))
    positive_docs = [
        texts[doc_id].split() for doc_id, label in quality_labels.items() if label
    ]
    clean_text = " ".join(words[len(words) // 2] for words in positive_docs)
    # Synthetic duplicates and intentionally corrupted texts.
    injected = {
        -1: clean_text,
        -2: clean_text,
        -3: f"{clean_text} more",
        -4: None,
        -5: clean_text.replace(" ", "#$% "),
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in injected.items()
    ]

    def inject_documents(table_name, arrow_table):
        injected_table = pa.Table.from_pylist(
            injected_rows * 2 if table_name == "documents" else [], arrow_table.schema
        )
        return pa.concat_tables([arrow_table, injected_table])

    data_dir = write_corpus(tmp_path, sample_shop, inject_documents)
    docs_df, stage_outputs = read_table(spark, data_dir, "documents"), []
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), stage_name)
        stage_outputs.append(
            {
                doc_id: n
                for (doc_id,), n in to_multiset(docs_df.select("doc_id")).items()
            }
        )
    rule_filtered, classified, deduplicated, mixed, packed = stage_outputs

    assert (
        rule_filtered.keys() & injected.keys()
        == classified.keys() & injected.keys()
        == {-1, -2, -3}
    )
    assert (
        rule_filtered.keys()
        > classified.keys()
        > deduplicated.keys()
        > mixed.keys()
        == packed.keys()
    )
    retained_labels = [
        label for doc_id, label in quality_labels.items() if doc_id in classified
    ]
    assert (
        sum(retained_labels) >= 0.95 * len(positive_docs)
        and retained_labels.count(0) <= 2
    )
    assert deduplicated.keys() & injected.keys() == {-3} and set(
        deduplicated.values()
    ) == {1}
    assert set(mixed.values()) == {1, 2}
    assert to_multiset(docs_df.filter("piece = 0").select("doc_id")) == {
        (doc_id,): n for doc_id, n in mixed.items()
    }


@pytest.mark.parametrize("rows", [0, 3])
def test_pipeline_handles_empty_and_tiny_corpora(spark, sample_shop, tmp_path, rows):
    def limit_rows(table_name, arrow_table):
        return arrow_table[: rows if table_name == "documents" else 0]

    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, sample_shop, limit_rows)
    )
    assert packed_df.isEmpty() == (rows == 0)
