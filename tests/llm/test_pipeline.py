from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from costloom.operators.frames import create_literal_df
from tests.llm.support import make_documents, replace_words, make_edge_case_rows, prose
from tests.llm.test_quality_classifier import make_mixed_quality_text

# A synthetic benchmark item, and a synthetic passage shared by two documents.
ITEM, PASSAGE = prose(500, 20), prose(501, 60)


def write_input_tables(spark, path, rows, labels, benchmark_items) -> str:
    make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{path}/documents.parquet")
    create_literal_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    create_literal_df(
        spark, "item_id bigint, text string", benchmark_items
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rows = [
        *((doc_id, make_mixed_quality_text(doc_id)) for doc_id in range(120)),
        (201, make_mixed_quality_text(1)),
        (202, replace_words(make_mixed_quality_text(49), [0])),
        (203, f"{prose(203, 50)}<{PASSAGE}>{prose(303, 20)}"),
        (204, f"{prose(204, 50)}({PASSAGE}){prose(304, 20)}"),
        (205, f"{prose(205, 50)} {replace_words(ITEM, [9])}"),
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    return write_input_tables(
        spark, tmp_path_factory.mktemp("planted"), rows, labels, [(1, ITEM)]
    )


def test_empty_input_tables_produce_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
