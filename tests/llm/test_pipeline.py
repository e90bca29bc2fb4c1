"""Tests that each corpus pipeline stage drops exactly the rows it is meant to filter out."""

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, write_parquet
from tripledger.scratch import materialize

DOCUMENT_SCHEMA = (
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
)
ITEM = prose("item", 40)


@pytest.fixture
def data_dir(tmp_path):
    schema = StructType().add("item_id", "long").add("text", "string")
    write_parquet(
        tmp_path / "benchmark.parquet", [{"item_id": 1, "text": ITEM}], schema
    )
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENT_SCHEMA)
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    clean_rows = [
        (i, prose(i, 120, language), language, "web")
        for i, language in enumerate(["en", "de"] * 15)
    ]
    clean_rows += [
        (40, prose(40), None, None),
        (41, prose(41, 60_000), "en", "books"),
        (None, prose(42), "en", "web"),
    ]
    bad_rows_by_stage = {
        "quality_rules": [
            (100 + i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "language_id": [(200, " ".join(map(str, range(100))), "en", "web")],
        "near_dedup": [
            clean_rows[0],
            (300, clean_rows[1][1], "de", "mirror"),
            (301, apply_random_edits(clean_rows[2][1], 2), "en", "mirror"),
        ],
        "decontamination": [
            (400, f"{prose(400)} {apply_random_edits(ITEM, 3)}", "en", "web")
        ],
    }
    docs_df = with_conflicting_columns(
        create_df(spark, sum(bad_rows_by_stage.values(), clean_rows), DOCUMENT_SCHEMA)
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(bad_rows_by_stage)
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert to_multiset(filtered_df, *DOCUMENT_SCHEMA.names) + to_multiset(
            bad_rows_by_stage[name]
        ) == to_multiset(docs_df, *DOCUMENT_SCHEMA.names)
        docs_df = filtered_df
    assert set(to_multiset(pack(spark, docs_df, data_dir), "doc_id")) == {
        row[:1] for row in clean_rows
    }


def test_empty_input_produces_no_pieces(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
