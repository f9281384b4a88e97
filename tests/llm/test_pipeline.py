import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table, frame, rows
from tests.llm.samples import prose, with_dirty_data
from trisketch.plans.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_QUESTION = prose(-1, 30)
# Synthetic documents: IDs below 100 are clean, 100-129 are low quality, and 200+ exercise the later stages.
TEXTS = {
    **{i: prose(i + 5, 200) for i in range(60)},
    60: prose(2, 30_000),
    **{i: "!!! ".join(prose(i, 100).upper().split()) for i in range(100, 130)},
    200: prose(5, 200).replace("w", "W", 1),
    201: prose(6, 200) + " and more",
    202: f"{prose(202, 100)} {BENCHMARK_QUESTION} {prose(203, 100)}",
    203: None,
    204: "",
}
DOCUMENT_ROWS = [
    (doc_id, text, None, ["a", "b", None][doc_id % 3], len(text or ""))
    for doc_id, text in TEXTS.items()
]
REJECTED_IDS_BY_STAGE = {
    "quality": set(range(100, 130)),
    "exact_dedup": {0, 203},
    "near_dedup": {201},
    "decontamination": {202},
}


def write_tables(table_dir, documents):
    labels = [
        (doc_id, int(not 100 <= doc_id < 130))
        for doc_id in [*range(20, 61), *range(110, 130), 203, 204]
    ]
    pq.write_table(
        make_arrow_table(documents, DOCUMENT_SCHEMA), table_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id BIGINT, quality INT"),
        table_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table([(1, BENCHMARK_QUESTION)], "item_id BIGINT, text STRING"),
        table_dir / "benchmark.parquet",
    )
    return str(table_dir)


def test_each_stage_drops_only_expected_rows_from_dirty_data(spark, tmp_path):
    table_dir = write_tables(tmp_path, [])
    docs = with_dirty_data(frame(spark, DOCUMENT_ROWS, DOCUMENT_SCHEMA))
    columns, remaining_ids = docs.columns, set(TEXTS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, remaining_ids = (
            materialize(stage(spark, docs, table_dir), name),
            remaining_ids - REJECTED_IDS_BY_STAGE[name],
        )
        assert docs.columns == columns
        assert rows(docs.select(*columns[:5])) == [
            row for row in DOCUMENT_ROWS if row[0] in remaining_ids
        ]
    mixed_df = corpus_pipeline.mix_sources(spark, docs, table_dir)
    assert mixed_df.columns == [*columns, "_epoch"]
    assert set() < {row[:-1] for row in rows(mixed_df)} <= set(rows(docs))


@pytest.mark.parametrize(
    "documents", [DOCUMENT_ROWS[:60] + DOCUMENT_ROWS[61:], []], ids=["some", "none"]
)
def test_run_mixes_documents_that_pass_all_stages(spark, tmp_path, documents):
    mixed_rows = corpus_pipeline.run(spark, write_tables(tmp_path, documents)).collect()
    valid_rows = [
        row
        for row in documents
        if not any(row[0] in ids for ids in REJECTED_IDS_BY_STAGE.values())
    ]
    assert {tuple(row[:5]) for row in mixed_rows} <= set(valid_rows)
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        row.epoch for row in mixed_rows
    } <= {0, 1}
    valid_word_count, mixed_word_count = (
        sum(len((row[1] or "").split()) for row in records)
        for records in (valid_rows, mixed_rows)
    )
    assert abs(mixed_word_count - 1.5 * valid_word_count) <= 3 * 100
