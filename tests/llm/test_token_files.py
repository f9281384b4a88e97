import random

import numpy as np
import pytest
import tiktoken

from tests.helpers import get_executed_plan, frame, sort_rows, rows
from tests.llm.samples import (
    documents,
    edge_case_texts,
    stored,
    with_conflicting_columns,
)
from trisketch.llm.token_files import (
    PRETOKENIZE_PATTERN,
    TokenFiles,
    Tokenizer,
    read_ranks,
)

# Synthetic vocabulary with many whitespace merges, so splitting at the wrong position changes the tokens.
MERGES = [
    b"\n\n",
    b"  ",
    b" \n",
    b"\n\n\n\n",
    b"   ",
    b" a",
    b"\t ",
    b"\xc2\xa0",
    b"\x1f\x1f",
    b" \x1f",
    b"'s",
]
RANKS = {
    token: rank
    for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *MERGES])
}


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_splitting_on_long_whitespace_runs_preserves_tokens():
    rng = random.Random(0)
    reference_encode = make_reference_encoder(RANKS)
    for whitespace_threshold in (2, 3, 7):
        tokenizer = Tokenizer(RANKS, whitespace_threshold)
        for _ in range(2000):
            text = "".join(
                rng.choices("    \n\n\n\t\r\xa0\u2003\x85\x1fa1's", k=rng.randrange(30))
            )
            assert tokenizer.encode(text) == reference_encode(text)


def test_encodes_very_long_runs_of_mixed_whitespace():
    tokenizer = Tokenizer(RANKS)
    reference_encode = make_reference_encoder(RANKS)
    for text in (
        "a " + "\n" * 100_003 + "b",
        "a" + " \n\t \xa0" * 30_001 + " a",
        " " * 100_001,
    ):
        assert tokenizer.encode(text) == reference_encode(text)
    assert len(tokenizer.encode("a" + "\r" * 3_000_000 + "a")) == 3_000_002


def test_index_offsets_point_to_document_tokens(spark, small_tables, tmp_path):
    texts = stored(small_tables, "documents", "doc_id", "text")
    reference_encode = make_reference_encoder(RANKS)
    files = TokenFiles(
        documents(spark, texts).repartition(3), str(tmp_path / "with space"), RANKS
    )
    index = files.index().collect()
    assert sorted(row.doc_id for row in index) == sorted(texts)
    for doc_id, path, start, n_tokens in index:
        assert np.fromfile(path, files.dtype)[start:][: n_tokens + 1].tolist() == [
            *reference_encode(texts[doc_id]),
            len(RANKS),
        ]


def test_handles_edge_case_rows_and_token_ids_over_16_bits(spark, tmp_path):
    data = [*edge_case_texts().items(), (None, "a"), (3, "a a"), (3, "a a")]
    ranks = RANKS | {b"la": 70_000}
    docs = with_conflicting_columns(
        frame(spark, data, "doc_id BIGINT, text STRING")
    ).selectExpr("*", "1 path", "2 length")
    counts = TokenFiles(docs, str(tmp_path), ranks).index().select("doc_id", "n_tokens")
    reference_encode = make_reference_encoder(ranks)
    assert rows(counts) == sort_rows(
        (doc_id, len(reference_encode(text or ""))) for doc_id, text in data
    )


def test_index_plan_has_no_broadcast(spark, tmp_path):
    files = TokenFiles(documents(spark, {1: "a a", 2: ""}), str(tmp_path), RANKS)
    assert "Broadcast" not in get_executed_plan(files.index())


def test_empty_input(spark, tmp_path):
    assert (
        TokenFiles(documents(spark, {}), str(tmp_path), RANKS).index().collect() == []
    )


def test_missing_vocabulary_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        read_ranks()
