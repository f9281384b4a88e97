import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import frame, sort_rows
from tests.llm.samples import with_conflicting_columns
from trisketch.llm.token_counts import document_token_counts, list_token_files

SEPARATOR = 256
TOKEN_FILES = {
    "random": np.random.default_rng(0)
    .choice([0, 1, 257, SEPARATOR], 900, p=[0.4, 0.3, 0.25, 0.05])
    .tolist(),
    "with space 100%": [1, SEPARATOR, 2, 3],
    "only-separators": [SEPARATOR] * 9,
    "one-long-document": [1] * 700 + [SEPARATOR],
    "no-separator": [1, 0] * 20,
    "empty": [],
}


def brute_force_token_counts(name, tokens):
    start, expected = 0, []
    for position, token in enumerate(tokens):
        if token == SEPARATOR:
            expected.append((name, len(expected), start, position - start, True))
            start = position + 1
    return expected + [(name, len(expected), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i8", 10**6)]
)
def test_counts_are_independent_of_block_size(spark, tmp_path, dtype, block_tokens):
    for name, tokens in TOKEN_FILES.items():
        # The trailing byte is a truncated token, simulating an interrupted write.
        (tmp_path / f"{name}.bin").write_bytes(
            np.array(tokens, dtype).tobytes() + b"\1"
        )
    files = list_token_files(spark, tmp_path)
    dirty_df = with_conflicting_columns(
        files.union(files).union(files.withColumn("path", lit(None)))
    )
    counts = document_token_counts(dirty_df, SEPARATOR, dtype, block_tokens).collect()
    actual = [
        (row.path.rpartition("/")[2].removesuffix(".bin"), *row[1:]) for row in counts
    ]
    assert sort_rows(actual) == sort_rows(
        row for item in TOKEN_FILES.items() for row in brute_force_token_counts(*item)
    )


def test_empty_input(spark):
    for file_rows in ([], [("file:/nowhere.bin", None), ("file:/empty.bin", 0)]):
        assert (
            document_token_counts(
                frame(spark, file_rows, "path STRING, length BIGINT"), SEPARATOR
            ).collect()
            == []
        )


def test_rejects_separator_outside_dtype_range(spark):
    with pytest.raises(ValueError, match="does not fit"):
        document_token_counts(
            frame(spark, [], "path STRING, length BIGINT"), 100_000, "<u2"
        )
