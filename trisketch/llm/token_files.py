"""Tokenize a corpus into flat token files for training, and count the tokens in each document."""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trisketch.llm.corpus import text_bytes, materialize_step
from trisketch.llm.token_counts import document_token_counts, locate

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Tokens never cross the boundaries between its matches.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters with the Unicode White_Space property, which is how the pattern above defines whitespace.
WHITESPACE_PATTERN = (
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)
# The pattern's lookahead uses stack space for each whitespace character, so runs at least this long bypass it.
LONG_WHITESPACE_LENGTH = 10_000

Ranks = dict[bytes, int]


def read_ranks(path: str | None = None) -> Ranks:
    """Load a vocabulary from a rank file, by default ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class Tokenizer:
    """Byte-level BPE tokenizer for texts of any length. Special-token strings are encoded as ordinary text."""

    def __init__(
        self, ranks: Ranks, long_whitespace_length: int = LONG_WHITESPACE_LENGTH
    ) -> None:
        self._ranks = ranks
        self._long_blank = long_whitespace_length
        self._by_pieces = self._encoding(PRETOKENIZE_PATTERN)
        self._as_one_piece = None

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, handling long whitespace runs separately.

        The pre-tokenizer treats a whitespace run as one piece, excluding its last character if more text follows.
        Long runs are split out at those same boundaries, so the result matches encoding the whole text at once.
        """
        tokens, offset = [], 0
        for run in (
            re.finditer(f"{WHITESPACE_PATTERN}{{2,}}", text)
            if len(text) >= self._long_blank
            else ()
        ):
            if run.end() - run.start() >= self._long_blank:
                self._as_one_piece = self._as_one_piece or self._encoding("(?s).+")
                tokens += self._by_pieces.encode_ordinary(text[offset : run.start()])
                offset = run.end() - (run.end() < len(text))
                tokens += self._as_one_piece.encode_ordinary(text[run.start() : offset])
        return tokens + self._by_pieces.encode_ordinary(text[offset:])


class TokenFiles:
    """Tokenize ``doc_id, text`` rows and write one flat token file per task to ``folder``.

    Each document is followed by ``separator``, the first id after the vocabulary, and ids use the smallest ``dtype``
    that fits it. The ``manifest`` (``doc_id, path, document, length``) maps each document to its file. Every task
    attempt writes to a unique filename, so only files listed in the manifest belong to the corpus.

    Null text is treated as empty, and long texts are tokenized in full. Rows with null or duplicate ids are passed
    through, and other columns are ignored. Empty input produces empty output.
    """

    def __init__(self, docs: DataFrame, folder: str, ranks: Ranks) -> None:
        self.separator = separator = max(ranks.values()) + 1
        self.dtype = dtype = "<u2" if separator < 2**16 else "<u4"
        broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizer = Tokenizer(broadcast_ranks.value)
            path = f"{folder}/{uuid.uuid4().hex}.bin"
            docs_written = 0
            fs, fs_path = locate(path)
            fs.create_dir(fs_path.rpartition("/")[0])
            with fs.open_output_stream(fs_path) as file:
                for batch in batches:
                    for text in batch["text"]:
                        tokens = tokenizer.encode(text.as_py().decode(errors="replace"))
                        file.write(np.array([*tokens, separator], dtype))
                    num_rows = len(batch)
                    columns = {
                        "doc_id": batch["doc_id"],
                        "path": [path] * num_rows,
                        "document": docs_written + np.arange(num_rows),
                    }
                    yield pa.record_batch(
                        {**columns, "length": [file.tell()] * num_rows}
                    )
                    docs_written += num_rows

        texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
        manifest = texts.mapInArrow(
            write_partition,
            "doc_id BIGINT, path STRING, document BIGINT, length BIGINT",
        )
        self.manifest = materialize_step(manifest, "manifest").frame

    def index(self) -> DataFrame:
        """Return ``doc_id, path, start, n_tokens`` for every document by scanning the files for separators."""
        counts = document_token_counts(self.manifest, self.separator, self.dtype)
        # Force a sort-merge join. The manifest's files store each path only once, so Spark would underestimate its
        # size and broadcast one row per document.
        joined = counts.join(
            self.manifest.select("path", "document", "doc_id").hint("merge"),
            ["path", "document"],
        )
        return joined.select("doc_id", "path", "start", "n_tokens")
