"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import MAX_ID, MIN_ID, frame

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block bucket component copies count epoch kept level name position row rows score size spans weight".split()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def prose(seed, n_words, vocab_size=5000):
    """Generate text with a Zipf-like word frequency distribution, as in natural language."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}é" for _ in range(n_words))


def edge_case_texts():
    """Return ``{doc_id: text}`` with nulls, blanks, duplicates, extreme ids, unusual characters and very long texts."""
    return {
        MIN_ID: prose(1, 60),
        -1: None,
        0: "",
        1: " \t\n\x0b\x0c\r",
        2: "One",
        3: "one",
        4: "Éa İ K ß 😀\x00a\xa0b c\x1fd_e",
        5: "éa i̇ k ß 😀\x00a\xa0b c\x1fd_e",
        6: prose(1, 60).upper(),
        7: "x" * 70_000,
        8: "x" * 69_999 + "y",
        9: prose(2, 40_000),
        10: prose(2, 40_000) + " end",
        11: "la " * 3000,
        12: None,
        MAX_ID: prose(1, 60),
    }


def documents(spark, texts):
    return frame(spark, list(texts.items()), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def with_dirty_data(docs):
    """Add duplicate rows, rows with null ids, null texts under existing ids, and conflicting columns."""
    null_id_df = docs.withColumn("doc_id", lit(None))
    null_text_df = docs.withColumn("text", lit(None))
    return with_conflicting_columns(
        docs.union(docs).union(null_id_df).union(null_text_df).coalesce(3)
    )


def stored(table_dir, table_name, key_column, value_column):
    table = pq.read_table(f"{table_dir}/{table_name}.parquet")
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


def collect_by_id(df):
    """Collect a DataFrame as ``{first column: remaining columns}``, asserting that the ids are unique."""
    collected = df.collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {row[0]: tuple(row[1:]) for row in collected}
