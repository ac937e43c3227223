"""Small test corpora. All texts are synthetic, and some are deliberately garbled."""

import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD_PATTERN.findall(text or "")


def random_text(seed, n_words, vocabulary=5_000, line_words=12):
    """Generate lines of random words sampled from a vocabulary of the given size."""
    rng = random.Random(seed)
    sampled_words = [
        "".join(
            "etaoinshrd"[int(digit)] for digit in str(100 + rng.randrange(vocabulary))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(sampled_words[i : i + line_words])
        for i in range(0, n_words, line_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "word",
    "Two WORDS",
    "  padded\r\nwith returns\r\n",
    "no break spaces\u0085stay\x1fin words",
    "İstanbul ÉCOLE Straße ΣΊΣΥΦΟΣ é ́",
    "日本語のテキスト、句読点。🙂🙂 \U0001d7d8\U0001d7d9",
    "nul\x00inside <|endoftext|> it's 1234567 '' 'll",
    "12 34 !!! ###",
    "again " * 300,
    "x" * 5_000,
]
# Covers null and duplicate ids, an exact duplicate row, and a text larger than a task's chunk.
EDGE_CASE_DOCUMENTS = [
    *((i, text, "en", f"s{i % 3}") for i, text in enumerate(EDGE_CASE_TEXTS)),
    (None, random_text("unnamed", 60), None, None),
    (None, None),
    (-5, random_text("negative", 50), "de", ""),
    (100, random_text("twice", 70), "en", "s0"),
    (100, random_text("twice", 70), "en", "s0"),
    (100, random_text("same id", 45), "de", "s1"),
    (2**62, random_text("long", 230_000, vocabulary=50_000), "de", "s2"),
]


def generate_table_rows(table="documents", scale="sf0.01"):
    """Read the rows of a generated table as dictionaries."""
    return pq.read_table(
        Path(os.environ["TEST_DATA_DIR"]) / scale / f"{table}.parquet"
    ).to_pylist()


def run_corpus_sql(data_dir, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
