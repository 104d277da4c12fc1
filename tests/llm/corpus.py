"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re

import duckdb
import pyarrow.parquet as pq

from forecourt.llm.statements import load_statement
from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_prose(seed, n_words):
    """Generate random sentences of pronounceable pseudowords."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgkmnprstv" for vowel in "aeou"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ΟΔΟΣ straße",
    "no\u00a0break\u2003and\x1cother\x85gaps",
    "e\u0301 \u0301a 🚗🚗 日本語",
    "it's 3.14, isn't it?! (yes) a<|endoftext|>b.",
    "nul\x00byte",
    "x" * 5000,
    "same line\nsame line\n\n \nsame line",
    generate_prose("long", 30_000),
    generate_prose("twin", 60),
    generate_prose("twin", 60),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts):
    return [
        (doc_id, text, "en", f"s{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def make_documents_df(spark, texts):
    return make_df(spark, DOCUMENT_SCHEMA, make_document_rows(texts))


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def query_statement(name, data_dir, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(load_statement(name)).fetchall()
