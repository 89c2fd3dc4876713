"""Shared helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from orderflow.llm.tokenizing import tokenizer_path

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa ze ör ñé".split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "!!! 123", "\x00", "東京 🍐 Zoë İ", "a b c"]
DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def words(num_words, seed, syllables=SYLLABLES):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words, seed, syllables=SYLLABLES):
    return " ".join(words(num_words, seed, syllables))


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) rows. Row order is not preserved."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def create_numbered_documents_df(spark, texts, partitions=3):
    return create_documents_df(spark, enumerate(texts), partitions)


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with those an operator uses internally."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in column_names])


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def reference_token_ids(tokenizer_name, texts, eos_id):
    """Encode each full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]
