"""Tests for each pipeline stage on synthetic test cases and edge-case rows, and for the pipeline end to end."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from orderflow.llm.queries import PACKING_TOKENIZER
from orderflow.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_dicts, read_rows, table_path

CONFLICTING_COLUMNS = (
    "row",
    "score",
    "toxic",
    "kept",
    "spans",
    "contaminated",
    "length",
    "text_key",
)
ORIGINAL, TOXIC, NEAR_COPY, COPY, QUOTING, LEAKING = range(1, 7)
PASSAGE = generate_text(60, 1) + "."
OPENING = generate_text(80, 2) + ":"


@pytest.fixture(scope="module")
def rows(medium_shop):
    original = f"{generate_text(150, 3)}\n{PASSAGE}"
    synthetic_texts = {
        ORIGINAL: original,
        TOXIC: f"{generate_text(30, 4)} idiot {generate_text(20, 5)} worthless scum",
        NEAR_COPY: f"{original} Amen.",
        COPY: original,
        QUOTING: OPENING + PASSAGE,
        LEAKING: f"{generate_text(40, 6)} {read_rows(medium_shop, 'benchmark')[0]['text']}",
    }
    edge_case_rows = [
        (10, None),
        (11, ""),
        (None, generate_text(30, 7)),
        (12, generate_text(100_000, 8)),
        *[(13, generate_text(30, 9))] * 2,
    ]
    return [*synthetic_texts.items(), *edge_case_rows]


def table(spark, rows):
    return with_conflicting_columns(
        create_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        *CONFLICTING_COLUMNS,
    )


@pytest.mark.parametrize(
    "name, dropped, changed",
    [
        ("toxicity", [TOXIC], {}),
        ("near_duplicates", [NEAR_COPY, COPY, 13], {}),
        ("repeated_passages", [COPY], {NEAR_COPY: " Amen.", QUOTING: OPENING}),
        ("decontamination", [LEAKING], {}),
    ],
)
def test_stage_drops_or_modifies_only_targeted_rows(
    spark, medium_shop, rows, name, dropped, changed
):
    expected = [(doc_id, changed.get(doc_id, text)) for doc_id, text in rows]
    for doc_id in dropped:
        expected.remove((doc_id, dict(rows)[doc_id]))
    result_df = dict(STAGES)[name](spark, table(spark, rows), medium_shop)
    assert result_df.dtypes == table(spark, rows).dtypes and to_multiset(
        result_df
    ) == to_multiset(table(spark, expected))


def test_every_row_is_packed(spark, medium_shop, rows):
    pieces_df = dict(STAGES)["packing"](spark, table(spark, rows), medium_shop)
    assert to_multiset(pieces_df.filter("piece = 0").select("doc_id")) == Counter(
        (doc_id,) for doc_id, _ in rows
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, small_shop, name):
    assert dict(STAGES)[name](spark, table(spark, []), small_shop).isEmpty()


def test_pipeline_returns_no_rows_for_empty_tables(spark, small_shop, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(table_path(small_shop, name))[:0], table_path(tmp_path, name)
        )
    assert run(spark, tmp_path).isEmpty()


def test_pipeline_outputs_clean_text_and_retains_only_final_checkpoint(
    spark, medium_shop
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    pieces = sorted(
        collect_dicts(run(spark, medium_shop)), key=lambda piece: piece["piece"]
    )
    assert len(set(checkpoint_dir.glob("*/*")) - existing_checkpoints) == 1

    token_ids_by_doc = {}
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for piece in pieces:
        token_ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    output_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    input_texts = {
        row["doc_id"]: row["text"] for row in read_rows(medium_shop, "documents")
    }
    assert 0.7 * len(input_texts) < len(output_texts) < 0.9 * len(input_texts)
    assert sum(
        text == input_texts[doc_id] for doc_id, text in output_texts.items()
    ) > 0.7 * len(output_texts)
    assert len(set(output_texts.values())) == len(output_texts)
    assert not any(
        item["text"] in text
        for item in read_rows(medium_shop, "benchmark")
        for text in output_texts.values()
    )
    assert not any("worthless" in text for text in output_texts.values())
