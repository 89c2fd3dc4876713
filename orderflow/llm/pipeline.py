"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the folder of source tables. Every stage
treats null or empty text as clean and retains it, and returns no rows for empty input. All stages except
`pack` pass through columns other than `text` and n_chars unchanged, regardless of their names.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from orderflow.llm.decontamination import flag_contamination
from orderflow.llm.near_duplicates import drop_near_duplicates
from orderflow.llm.packing import tokenize_and_split, pack_pieces
from orderflow.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    read_table,
    train_toxicity_on_split,
)
from orderflow.llm.repeats import remove_repeats
from orderflow.llm.tasks import materialize_large_rows, pack_row
from orderflow.llm.tokenizing import tokenizer_path
from orderflow.llm.toxicity import score_toxicity
from orderflow.sources.scratch import run_with_cleanup, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the folder's labelled documents.

    Rows are scored independently, so duplicates get the same result. One toxic passage flags a text of any length.
    """
    return (
        score_toxicity(_wrap_rows(docs), train_toxicity_on_split(spark, folder))
        .filter(~col("toxic"))
        .select("row.*")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate identical rows.

    Full texts are compared regardless of length. Distinct texts sharing a doc_id are all kept if any one is.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents that become empty as a result.

    Duplicate rows count as one document and are all kept. Texts sharing a doc_id are ordered by hash. In very
    long texts, passages repeated within the same text are also removed.
    """
    deduplicated = remove_repeats(_wrap_rows(docs))
    is_unchanged = size("spans") == 0
    replacements = {"text": col("kept_text"), "n_chars": length("kept_text")}
    original_cols = {name: col("row")[name] for name in docs.columns}
    updated_cols = {
        name: when(is_unchanged, original_cols[name]).otherwise(value)
        for name, value in replacements.items()
        if name in original_cols
    }
    remaining = deduplicated.filter(is_unchanged | (col("kept_text") != ""))
    return remaining.select(
        *[column.alias(name) for name, column in (original_cols | updated_cols).items()]
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that contain a passage from the folder's benchmark.

    Rows are checked independently, so duplicates get the same result. One matching passage flags a text of any length.
    """
    flagged = flag_contamination(
        _wrap_rows(docs), read_table(spark, folder, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's token ids, their checksum and its position.

    Only doc_id is retained from the input columns. Duplicate rows are packed separately, very long texts are
    split into many pieces, and pieces of equal length are ordered by doc_id.
    """
    pieces = tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on the folder's documents, materializing each result as input to the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in stages:
        result = run_with_cleanup(
            spark, lambda: materialize_large_rows(stage(spark, docs, folder), name)
        )
        release(docs)
        docs = result
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus the original `row` as a struct, so added columns cannot overwrite its fields."""
    return docs.select(pack_row().alias("row"), "doc_id", "text")
