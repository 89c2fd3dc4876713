"""Queries that run each operator with production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id, text),
`pages` (page_id, url, html), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role,
text); only the tables a query reads are required. Large outputs are summarized by size and checksum; call the
operator directly to get the texts or ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from orderflow.llm.balancing import pack_balanced
from orderflow.llm.collocations import select_top_collocations, mine_collocations
from orderflow.llm.conversations import build_prefix_trie, with_end_digests
from orderflow.llm.decontamination import flag_contamination
from orderflow.llm.extraction import extract_main_text, bootstrap_extractor
from orderflow.llm.language import identify_language, train_language_model
from orderflow.llm.near_duplicates import find_near_duplicate_groups
from orderflow.llm.neighbours import search_vectors
from orderflow.llm.packing import tokenize_and_split, pack_pieces
from orderflow.llm.repeats import remove_repeats
from orderflow.llm.sharding import shard_documents
from orderflow.llm.token_files import read_token_files, write_token_files
from orderflow.llm.tokenizing import tokenizer_path
from orderflow.llm.toxicity import ToxicityModel, score_toxicity
from orderflow.llm.toxicity_training import train_toxicity_model
from orderflow.sources.scratch import new_scratch_path

FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
BALANCING_END_ID = 1
QUERY_SPACING = 100
SHARDS = 16
PHRASES_PER_LANGUAGE = 2000


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter are excluded from training (`held_out`) to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=4)
    model = train_language_model(docs.filter(~is_held_out))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and the extent of the overlap."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, folder, "benchmark")).drop("text")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, bootstrap_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A fifth are excluded from training (`held_out`) to measure accuracy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_toxicity_on_split(spark, folder)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
    )


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the corpus as token files to the new folder `target`, then read them back and summarize each document."""
    target = target or new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path(FILE_TOKENIZER, tokenizer_folder)
    write_token_files(
        read_table(spark, folder, "documents"), target, tokenizer_file, FILE_END_ID
    )
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    pieces = tokenize_and_split(
        read_table(spark, folder, "documents"), tokenizer_file, PACKING_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def balanced_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece in full sequences of roughly equal attention cost."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    pieces = pack_balanced(
        read_table(spark, folder, "documents"), tokenizer_file, BALANCING_END_ID
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 phrases per language. `a` counts the phrase, `l` and `r` its halves, and `n` all words."""
    top_phrases = select_top_collocations(
        mine_collocations(read_table(spark, folder, "documents")), PHRASES_PER_LANGUAGE
    )
    count_exprs = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
    )
    return top_phrases.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix, how many conversations share it, and the words saved by sharing."""
    return with_end_digests(
        build_prefix_trie(read_table(spark, folder, "conversations"))
    ).drop("node")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return search_vectors(vectors, vectors.filter(col("vec_id") % QUERY_SPACING == 0))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards. Balancing is by bytes, so grown_shard (for 17 shards) is null."""
    sharded = shard_documents(
        read_table(spark, folder, "documents").select("doc_id", "text"), SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


QUERIES = (
    page_texts,
    document_languages,
    document_toxicity,
    duplicate_documents,
    repeated_text,
    contaminated_documents,
    stored_tokens,
    packed_pieces,
    balanced_pieces,
    document_shards,
    embedding_neighbours,
    top_collocations,
    conversation_prefixes,
)


def train_toxicity_on_split(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", col("toxic").alias("label")
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return train_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
