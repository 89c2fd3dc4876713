"""Extract collocations such as names, idioms and boilerplate.

A phrase's score is the minimum Dice coefficient over its two-way splits, in millionths: twice the
phrase count divided by the sum of the left and right counts. The counts come from `phrase_trees`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from orderflow.functions.numbers import integer_divide
from orderflow.llm.language import UNDETERMINED
from orderflow.llm.phrase_trees import count_phrases
from orderflow.operators.joins import skew_join

SCORE_SCALE = 1_000_000
EXACT_DECIMAL_TYPE = "decimal(28,0)"
# Hash buckets per language at each ranking stage. Only each bucket's top k rows reach the next stage.
RANKING_SHARES = (4096, 64, 1)


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    covered_percent: int = 80,
    **budget: int,
) -> DataFrame:
    """Score phrases of 2 to `max_words` words that occur at least `min_count` times per `lang`, over the full texts.

    Returns lang, phrase, `count`, the left_count and right_count at the lowest-scoring split (the first
    on ties), the language's total_words, and `score`. A phrase is dropped if a longer phrase containing
    it has at least `covered_percent` percent of its count. `budget` is forwarded to `count_phrases`.

    A null lang defaults to `und`, and null or empty text has no words. Duplicate rows are counted
    separately and other columns are ignored. Empty input produces an empty result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(
            f"No phrase has up to {max_words} words and a least count of {min_count}"
        )
    texts = docs.select(coalesce("lang", lit(UNDETERMINED)).alias("lang"), "text")
    return score_phrases(
        count_phrases(texts, max_words, min_count, **budget), covered_percent
    )


def score_phrases(counts: DataFrame, covered_percent: int) -> DataFrame:
    """Score the output of `count_phrases` as in `mine_collocations`. Every subphrase must also be in `counts`."""
    phrases = counts.filter("words >= 2").withColumn(
        "key", _phrase_join_key(col("phrase"))
    )
    # If any longer phrase covers a phrase, so does a one-word extension, so only those need checking.
    subphrase_keys = array(
        _phrase_join_key(_first_words("words - 1")),
        _phrase_join_key(_last_words("words - 1")),
    )
    extension_counts = phrases.filter("words >= 3").select(
        explode(subphrase_keys).alias("key"), "count"
    )
    extension_counts = extension_counts.groupBy("key").agg(
        F.max("count").alias("longer_count")
    )
    is_covered = (
        col("longer_count").cast(EXACT_DECIMAL_TYPE) * 100
        >= col("count").cast(EXACT_DECIMAL_TYPE) * covered_percent
    )
    splits = phrases.join(extension_counts, "key", "left").filter(
        ~coalesce(is_covered, lit(False))
    )
    splits = splits.withColumn("cut", explode(sequence(lit(1), col("words") - 1)))

    for count_col, subphrase in {
        "left_count": _first_words("cut"),
        "right_count": _last_words("words - cut"),
    }.items():
        count_lookup = counts.select(
            _phrase_join_key(col("phrase")).alias("key"), col("count").alias(count_col)
        )
        splits = skew_join(
            splits.withColumn("key", _phrase_join_key(subphrase)), count_lookup, "key"
        )
    subphrase_total = col("left_count").cast(EXACT_DECIMAL_TYPE) + col("right_count")
    score = integer_divide(
        col("count").cast(EXACT_DECIMAL_TYPE) * (2 * SCORE_SCALE), subphrase_total
    )
    min_score_split = F.min(
        struct(score.alias("score"), "cut", "left_count", "right_count")
    )
    scored = splits.groupBy("lang", "phrase", "count").agg(min_score_split.alias("cut"))
    totals = counts.filter("words = 0").selectExpr("lang", "count AS total_words")
    return skew_join(scored, totals, "lang").select(
        "lang",
        "phrase",
        "count",
        "cut.left_count",
        "cut.right_count",
        "total_words",
        "cut.score",
    )


def select_top_collocations(scored: DataFrame, k: int) -> DataFrame:
    """Return each language's top `k` phrases with their `rank`, by descending score and count, then phrase byte order."""
    for n_buckets in RANKING_SHARES:
        window = Window.partitionBy("lang", pmod(xxhash64("phrase"), lit(n_buckets)))
        rank = row_number().over(window.orderBy(desc("score"), desc("count"), "phrase"))
        scored = scored.withColumn("rank", rank).filter(col("rank") <= k)
    return scored


def _phrase_join_key(phrase: Column) -> Column:
    """Build a join key from a phrase and its language. Phrases never contain the newline delimiter."""
    return concat(phrase, lit("\n"), "lang")


def _first_words(count_expr: str) -> Column:
    return expr(f"substring_index(phrase, ' ', {count_expr})")


def _last_words(count_expr: str) -> Column:
    return _first_words(f"-({count_expr})")
