"""Collocation mining: frequent phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.llm.phrase_counts import count_phrases
from pairsim.operators.selection import top_k
from pairsim.operators.side_table import MaterializedTable

MIN_COUNT = 100
MAX_WORDS = 5
TOP_K_PER_LANG = 2000

# Each language's phrases are first ranked within hash buckets, so the final task ranks only each bucket's top k.
NUM_BUCKETS = 256

PHRASE_KEY = ["lang", "phrase"]


def _first_words(count: Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _last_words(count: Column) -> Column:
    return _first_words(-count)


def association_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """Compute floor(1000 * a * n / (left * right)), using decimals because the products can overflow 64 bits."""
    a, n, left, right = (count.cast("decimal(19, 0)") for count in (a, n, left, right))
    return F.call_function("div", a * n * 1000, left * right)


def _drop_subsumed_phrases(candidates: DataFrame, covered_percent: int) -> DataFrame:
    """Drop candidates contained in a longer candidate that has at least `covered_percent` of their count.

    Counts never increase with length, so it is enough to check candidates that are one word longer.
    """
    sub_length = F.col("length") - 1
    subphrases = F.explode(
        F.array(_first_words(sub_length), _last_words(sub_length))
    ).alias("phrase")
    longer = candidates.filter(F.col("length") > 2).select("lang", subphrases, "a")
    joined = candidates.join(
        longer.groupBy(PHRASE_KEY).agg(F.max("a").alias("covered")), PHRASE_KEY, "left"
    )
    return joined.filter(
        F.isnull("covered") | (100 * F.col("covered") < covered_percent * F.col("a"))
    ).drop("covered")


def score_phrases(
    counts: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = 100
) -> DataFrame:
    """Score each phrase from `count_phrases` by its lowest-scoring split. Returns lang, phrase, a, l, r, n and score.

    `a` is the phrase count, `l` and `r` are the counts of the two sides of the split, and `n` is the language's total
    word count. Ties go to the first split. A phrase is dropped if a longer phrase containing it has at least
    `covered_percent` of its count.
    """
    totals = MaterializedTable(
        counts.filter("length = 1").groupBy("lang").agg(F.sum("count").alias("n")),
        "totals",
    )
    frequent = counts.filter(F.col("count") >= min_count)
    part_counts = MaterializedTable(
        frequent.select("lang", F.col("phrase").alias("part"), "count"), "parts"
    )
    splits = _drop_subsumed_phrases(
        frequent.filter("length > 1").withColumnRenamed("count", "a"), covered_percent
    )
    splits = splits.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    )
    for name, part in {
        "l": _first_words(F.col("k")),
        "r": _last_words(F.col("length") - F.col("k")),
    }.items():
        with_counts = part_counts.join_to(
            splits.withColumn("part", part), ["lang", "part"], spread_by=["phrase"]
        )
        splits = with_counts.withColumnRenamed("count", name)
    score = association_score(*map(F.col, "anlr")).alias("score")
    grouped = totals.join_to(splits, ["lang"], spread_by=["phrase"]).groupBy(
        *PHRASE_KEY, "a", "n"
    )
    min_scores = grouped.agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    return min_scores.select(*PHRASE_KEY, "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    per_lang: int = TOP_K_PER_LANG,
    covered_percent: int = 100,
) -> DataFrame:
    """Return the top `per_lang` collocations of each language in `docs` (`lang`, `text`), with a 1-based `rank`.

    See `count_phrases` for how words, nulls and duplicate rows are handled, and `score_phrases` for the other columns.
    Ties are broken by descending count, then by the phrase's bytes. The result is empty if no phrase is frequent.
    """
    scored = score_phrases(
        count_phrases(docs, min_count, max_words), min_count, covered_percent
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    bucket_top_k = top_k(
        scored.withColumn("lot", F.pmod(F.hash("phrase"), F.lit(NUM_BUCKETS))),
        ["lang", "lot"],
        order,
        per_lang,
    )
    ranked = top_k(bucket_top_k, ["lang"], order, per_lang)
    return ranked.select(
        "lang", F.col("place").cast("long").alias("rank"), *scored.columns[1:]
    )
