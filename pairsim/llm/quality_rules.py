"""Rule-based quality filtering with risk-controlled cutoffs (Learn then Test, Angelopoulos et al., 2021).

Each rule computes a ratio from 0 to 1, where higher is worse, and rejects documents above a cutoff. Cutoffs are
calibrated per stratum on held-out labels. A cutoff is valid only if an exact binomial test shows that its false
rejection rate is low. The false rejection budget is split across rules, and the significance level across all rules
and strata (Bonferroni). A rule's cutoffs are nested, so fixed-sequence testing needs no further correction.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsim.llm.texts import sanitize_text
from pairsim.operators.side_table import MaterializedTable
from pairsim.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5

# Thresholds for the fixed rules, which apply to every stratum.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Calibrated rules: name -> (numerator column, denominator column).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CUTOFF_STEPS = 1000


@dataclass(frozen=True)
class RiskBound:
    """With probability `confidence`, the calibrated rules reject at most a `false_rejection` fraction of the good
    documents that pass the fixed rules in each stratum."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(f"both settings must lie between 0 and 1: {self}")


def _count_repeated_words(words: Column, ngram_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by comparing words."""

    def filter_duplicates(items: Column, key) -> Column:
        """Return the items of a sorted array that have the same key as an adjacent item."""
        return F.filter(
            items,
            lambda item, i: key(item).isin(
                key(F.get(items, i - 1)), key(F.get(items, i + 1))
            ),
        )

    def add_coverage(acc: Column, start: Column) -> Column:
        """Add the words not covered by the previous n-gram. Start positions must be in ascending order."""
        n_added = F.least(start - acc["start"], F.lit(REPEAT_NGRAM_SIZE))
        return F.struct((acc["words"] + n_added).alias("words"), start.alias("start"))

    sorted_keys = F.sort_array(
        F.transform(
            ngram_hashes, lambda hashed, i: F.shiftleft(hashed.cast("long"), 32) + i
        )
    )
    candidates = _let(
        sorted_keys,
        lambda keys: filter_duplicates(keys, lambda key: F.shiftright(key, 32)),
    )
    starts = F.transform(
        candidates, lambda key: key.bitwiseAND(2**31 - 1).cast("int") + 1
    )
    ngrams = F.transform(
        starts,
        lambda pos: F.struct(
            F.slice(words, pos, REPEAT_NGRAM_SIZE).alias("words"), pos.alias("at")
        ),
    )
    repeated = _let(
        F.sort_array(ngrams),
        lambda ordered: filter_duplicates(ordered, lambda ngram: ngram["words"]),
    )
    initial = F.struct(
        F.lit(0).alias("words"), F.lit(-REPEAT_NGRAM_SIZE).alias("start")
    )
    return F.aggregate(F.sort_array(repeated["at"]), initial, add_coverage)["words"]


def _let(value: Column, body) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def compute_quality_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute the rule metrics, returning `doc_id`, `stratum`, the counts and `base_failed` for each input row.

    Words are delimited by ASCII whitespace. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate
    an earlier line. `n_repeat_words` counts the words covered by a 5-gram that occurs more than once.
    """
    text = F.col("text")
    n_ngrams = F.size("words") - REPEAT_NGRAM_SIZE + 1
    starts = F.slice(
        F.sequence(F.lit(1), F.greatest(n_ngrams, F.lit(1))),
        1,
        F.greatest(n_ngrams, F.lit(0)),
    )
    tokenized = (
        docs.select(
            "doc_id", F.col(stratum_col).alias("stratum"), sanitize_text().alias("text")
        )
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
    )
    ngram_hashes = F.transform(
        starts, lambda pos: F.hash(F.slice("words", pos, REPEAT_NGRAM_SIZE))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), ngram_hashes),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    metrics = tokenized.select(
        "doc_id",
        "stratum",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _min_passing_step(rule: str) -> Column:
    """Return the smallest cutoff at which the document passes `rule`, in units of 1 / `CUTOFF_STEPS`."""
    numerator, denominator = RULES[rule]
    return F.ceil(CUTOFF_STEPS * F.col(numerator) / F.greatest(denominator, F.lit(1)))


def tolerated_failures(tests: DataFrame, rate: float) -> DataFrame:
    """For each (`key`, `n`, `level`) row, find the largest `tolerated` with P(Binomial(n, rate) <= tolerated) <= level.

    Rows are dropped if even zero failures would not be significant. The CDF is summed using the ratios of consecutive
    terms. The truncated tails, over 12 standard deviations from the mean, have a total mass below 1e-30.
    """
    n, k = F.col("n"), F.col("k")
    margin = 12 * F.sqrt(n * rate) + 60
    min_k = F.greatest(F.floor(n * rate - margin), F.lit(0))
    max_k = F.least(F.ceil(n * rate + margin), n)
    key_window = Window.partitionBy("key")
    running_window = Window.partitionBy("key").orderBy("k")
    log_ratio = F.when(k > 0, F.log((n - k + 1) / k * rate / (1 - rate))).otherwise(0.0)
    return (
        tests.withColumn("k", F.explode(F.sequence(min_k, max_k)))
        .withColumn("log_term", F.sum(log_ratio).over(running_window))
        .withColumn(
            "term", F.exp(F.col("log_term") - F.max("log_term").over(key_window))
        )
        .withColumn(
            "p_value",
            F.sum("term").over(running_window) / F.sum("term").over(key_window),
        )
        .filter(F.col("p_value") <= F.col("level"))
        .groupBy("key")
        .agg(F.max("k").alias("tolerated"))
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: RiskBound = RiskBound()
) -> DataFrame:
    """Select a `cutoff` per `stratum` and `rule` using all `labels` (`doc_id`, `quality` 0 or 1).

    Picks the valid cutoff with the highest gain (bad documents rejected minus good documents rejected), placed
    midway to the next labelled document. A rule is omitted for a stratum if no valid cutoff has a positive gain.
    Also returns `n_good`, `good_rejected`, `bad_rejected` and the number of failures `tolerated` by the test.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
    )
    steps = F.create_map(
        *[col for rule in RULES for col in (F.lit(rule), _min_passing_step(rule))]
    )
    holdout = (
        metrics.filter(~F.col("base_failed")).join(valid_labels, "doc_id").distinct()
    )
    histogram = materialize(
        holdout.select(
            F.struct("stratum").alias("key"),
            "good",
            F.explode(steps).alias("rule", "step"),
        )
        .groupBy("key", "rule", "step")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")),
        "histogram",
    )
    strata = (
        histogram.filter(F.col("rule") == next(iter(RULES)))
        .groupBy("key")
        .agg(F.sum("good").alias("n"))
    )
    alpha = (1 - risk.confidence) / (len(RULES) * max(strata.count(), 1))
    failure_limits = tolerated_failures(
        strata.withColumn("level", F.lit(alpha)), risk.false_rejection / len(RULES)
    )

    step_window = Window.partitionBy("key", "rule").orderBy("step")
    following_window = step_window.rowsBetween(1, Window.unboundedFollowing)
    midpoint = F.floor((F.col("step") + F.lead("step").over(step_window) - 1) / 2)
    candidates = histogram.select(
        "key",
        "rule",
        (midpoint / CUTOFF_STEPS).alias("cutoff"),
        F.sum("good").over(Window.partitionBy("key", "rule")).alias("n_good"),
        F.sum("good").over(following_window).alias("good_rejected"),
        F.sum("bad").over(following_window).alias("bad_rejected"),
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    cutoff_stats = F.struct(
        "cutoff", "n_good", "good_rejected", "bad_rejected", "tolerated"
    )
    return (
        candidates.join(failure_limits, "key")
        .filter((F.col("good_rejected") <= F.col("tolerated")) & (gain > 0))
        .groupBy("key", "rule")
        .agg(F.max_by(cutoff_stats, F.struct(gain, "cutoff")).alias("chosen"))
        .select("key.stratum", "rule", "chosen.*")
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `failed_rules` (the calibrated rules whose cutoff the document exceeds) and the `kept` flag."""
    join_key = F.struct("stratum").alias("key")
    cutoff_cols = [
        F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(rule)
        for rule in RULES
    ]
    cutoffs_by_stratum = MaterializedTable(
        cutoffs.groupBy(join_key).agg(*cutoff_cols), "cutoffs"
    )
    violations = [
        F.when(_min_passing_step(rule) / CUTOFF_STEPS > F.col(rule), rule)
        for rule in RULES
    ]
    return (
        cutoffs_by_stratum.join_to(
            metrics.select("*", join_key), ["key"], "left", spread_by=["doc_id"]
        )
        .select(
            *metrics.columns,
            F.array_compact(F.array(*violations)).alias("failed_rules"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Calibrate the rules on `labels` and apply them to each row of `docs` (`doc_id`, `text`, `stratum_col`).

    Null and empty texts have no words and fail the fixed rules. Null is treated as its own stratum. Labels that are
    null or have no matching document are ignored. Calibration deduplicates rows and resolves conflicting labels as
    good. A document exactly at a cutoff passes, and ties between cutoffs go to the most permissive. A stratum with
    too few labels for the risk bound uses only the fixed rules. Other columns are ignored.
    """
    metrics = materialize(compute_quality_metrics(docs, stratum_col), "measures")
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, risk))
