"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides hash every n-gram of `gram` words and keep the minimum of each window of `span - gram + 1` hashes as a
fingerprint. Two texts that share `span` consecutive words share a full window, and therefore a fingerprint.

Each matching fingerprint is then expanded to the few passages of `span` words around it. These are joined to the
benchmark on the passage text, so the result is exact: hashes only generate candidates. Item ids are joined last, so a
passage shared by many items costs no more to match than a unique one. An item too short for winnowing is hashed whole
into one fingerprint, which is computed for a document only at positions that match the item's first word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.llm.texts import sanitize_text, exclude_documents
from pairsim.operators.side_table import MaterializedTable
from pairsim.operators.sieve import BloomFilter
from pairsim.sources.scratch import materialize

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.translate(sanitize_text(), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()),
        F.lit(WORD_PATTERN),
        0,
    ).alias("words")


def _is_window_minimum(window_size: int) -> Column:
    """Check whether `fingerprint` is the rightmost minimum of any window of `window_size` hashes over `position`."""

    def is_preferred_to(offset: int) -> Column:
        other_hash = F.get("hashes", F.col("position") + offset)
        return (
            F.col("fingerprint") < other_hash
            if offset > 0
            else F.col("fingerprint") <= other_hash
        )

    def get_run_length(direction: int) -> Column:
        count = F.lit(window_size - 1)
        for distance in reversed(range(1, window_size)):
            count = F.when(is_preferred_to(direction * distance), count).otherwise(
                distance - 1
            )
        return count

    # Checking every window explicitly would make the generated code too large for the JVM to compile.
    return get_run_length(-1) + get_run_length(1) >= window_size - 1


def _winnow_fingerprints(texts: DataFrame, span: int, gram: int) -> DataFrame:
    """Explode to one row per `word` and `position`, with the n-gram's `fingerprint` if winnowing selects it.

    A text without words produces one row with nulls in these columns.
    """
    n_grams = F.size("words") - gram + 1
    starts = F.when(n_grams > 0, F.sequence(F.lit(1), n_grams))
    return (
        texts.withColumn(
            "hashes",
            F.transform(
                starts, lambda start: F.xxhash64(F.slice("words", start, gram))
            ),
        )
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("fingerprint", F.get("hashes", "position"))
        .withColumn(
            "fingerprint",
            F.when(_is_window_minimum(span - gram + 1), F.col("fingerprint")),
        )
    )


def _extract_passages(df: DataFrame) -> DataFrame:
    """Explode to one row per `passage` of `length` consecutive `words`, with its `offset` in the array."""
    offsets = df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    return offsets.withColumn(
        "passage",
        F.array_join(F.slice("words", F.col("offset") + 1, F.col("length")), " "),
    )


class _BenchmarkIndex:
    """An index of the distinct fingerprints and passages in the benchmark items."""

    def __init__(self, benchmark: DataFrame, span: int, gram: int):
        self.span, self.gram = span, gram
        items = benchmark.select("item_id", _extract_words()).withColumn(
            "length", F.least(F.size("words"), F.lit(span))
        )
        self.short = items.filter(F.col("length").between(1, span - 1))
        # Safe to collect: the result has fewer than `span` rows.
        self.short_counts = dict(self.short.groupBy("length").count().collect())
        winnowed = (
            _winnow_fingerprints(items, span, gram).select("fingerprint").dropna()
        )
        self.fingerprints = MaterializedTable(
            winnowed.union(self.short.select(F.xxhash64("words"))).distinct(),
            "fingerprints",
        )
        passages = _extract_passages(items.filter(F.col("length") > 0))
        self.passages = MaterializedTable(
            passages.select("passage", "item_id").distinct(), "passages"
        )

    def _with_short_fingerprints(self, df: DataFrame) -> DataFrame:
        """Add each fingerprint's passage `length`, plus extra rows at positions where a short item may start."""
        if not self.short_counts:
            return df.withColumn("length", F.lit(self.span))
        first_word_filter = BloomFilter(
            self.short, F.get("words", 0), sum(self.short_counts.values())
        )
        lengths = F.when(
            F.col("may_open"), F.lit([self.span, *self.short_counts])
        ).otherwise(F.lit([self.span]))
        passage_hash = F.xxhash64(
            F.slice("words", F.col("position") + 1, F.col("length"))
        )
        in_bounds = F.col("position") + F.col("length") <= F.col("n_words")
        return (
            first_word_filter.mark(df, "word", "may_open")
            .withColumn("length", F.explode_outer(lengths))
            .withColumn(
                "fingerprint",
                F.when(F.col("length") == self.span, F.col("fingerprint")).when(
                    in_bounds, passage_hash
                ),
            )
        )

    def probes(self, docs: DataFrame) -> DataFrame:
        """Return the fingerprints of `docs` that may be in the index, with the surrounding `words` and their `start`.

        Each text also keeps the row for its first word, so clean documents reach the output without a second scan.
        """
        texts = docs.select(
            "doc_id", F.xxhash64(sanitize_text()).alias("text_hash"), _extract_words()
        )
        texts = texts.withColumn("n_words", F.size("words").cast("long"))
        tokens = self._with_short_fingerprints(
            _winnow_fingerprints(texts, self.span, self.gram)
        )
        position = F.col("position")
        length = F.col("length")
        start = F.when(
            length == self.span, F.greatest(position - self.span + self.gram, F.lit(0))
        ).otherwise(position)
        is_first = F.zeroifnull("position") == 0
        bloom_filter = BloomFilter(
            self.fingerprints.rows, "fingerprint", self.fingerprints.n_rows
        )
        candidates = bloom_filter.mark(
            tokens.filter(F.isnotnull("fingerprint") | is_first),
            "fingerprint",
            "may_match",
        )
        # A lambda keeps this out of the generated per-word loop, which must stay small enough to be compiled.
        context = F.transform(
            F.sequence(start, position + length - 1), lambda pos: F.get("words", pos)
        )
        return candidates.filter(F.col("may_match") | is_first).select(
            *DOCUMENT_COLUMNS,
            "fingerprint",
            "length",
            start.alias("start"),
            F.when(F.col("may_match"), context).alias("words"),
        )

    def extend(self, probes: DataFrame) -> DataFrame:
        """Expand matching fingerprints to exact passage matches, with the matched word positions in `hit`."""
        salt_cols = ["doc_id", "start"]
        matched = self.fingerprints.join_to(
            probes.filter(F.isnotnull("words")), ["fingerprint"], "semi", salt_cols
        )
        hits = self.passages.join_to(
            _extract_passages(matched), ["passage"], "semi", salt_cols
        )
        start = F.col("start") + F.col("offset")
        return hits.select(
            *DOCUMENT_COLUMNS,
            "passage",
            F.sequence(start, start + F.col("length") - 1).alias("hit"),
        )


def _positions_to_spans(positions: Column) -> Column:
    """Merge ascending positions into contiguous spans with exclusive ends."""
    starts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 6
) -> DataFrame:
    """Find where `docs` (`doc_id`, `text`) share `span` consecutive words with `benchmark` (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Items shorter than `span` must
    match in full. Returns `doc_id`, `n_words`, `n_hit` (number of words in matched passages), `item_ids` (ascending)
    and `spans` (merged passages as zero-based word positions with exclusive ends). The texts are scanned once and
    never shuffled.

    Null and empty texts have no words and match nothing. The output has one row per distinct id and text, so
    duplicate rows count once, and a null `doc_id` is treated like any other. Items with a null id produce matches but
    are omitted from `item_ids`. Other columns are ignored. With an empty benchmark, every document is clean.
    """
    if not 0 < gram <= span:
        raise ValueError(f"gram must be from 1 to span ({span}), not {gram}")
    index = _BenchmarkIndex(benchmark, span, gram)
    probes = materialize(index.probes(docs), "probes")
    hits = index.extend(probes)
    matched_items = index.passages.join_to(
        hits.drop("hit").distinct(), ["passage"], spread_by=["doc_id"]
    )
    per_document = (
        hits.unionByName(matched_items, allowMissingColumns=True)
        .unionByName(probes.select(DOCUMENT_COLUMNS), allowMissingColumns=True)
        .groupBy(DOCUMENT_COLUMNS)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("hit")))).alias(
                "hit"
            ),
        )
    )
    n_hit = F.size("hit").cast("long").alias("n_hit")
    return per_document.select(
        "doc_id",
        "n_words",
        n_hit,
        "item_ids",
        _positions_to_spans(F.col("hit")).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 6
) -> DataFrame:
    """Drop all rows whose `doc_id` has a match in `find_contamination`, leaving the other rows unchanged."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, span, gram).filter(F.col("n_hit") > 0)
    )
