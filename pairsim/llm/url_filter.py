"""Point-in-time filtering of crawled pages against the blocklist and allowlist in effect at fetch time.

Each list is a timestamped change log of rules. A rule is a domain, which covers its subdomains, optionally followed
by whole path segments: `example.org` or `example.org/forum/spam`. Rules and URLs are normalized before matching:
lowercased, with percent escapes decoded and the segments `.` and `..` resolved, as a server would read them.

The as-of join is implemented as an equi-join on hierarchical time buckets. Each level's buckets are 64 times as wide
as those of the level below, and an interval is assigned to the one or two buckets it overlaps on the lowest level
whose buckets are wider than it. A rule's intervals do not overlap, so a bucket holds at most 66 of them, however
often the rule changed. Each capture probes the bucket containing its fetch time on each level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsim.operators.side_table import MaterializedTable
from pairsim.operators.sieve import BloomFilter

# In ascending order of precedence, to break ties between changes to a rule at the same timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#\s]*)(?::[0-9]*)?([^?#\s]*)"

LEVEL_BITS = 6
MAX_LEVEL = 10


def _split_url_component(url_col: str, group: int, separator: str) -> Column:
    """Extract the normalized host labels or path segments. A percent sign outside a valid escape stays literal."""
    component = F.regexp_extract(
        F.translate(F.make_valid_utf8(url_col), "\\", "/"), URL_PATTERN, group
    )
    escaped = F.replace(
        F.regexp_replace(component, "%(?![0-9A-Fa-f]{2})", "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    return F.array_remove(F.split(F.lower(F.url_decode(escaped)), separator), "")


def _resolve_dot_segments(segments: Column, depth: Column) -> Column:
    """Resolve `..` segments and return at least the first `depth` segments of the resulting path."""

    def apply_segment(path: Column, segment: Column) -> Column:
        size = F.when(
            segment == "..", F.greatest(path["size"] - 1, F.lit(0))
        ).otherwise(path["size"] + 1)
        head = F.slice(F.array_append(path["head"], segment), 1, F.least(size, depth))
        return F.struct(size.alias("size"), head.alias("head"))

    root = F.struct(
        F.lit(0).alias("size"), F.array().cast("array<string>").alias("head")
    )
    return F.when(
        F.array_contains(segments, ".."),
        F.aggregate(segments, root, apply_segment)["head"],
    ).otherwise(segments)


def _with_labels_and_segments(
    df: DataFrame, url_col: str, max_segments: int | None = None
) -> DataFrame:
    parts = {
        "labels": _split_url_component(url_col, 1, r"\."),
        "segments": F.array_remove(_split_url_component(url_col, 2, "/"), "."),
    }
    depth = F.size("segments") if max_segments is None else F.lit(max_segments)
    return df.withColumns(parts).withColumn(
        "segments", _resolve_dot_segments(F.col("segments"), depth)
    )


def _rule_key() -> Column:
    """Build the join key from the last `n_labels` host labels and the first `n_segments` path segments."""
    domain = F.array_join(F.slice("labels", -F.col("n_labels"), F.col("n_labels")), ".")
    return F.concat_ws("/", domain, F.slice("segments", 1, F.col("n_segments")))


def _time_bucket(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("level") * LEVEL_BITS)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log (`rule`, `action`, `effective_at`) into validity intervals for block and allow rules.

    Returns `rule`, its `n_labels` and `n_segments`, `action`, `valid_from` and the exclusive `valid_to`, which is
    null for current entries. Rules and actions are case-insensitive. Changes with a null, no domain or an unknown
    action are dropped, and duplicates count once. At equal timestamps, the precedence is block, allow, then remove.
    """
    key_cols = ["rule", "n_labels", "n_segments"]
    precedence = (
        F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
        .cast("int")
        .alias("strength")
    )
    raw_changes = entries.select(
        "rule", precedence, F.col("effective_at").cast("timestamp").alias("valid_from")
    )
    changes = (
        _with_labels_and_segments(raw_changes, "rule")
        .withColumns({"n_labels": F.size("labels"), "n_segments": F.size("segments")})
        .filter(
            (F.col("n_labels") > 0)
            & (F.col("strength") > 0)
            & F.isnotnull("valid_from")
        )
        .withColumn("rule", _rule_key())
        .groupBy(*key_cols, "valid_from")
        .agg(F.element_at(F.lit(list(ACTIONS)), F.max("strength")).alias("action"))
        .withColumn("day", F.floor(F.unix_seconds("valid_from") / 86_400))
    )
    # Partition by day so no window holds a rule's full history. A marker row at the next change closes each day.
    next_change = F.lead("first").over(Window.partitionBy(*key_cols).orderBy("day"))
    days = changes.groupBy(*key_cols, "day").agg(F.min("valid_from").alias("first"))
    markers = days.select(*key_cols, "day", next_change.alias("valid_from")).filter(
        F.isnotnull("valid_from")
    )
    return (
        changes.unionByName(markers, allowMissingColumns=True)
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy(*key_cols, "day").orderBy("valid_from")
            ),
        )
        .filter(F.col("action") != "remove")
        .select(*key_cols, "action", "valid_from", "valid_to")
    )


def _explode_time_buckets(intervals: DataFrame) -> DataFrame:
    first = F.unix_micros("valid_from")
    last = (
        F.coalesce(F.unix_micros("valid_to"), F.lit(2 ** (MAX_LEVEL * LEVEL_BITS))) - 1
    )
    level = F.least(
        F.ceil(F.length(F.bin(last - first)) / LEVEL_BITS), F.lit(MAX_LEVEL)
    ).cast("int")
    return intervals.withColumn("level", level).withColumn(
        "cell", F.explode(F.sequence(_time_bucket(first), _time_bucket(last)))
    )


def _explode_candidate_rules(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return one row per rule key that could match the URL, up to the depth of the deepest listed rule."""
    return (
        _with_labels_and_segments(captures, "url", max_segments)
        .filter(F.size("labels") > 0)
        .withColumn(
            "n_labels",
            F.explode(
                F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
            ),
        )
        .withColumn(
            "n_segments",
            F.explode(
                F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_segments)))
            ),
        )
        .select(*captures.columns, _rule_key().alias("rule"))
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture (`page_id`, `url`, `fetched_at`) against the rules that were active at its fetch time.

    `entries` is the change log that `build_validity_intervals` takes. The most specific active rule applies:
    longest domain first, then longest path. Returns the three columns, `blocked`, and the matched `rule` with
    its `action`, `valid_from` and `valid_to`, which are null if no rule matches.

    A capture matches nothing and is not blocked if it has no host or fetch time, or if the list is empty.
    Captures are deduplicated, a null id is treated like any other id, and other columns are ignored. Scheme, user,
    port, query and fragment do not affect matching.
    """
    capture_cols = ["page_id", "url", "fetched_at"]
    captures = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp"))
    intervals = MaterializedTable(
        _explode_time_buckets(build_validity_intervals(entries)), "intervals"
    )
    max_labels, max_segments, levels = intervals.rows.agg(
        F.max("n_labels"), F.max("n_segments"), F.collect_set("level")
    ).first()

    candidates = _explode_candidate_rules(
        captures.filter(F.isnotnull("fetched_at")), max_labels or 1, max_segments or 0
    )
    probes = (
        BloomFilter(intervals.rows, "rule", intervals.n_rows)
        .mark(candidates, "rule", "may_match")
        .filter("may_match")
        .withColumn("level", F.explode(F.lit(levels or [MAX_LEVEL])))
        .withColumn("cell", _time_bucket(F.unix_micros("fetched_at")))
    )
    fetched_at = F.col("fetched_at")
    active_matches = (
        intervals.join_to(probes, ["rule", "level", "cell"], spread_by=capture_cols)
        .filter(
            (F.col("valid_from") <= fetched_at)
            & (F.isnull("valid_to") | (fetched_at < F.col("valid_to")))
        )
        .select(
            *capture_cols,
            F.struct(
                "n_labels", "n_segments", "rule", "action", "valid_from", "valid_to"
            ).alias("entry"),
        )
    )
    best_matches = (
        active_matches.unionByName(captures, allowMissingColumns=True)
        .groupBy(capture_cols)
        .agg(F.max("entry").alias("entry"))
    )
    blocked = F.col("entry.action").eqNullSafe("block").alias("blocked")
    return best_matches.select(
        *capture_cols,
        blocked,
        "entry.rule",
        "entry.action",
        "entry.valid_from",
        "entry.valid_to",
    )
