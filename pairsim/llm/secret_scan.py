"""Incremental secret scanning of file versions, deduplicated by content hash.

Each version's text is identified by its SHA-256 hash (`blob`). A ledger records the rule versions applied to each
blob and their findings. A run scans only the missing (blob, rule version) pairs, so neither unchanged nor duplicate
content is rescanned with unchanged rules. Findings are then joined back to every path that references the blob.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pairsim.functions.columns import quote_column_names
from pairsim.llm.redaction import redact
from pairsim.llm.texts import sanitize_text
from pairsim.operators.side_table import MaterializedTable
from pairsim.sources.commits import TableCommitLog
from pairsim.sources.scratch import materialize

FINDINGS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, kind: STRING, secret_start: INT, secret_end: INT, rule: STRING>>"
LEDGER_SCHEMA = f"blob BINARY, rules ARRAY<STRING>, findings {FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret, matched with Python's `re` in ASCII mode.

    Matches are leftmost and non-overlapping. `group` is the capture group containing the secret; secrets shorter
    than `min_length` are dropped. Texts are prefiltered with RE2, so a pattern that RE2 does not support needs an
    RE2-compatible `hint` that matches every text the pattern matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str | None = None

    @property
    def version(self) -> str:
        """A fingerprint of all fields, so that editing a rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> Iterator[tuple]:
        version = self.version
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield *match.span(), self.kind, *match.span(self.group), version


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, group=2, min_length=12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# A private key match spans BEGIN to END, regardless of indentation, quoting or escaping. The search for END stops at
# the next BEGIN to keep matching linear. An unterminated key extends over any following header lines and base64 runs
# that are long or end their line.
KEY_BEGIN, KEY_END = (
    rf"-----{edge} [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----" for edge in ("BEGIN", "END")
)
TERMINATED_KEY_PATTERN = rf"(?:[^-]++|(?!{KEY_BEGIN}|{KEY_END})-)*+{KEY_END}"
KEY_HEADER_PATTERN = r"(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+"
BASE64_CHAR_PATTERN = r"(?:[A-Za-z0-9+/=]|\\/)"
UNTERMINATED_KEY_PATTERN = rf"""(?:(?:\\[nrt]|[^A-Za-z0-9])*+(?:{KEY_HEADER_PATTERN}|{BASE64_CHAR_PATTERN}{{16,}}+|{BASE64_CHAR_PATTERN}++(?![^\r\n\\"'])))*+"""

# The second alternative consumes incomplete tokens without capturing them, so their characters are not rescanned.
JWT_PATTERN = r"\b(eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*+)|\beyJ[\w-]*+"

RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        f"{KEY_BEGIN}(?:{TERMINATED_KEY_PATTERN}|{UNTERMINATED_KEY_PATTERN})",
        hint=KEY_BEGIN,
    ),
    SecretRule("web_token", JWT_PATTERN, group=1, hint=r"\.eyJ"),
    SecretRule(
        "service_token",
        r"\b(?:gh[opsur]_|glpat-|xox[abps]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule(
        "url_password", r"://[^\x00-\x20/:@]+:([^\x00-\x20/@]+)@", group=1, min_length=3
    ),
)


def _content_hash() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("blob")


def _key_struct(keys: Sequence[str]) -> Column:
    return F.struct(*quote_column_names(keys)).alias("name")


def _build_scan_udf(rules: Sequence[SecretRule]):
    """Build a UDF that takes a text and the indices of the rules to apply, and returns the findings."""
    findings_type = to_arrow_type(DataType.fromDDL(FINDINGS_SCHEMA))

    @F.arrow_udf(FINDINGS_SCHEMA)
    def scan(texts: pa.Array, rule_indices: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        parent_rows = pc.list_parent_indices(rule_indices).to_numpy()
        flat_indices = rule_indices.flatten().to_numpy()
        for rule_idx in np.unique(flat_indices):
            rule = rules[rule_idx]
            rows = parent_rows[flat_indices == rule_idx]
            # Prefilter with RE2, which rejects non-matching texts much faster than Python's `re`.
            is_candidate = pc.match_substring_regex(
                texts.take(rows), rule.hint or rule.pattern
            )
            for row in rows[is_candidate.to_numpy(zero_copy_only=False)]:
                findings[row] += rule.find(texts[row].as_py())
        return pa.array(findings, findings_type)

    return scan


class SecretLedger:
    """Scan history stored in the directory `path`. Each run appends its results in one atomic commit.

    The `versions` input has a `text` column and identifying `keys` columns, such as a path and a revision. Null text
    is treated as empty. Null and duplicate keys are allowed: every input row produces one output row.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        self.commits = TableCommitLog(spark, path, LEDGER_SCHEMA)
        self.rules = tuple(rules)
        self.rule_versions = F.lit([rule.version for rule in self.rules]).cast(
            "array<string>"
        )

    def _work(self, content_hashes: DataFrame) -> DataFrame:
        """Return each blob's pending `rule_nos` and, if it has duplicates, the key hash of the row to scan (`holder`)."""
        missing = F.array_except(self.rule_versions, F.flatten(F.collect_set("rules")))
        rule_indices = F.transform(
            missing, lambda version: F.array_position(self.rule_versions, version) - 1
        )
        return (
            content_hashes.select("blob", F.xxhash64("name").alias("holder"))
            .unionByName(
                self.commits.read().select("blob", "rules"), allowMissingColumns=True
            )
            .groupBy("blob")
            .agg(
                F.count("holder").alias("copies"),
                F.min("holder").alias("holder"),
                rule_indices.alias("rule_nos"),
            )
            .where(F.col("copies") > 0)
            .select(
                "blob",
                F.when(F.col("copies") > 1, F.col("holder")).alias("holder"),
                "rule_nos",
            )
        )

    def _update(self, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run the scans missing from the ledger, and return the `name` and `blob` of every version.

        Most blobs need the same rules (all on the first run, none on later runs), so only the exceptions are joined.
        """
        content_hashes = materialize(
            versions.select(_key_struct(keys), _content_hash()), "addresses"
        )
        scan_plan = materialize(self._work(content_hashes), "work")
        needs_scan = F.size("rule_nos") > 0
        if scan_plan.where(needs_scan).isEmpty():
            return content_hashes
        most_common_rules = (
            scan_plan.groupBy("rule_nos")
            .count()
            .orderBy(F.desc("count"))
            .first()
            .rule_nos
        )
        default_rules = F.lit(most_common_rules).cast("array<bigint>")
        overrides = MaterializedTable(
            scan_plan.where(
                (F.col("rule_nos") != default_rules)
                | (needs_scan & F.isnotnull("holder"))
            ),
            "unusual",
        )
        texts = versions.select(
            _key_struct(keys), _content_hash(), sanitize_text().alias("text")
        )
        self.commits.append(
            overrides.join_sparsely(texts, ["blob"], "left", spread_by=["name"])
            .withColumn("rule_nos", F.coalesce("rule_nos", default_rules))
            .where(
                needs_scan
                & (F.isnull("holder") | (F.col("holder") == F.xxhash64("name")))
            )
            .select(
                "blob",
                F.transform(
                    "rule_nos", lambda rule_idx: self.rule_versions[rule_idx]
                ).alias("rules"),
                _build_scan_udf(self.rules)("text", "rule_nos").alias("findings"),
            )
        )
        return content_hashes

    def _findings(self) -> MaterializedTable:
        """Return the current rules' findings per blob, omitting blobs that have none."""
        exploded = self.commits.read().select(
            "blob", F.explode("findings").alias("finding")
        )
        current = exploded.where(
            F.array_contains(self.rule_versions, F.col("finding.rule"))
        )
        return MaterializedTable(
            current.groupBy("blob").agg(
                F.sort_array(F.collect_set("finding")).alias("findings")
            ),
            "found",
        )

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return `keys`, the hex-encoded `blob`, and `findings` sorted by start offset.

        Offsets are in code points and end-exclusive. Other columns are ignored. Findings of different rules may overlap.
        """
        content_hashes = self._update(versions, keys)
        joined = self._findings().join_to(
            content_hashes, ["blob"], "left", spread_by=["name"]
        )
        findings = F.coalesce("findings", F.array().cast(FINDINGS_SCHEMA)).alias(
            "findings"
        )
        return joined.select("name.*", F.lower(F.hex("blob")).alias("blob"), findings)

    def redact(
        self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Redact every secret in `text`. Null texts, texts without secrets and other columns are unchanged."""

        @F.arrow_udf("STRING")
        def redact_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
            return pa.array(
                [text and redact(text, zip(start, end)) for text, start, end in rows],
                pa.string(),
            )

        self._update(versions, keys)
        rows = versions.select(
            _content_hash(),
            _key_struct(keys),
            F.struct(*quote_column_names(versions.columns)).alias("row"),
        )
        joined = self._findings().join_sparsely(
            rows, ["blob"], "left", spread_by=["name"]
        )
        text_to_redact = F.when(F.isnotnull("findings"), sanitize_text("row.text"))
        text = F.coalesce(
            redact_spans(
                text_to_redact, "findings.secret_start", "findings.secret_end"
            ),
            "row.text",
        )
        return joined.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )
