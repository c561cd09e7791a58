"""Detect personal data (PII) using validated regex matches for structured formats and a trained tagger for the rest."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.llm.number_checks import (
    GROUPED_NUMBER_PATTERN,
    IP_PATTERN,
    is_card_number,
    is_ip,
)
from pairsim.llm.redaction import redact
from pairsim.llm.span_tagger import SpanTagger
from pairsim.llm.texts import text_udf

BASE_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, learned: BOOLEAN>>"
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)

EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost email spans. Anchoring the search on the @ avoids quadratic time on long runs of letters."""
    cursor = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, domain.end()


def _is_card(found: str) -> bool:
    """Return whether `found` is a valid card number of 16 to 19 digits. Shorter ones are left to the tagger."""
    return is_card_number(found, range(16, 20))


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the leftmost non-overlapping matches of each base kind that pass validation, ordered by kind and start."""
    spans = [("email", *span) for span in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, is_ip),
        ("card", GROUPED_NUMBER_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_all_spans(
    texts: pa.StringArray, tagger: SpanTagger
) -> list[list[tuple[str, int, int, bool]]]:
    spans = []
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for text, is_candidate, tagger_spans in zip(
        texts.to_pylist(), candidate_mask, tagger.find(texts)
    ):
        pattern_spans, covered = (
            find_pattern_spans(text) if is_candidate else []
        ), np.zeros(len(text), bool)
        for _, start, end in pattern_spans:
            covered[start:end] = True
        learned_spans = [
            (kind, start, end, True)
            for kind, start, end in tagger_spans
            if not covered[start:end].all()
        ]
        spans.append([(*span, False) for span in pattern_spans] + learned_spans)
    return spans


def with_personal_data(
    docs: DataFrame, tagger: SpanTagger, output_col: str = "spans"
) -> DataFrame:
    """Add a column of PII spans: `kind`, `start` and exclusive `end` in code points, and `learned` (from the tagger).

    All pattern matches come first, even if different kinds overlap, followed by tagger spans they do not fully cover.
    Null and empty texts have no spans. All rows and other columns are preserved, and `output_col` is overwritten.
    No shuffle is needed. Ties between equally likely tag sequences go to the lowest tags, compared from the end;
    the outside (no span) tag is the lowest. A worker needs about 26 bytes of memory per character of its longest text.
    """
    spans_udf = text_udf(
        lambda texts: pa.array(_find_all_spans(texts, tagger), SPANS_TYPE), SPANS_SCHEMA
    )
    return docs.withColumn(output_col, spans_udf("text"))


def redact_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Redact the spans that `with_personal_data` detects in `text`. Null texts and other columns are unchanged."""

    def redact_batch(texts: pa.StringArray) -> pa.StringArray:
        detections = zip(texts.to_pylist(), _find_all_spans(texts, tagger))
        return pa.array(
            [redact(text, [span[1:3] for span in spans]) for text, spans in detections],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), text_udf(redact_batch, "STRING")("text"))
    )
