"""Utilities for passing text to Python workers in size-bounded batches and converting batches to code point arrays."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsim.functions.columns import ColumnOrName, quote_column_names
from pairsim.operators.side_table import MaterializedTable

BATCH_BYTES = 2**21
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Repair invalid UTF-8 and replace nulls with empty strings, as every operator expects."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices, each with a total weight below `budget` plus the weight of its last item."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // budget
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. By default the JVM buffers up to 64 MB off-heap per task."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `BATCH_BYTES` of `text` plus one row."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            )
        )


def text_udf(
    function: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[ColumnOrName], Column]:
    """Build an Arrow UDF from a function that maps a batch of texts to one value per text.

    Batches hold at most `batch_bytes` plus one text, so working memory does not depend on Arrow's settings.
    Each worker deserializes `function` once, so a captured model reuses its lookup tables and caches across tasks.
    """
    spark = SparkSession.active()
    limit_arrow_batch_bytes(spark)
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(function)})

    @F.arrow_udf(return_type)
    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "function" not in broadcast.value:
            broadcast.value["function"] = cloudpickle.loads(broadcast.value["packed"])
        for texts in batches:
            for chunk in slice_by_weight(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                yield broadcast.value["function"](texts[chunk])

    return lambda text: apply_in_batches(sanitize_text(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_utf8_bytes(texts: pa.StringArray) -> pa.Buffer:
    """Concatenate the UTF-8 bytes of all texts into one buffer."""
    text_list = pa.LargeListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(text_list, pa.scalar("", texts.type))[0].as_buffer()


def to_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and each text's offset into that array."""
    code_points = np.frombuffer(
        str(concat_utf8_bytes(texts), "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


class CharacterClassifier:
    """Applies `classify` to arrays of code points through a cached lookup table. Class ids must be below 255."""

    UNSEEN = 255

    def __init__(self, classify: Callable[[str], int]):
        self.classify = classify
        self.table = np.empty(0, np.uint8)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if (n_missing := int(code_points.max(initial=0)) + 1 - len(self.table)) > 0:
            self.table = np.pad(self.table, (0, n_missing), constant_values=self.UNSEEN)
        classes = self.table[code_points]
        unseen = np.unique(code_points[classes == self.UNSEEN])
        if not len(unseen):
            return classes
        self.table[unseen] = [self.classify(chr(code_point)) for code_point in unseen]
        return self.table[code_points]


SPACE, LOWER, UPPER, DIGIT, MARK = range(5)


def letter_class(character: str) -> int:
    """Classify a character as `SPACE`, `DIGIT`, `UPPER`, `LOWER` (other letters and accents) or `MARK` (anything else)."""
    if character.isspace():
        return SPACE
    if character.isdecimal():
        return DIGIT
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return MARK


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_docs` on `doc_id`. The join is null-safe, and ids need not be unique."""
    excluded_ids = MaterializedTable(
        excluded_docs.select(F.struct("doc_id").alias("doc_id")), "unwanted"
    )
    row = F.struct(*quote_column_names(docs.columns)).alias("row")
    keyed_docs = docs.select(
        F.struct("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash"), row
    )
    return excluded_ids.join_sparsely(
        keyed_docs, ["doc_id"], "anti", spread_by=["text_hash"]
    ).select("row.*")
