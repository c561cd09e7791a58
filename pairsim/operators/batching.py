"""Shuffle rows, group them into mini-batches, and flatten batches back to rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.defaults import BATCH_SIZE, MAX_LENGTH, SEED
from pairsim.functions.draws import Draws
from pairsim.functions.numbers import div
from pairsim.functions.sequences import pad_token_ids
from pairsim.guards import require_positive
from pairsim.operators.examples import encode_pairs
from pairsim.operators.ordering import (
    BlockOrder,
    hash_order,
    with_row_index,
    with_running_totals,
)
from pairsim.operators.pairs import valid_label
from pairsim.operators.selection import replicate_rows
from pairsim.operators.tokenizers import Tokenizer


def shuffle_rows(
    df: DataFrame,
    epochs: Iterable[int] = (0,),
    seed: int = SEED,
    key: Sequence[str] = ("pair_no",),
) -> DataFrame:
    """Replicate each row per `epoch` and add its `row_idx` in that epoch's uniformly random permutation.

    A permutation depends only on the seed, the epoch and the key values.
    """
    sort_key = Draws(seed, key).number("shuffle", "epoch")
    return with_row_index(
        replicate_rows(df, "epoch", epochs),
        hash_order(df.sparkSession, sort_key, key),
        by=["epoch"],
    )


def make_batches(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add `batch_id` and `batch_pos`, derived from `row_idx`. The last batch may be partial."""
    require_positive(batch_size=batch_size)
    return df.withColumns(
        {
            "batch_id": div("row_idx", batch_size),
            "batch_pos": (F.col("row_idx") % batch_size).cast("int"),
        }
    )


def ordered_batches(pairs: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch each split in file order, and add the size of each row's batch as `batch_rows`."""
    batched = make_batches(
        with_row_index(pairs, "pair_no", by=["split"], total="split_rows"), batch_size
    )
    remaining = F.col("split_rows") - F.col("batch_id") * batch_size
    return batched.withColumn(
        "batch_rows", F.least(remaining, F.lit(batch_size)).cast("int")
    ).drop("split_rows")


def collate(
    batched: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per batch, with an array in batch order for each `name: source column` in `columns`."""
    rows = F.sort_array(F.collect_list(F.struct("batch_pos", *columns.values())))
    batches = batched.groupBy(*by, "batch_id").agg(rows.alias("rows"))
    return batches.select(
        *by,
        "batch_id",
        F.array_size("rows").alias("n"),
        *[F.col("rows")[source].alias(name) for name, source in columns.items()],
    )


def unbatch(
    batches: DataFrame,
    columns: Mapping[str, str],
    order: BlockOrder | str,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Explode each `name: array column` in `columns` to one row per element, with its `row_idx` in the group.

    The first array determines a batch's size, and any batch may be partial.
    """
    (first_name, first_array), *other_columns = columns.items()
    with_offsets = with_running_totals(
        batches, {"row_idx": F.array_size(first_array)}, order, by, total
    )
    rows = with_offsets.select(
        "*", F.posexplode(first_array).alias("_place", first_name)
    )
    values = {name: F.get(source, F.col("_place")) for name, source in other_columns}
    row_idx = F.col("row_idx") + F.col("_place")
    return rows.withColumns({**values, "row_idx": row_idx}).drop(
        "_place", *columns.values()
    )


def _encode(pairs: DataFrame, tokenizer: Tokenizer, max_length: int) -> DataFrame:
    target = valid_label().cast("float").alias("target")
    return encode_pairs(pairs, tokenizer, max_length).select(
        "pair_no", "split", "input_ids", target
    )


def _collate_and_pad(
    rows: DataFrame, by: str, pad_id: int, batch_size: int, max_length: int
) -> DataFrame:
    """Collate and pad indexed examples. Padding makes up most of a batch, so it is added after the last shuffle."""
    columns = {"pair_nos": "pair_no", "input_ids": "input_ids", "targets": "target"}
    batches = collate(make_batches(rows, batch_size), columns, by=[by])
    return batches.withColumn(
        "input_ids",
        F.transform("input_ids", lambda ids: pad_token_ids(ids, max_length, pad_id)),
    )


def build_evaluation_batches(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    batch_size: int = BATCH_SIZE,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Collate complete pairs into padded batches per split, in file order. The predict split has null targets."""
    rows = with_row_index(
        _encode(pairs, tokenizer, max_length), "pair_no", by=["split"]
    )
    batches = _collate_and_pad(
        rows, "split", tokenizer.special.pad, batch_size, max_length
    )
    return batches.withColumn(
        "targets", F.when(F.col("split") != "predict", F.col("targets"))
    )


def build_training_batches(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    batch_size: int = BATCH_SIZE,
    epochs: int = 1,
    shuffle: bool = True,
    seed: int = SEED,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Collate complete pairs into padded batches per epoch. Pairs are tokenized once for all epochs."""
    require_positive(epochs=epochs)
    examples = _encode(pairs, tokenizer, max_length).drop("split")
    if shuffle:
        rows = shuffle_rows(examples, range(epochs), seed)
    else:
        rows = replicate_rows(
            with_row_index(examples, "pair_no"), "epoch", range(epochs)
        )
    return _collate_and_pad(
        rows, "epoch", tokenizer.special.pad, batch_size, max_length
    )
