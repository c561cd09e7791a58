"""Jobs that write tokenized examples and training batches."""

from pyspark.sql import DataFrame

from pairsim.defaults import BATCH_SIZE, MAX_LENGTH, SEED
from pairsim.guards import require_columns
from pairsim.operators.batching import build_training_batches
from pairsim.operators.examples import prepare_examples
from pairsim.operators.ordering import with_row_index
from pairsim.operators.pairs import complete, is_complete, usable
from pairsim.operators.tokenizers import Tokenizer
from pairsim.sources.pair_files import REQUIRED_COLUMNS
from pairsim.sources.sinks import write_table


def store_examples(
    pairs: DataFrame, tokenizer: Tokenizer, out_dir: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize the pairs once for all epochs, then write and return `out_dir/examples`, partitioned by split.

    Pairs with a null sentence go to `out_dir/quarantine`. Input without a label column is treated as unlabelled.
    """
    require_columns(pairs, ["pair_no", "split", *REQUIRED_COLUMNS])
    write_table(pairs.filter(~is_complete()), f"{out_dir}/quarantine")
    indexed_pairs = with_row_index(complete(pairs), "pair_no", by=["split"])
    examples = prepare_examples(
        indexed_pairs, tokenizer, max_length, sorted_by=["split"]
    )
    columns = [
        "pair_no",
        "split",
        "row_idx",
        "input_ids",
        "attention_mask",
        "truncated",
        "targets",
    ]
    return write_table(
        examples.select(columns), f"{out_dir}/examples", partition_by=["split"]
    )


def store_training_batches(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    out_dir: str,
    batch_size: int = BATCH_SIZE,
    epochs: int = 1,
    shuffle: bool = True,
    seed: int = SEED,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Write the usable train pairs as stacked mini-batches to `out_dir/batches`, partitioned by epoch."""
    batches = build_training_batches(
        usable(pairs, "train"), tokenizer, batch_size, epochs, shuffle, seed, max_length
    )
    return write_table(batches, f"{out_dir}/batches", partition_by=["epoch"])
