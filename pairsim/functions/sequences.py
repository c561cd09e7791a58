"""Truncate and pad token id sequences to a model's fixed input length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsim.functions.columns import ColumnOrName

NUM_SPECIAL_TOKENS = 2


def max_content_length(max_length: int) -> int:
    """Return the maximum number of tokens that fit between the start and end tokens."""
    if max_length < NUM_SPECIAL_TOKENS:
        raise ValueError(
            f"max_length {max_length} leaves no room for the start and end tokens"
        )
    return max_length - NUM_SPECIAL_TOKENS


def add_special_tokens(
    token_ids: ColumnOrName, max_length: int, cls_id: int, sep_id: int
) -> Column:
    """Add start and end tokens, truncating the ids on the right so that the result fits in `max_length`."""
    content_ids = F.slice(token_ids, 1, max_content_length(max_length))
    return F.concat(F.array(F.lit(cls_id)), content_ids, F.array(F.lit(sep_id)))


def pad_token_ids(token_ids: ColumnOrName, max_length: int, pad_id: int) -> Column:
    return F.concat(
        token_ids, F.array_repeat(F.lit(pad_id), max_length - F.array_size(token_ids))
    )


def attention_mask(token_ids: ColumnOrName, max_length: int) -> Column:
    """Build the attention mask from unpadded token ids: 1 for each token, then 0 for each padding position."""
    length = F.array_size(token_ids)
    return F.concat(
        F.array_repeat(F.lit(1), length), F.array_repeat(F.lit(0), max_length - length)
    )
