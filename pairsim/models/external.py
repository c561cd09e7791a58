"""Batch inference with an externally trained model, such as a pretrained transformer exported to ONNX."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pairsim.defaults import BATCH_SIZE, MAX_LENGTH, SEP, TEXT_COLUMNS
from pairsim.functions.sequences import (
    attention_mask,
    add_special_tokens,
    pad_token_ids,
)
from pairsim.operators.pairs import is_complete
from pairsim.operators.tokenizers import Tokenizer

# Maps `input_ids` and `attention_mask`, both of shape [batch, max_length], to one score per row.
PredictFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BatchScorer:
    """Scores padded mini-batches with any model. `load` is called once in each Python worker."""

    load: Callable[[], PredictFn]
    tokenizer: Tokenizer
    batch_size: int = BATCH_SIZE
    max_length: int = MAX_LENGTH

    def transform(self, dataset: DataFrame) -> DataFrame:
        special_tokens = self.tokenizer.special
        shapes = [[self.max_length]] * 2
        predict = predict_batch_udf(
            self.load,
            return_type=DoubleType(),
            batch_size=self.batch_size,
            input_tensor_shapes=shapes,
        )
        score = predict(
            pad_token_ids("_ids", self.max_length, special_tokens.pad),
            attention_mask("_ids", self.max_length),
        )
        return (
            self.tokenizer.with_tokens(
                dataset, {"_ids": F.concat_ws(SEP, *TEXT_COLUMNS)}
            )
            .withColumn(
                "_ids",
                add_special_tokens(
                    "_ids", self.max_length, special_tokens.cls, special_tokens.sep
                ),
            )
            .withColumn("prediction", F.when(is_complete(), score))
            .drop("_ids")
        )


def make_onnx_loader(path: str) -> Callable[[], PredictFn]:
    """Create a `BatchScorer` loader for a single-output ONNX regressor. Requires the optional `onnxruntime` package.

    Workers open `path` themselves: put the file on a shared mount, or ship it with `spark-submit --files`.
    """

    def load() -> PredictFn:
        try:
            import onnxruntime
        except ImportError as error:
            raise ImportError(
                "an ONNX model needs the 'onnxruntime' package on every executor"
            ) from error
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(path, options)
        input_names = [model_input.name for model_input in session.get_inputs()]

        def predict(input_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(mask),
            }
            logits = session.run(
                None, {name: inputs[name].astype(np.int64) for name in input_names}
            )[0]
            return logits.reshape(len(input_ids)).astype(np.float64)

        return predict

    return load
