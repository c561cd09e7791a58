"""Input table schemas and reader. Each table is a file or a folder of files at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from pairsim.session import cores
from pairsim.sources import files

SCHEMAS = {
    "sentence_pairs": "pair_no BIGINT, id STRING, split STRING, source STRING, sentence_1 STRING, "
    "sentence_2 STRING, label DOUBLE, added_at TIMESTAMP",
    "csv_lines": "line_no BIGINT, file_name STRING, kind STRING, line STRING",
    "submission_template": "slot_no BIGINT, id STRING, target DOUBLE",
    "wordpieces": "token_id BIGINT, token STRING, embedding ARRAY<FLOAT>",
    "synonyms": "word STRING, synonym STRING",
    "translations": "translation_no BIGINT, from_lang STRING, to_lang STRING, text STRING, "
    "translation STRING",
    "sentence_states": "state_no BIGINT, sentence STRING, attention_mask ARRAY<INT>, "
    "hidden ARRAY<ARRAY<FLOAT>>",
    "model_predictions": "prediction_no BIGINT, model STRING, pair_no BIGINT, prediction FLOAT, "
    "scored_at TIMESTAMP",
    "model_cards": "model STRING, n_params BIGINT, weight DOUBLE",
    "training_runs": "run_id BIGINT, model_name STRING, batch_size INT, max_epoch INT, shuffle BOOLEAN, "
    "learning_rate DOUBLE",
    "step_outputs": "step_no BIGINT, run_id BIGINT, stage STRING, epoch INT, logits ARRAY<FLOAT>, "
    "targets ARRAY<FLOAT>, logged_at TIMESTAMP",
}

ROW_GROUP_BYTES = 128 * 2**20


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    as_stored: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema from the files if `as_stored` is set.

    Set `spread` before expensive per-row work to repartition a table with fewer files and row groups than cores
    across all cores. Larger tables already have enough parallelism and are not shuffled.
    """
    path = f"{data_dir}/{name}.parquet"
    df = (spark.read if as_stored else spark.read.schema(SCHEMAS[name])).parquet(path)
    if spread:
        n_files, n_bytes = files.get_file_count_and_size(spark, path)
        if max(n_files, n_bytes / ROW_GROUP_BYTES) < cores(spark):
            return df.repartition(cores(spark), df.columns[0])
    return df
