"""Restore a batch of CSV files that was archived as a table of physical lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsim.sources import files
from pairsim.sources.csv_records import BYTE_ORDER_MARK
from pairsim.sources.scratch import create_scratch_folder

# `monotonically_increasing_id` stores the row number within a partition in its low 33 bits.
ROWS_PER_TASK = 2**33


def restore_files(
    lines_df: DataFrame, kinds: Sequence[str], folder: str | None = None
) -> dict[str, str]:
    """Write the archived files of the given kinds into a new folder, and return the folder of each kind.

    Each file becomes a `file_name=<name>/` partition with one part file per writing task, so a large file is not
    bottlenecked on a single task. `CsvFiles` reads such a partition as one logical file.
    """
    spark = lines_df.sparkSession
    folder = folder or f"{create_scratch_folder(spark, 'delivery')}/files"
    # Hadoop strips a leading byte-order mark (BOM) from every part file, so prepend an extra one where the BOM is data.
    row_id = F.col("row")
    needs_extra_bom = (
        (row_id > 0)
        & (row_id % ROWS_PER_TASK == 0)
        & F.col("line").startswith(BYTE_ORDER_MARK)
    )
    line = F.concat(F.when(needs_extra_bom, BYTE_ORDER_MARK).otherwise(""), "line")
    (
        lines_df.filter(F.col("kind").isin(*kinds))
        .repartitionByRange("kind", "file_name", "line_no")
        .sortWithinPartitions("kind", "file_name", "line_no")
        .withColumn("row", F.monotonically_increasing_id())
        .select("kind", "file_name", line.alias("line"))
        .write.partitionBy("kind", "file_name")
        .text(folder, lineSep="\n")
    )
    folders = {kind: f"{folder}/kind={kind}" for kind in kinds}
    for path in folders.values():
        files.make_folder(spark, path)
    return folders
