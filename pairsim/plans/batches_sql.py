"""DuckDB reference SQL for the queries in `batches`."""

from pairsim.plans.common_sql import WORD_PIECES, finite_or_null, position

ORDERED_BATCHES = f"""
WITH placed AS (SELECT pair_no, split, {position("pair_no", by="split")} AS row_idx FROM sentence_pairs)
SELECT *, row_idx // 16 AS batch_id, (row_idx % 16)::INT AS batch_pos,
    (count(*) OVER (PARTITION BY split, row_idx // 16))::INT AS batch_rows
FROM placed
"""

COLLATE_BATCHES = f"""
WITH RECURSIVE {WORD_PIECES},
placed AS (SELECT *, {position("pair_no", by="split")} // 16 AS batch_id FROM tokenized WHERE split <> 'train')
SELECT split, batch_id, list(pair_no ORDER BY pair_no) AS pair_nos,
    list(input_ids ORDER BY pair_no) AS input_ids,
    CASE WHEN split <> 'predict' THEN list({finite_or_null("label")}::FLOAT ORDER BY pair_no) END AS targets
FROM placed GROUP BY split, batch_id
"""
