"""DuckDB SQL equivalents of the queries in `pair_files`."""

from pairsim.plans.common_sql import CSV_RECORDS, VALID_LABEL, position

VALIDATE_PAIR_FILES = f"""
WITH {CSV_RECORDS}
SELECT file_name, kind, list_contains(names, 'label') AS has_label, count(record_no) AS n_records,
    count(*) FILTER (fault = 'bad_header') AS bad_header,
    count(*) FILTER (fault = 'bad_fields') AS bad_fields,
    count(*) FILTER (fault = 'bad_sentence') AS bad_sentence,
    count(*) FILTER (fault = 'bad_label') AS bad_label,
    count(record_no) - count(fault) AS n_sound
FROM headers LEFT JOIN records USING (file_name) WHERE kind <> 'template' GROUP BY ALL
"""

INGEST_PAIR_FILES = f"""
WITH {CSV_RECORDS}
SELECT split, file_name, record_no, id, sentence_1, sentence_2, label FROM records WHERE fault IS NULL
"""

LOAD_STAGE_SPLITS = f"""
WITH {CSV_RECORDS}
SELECT CASE WHEN split IN ('train', 'dev') THEN 'fit' ELSE 'test' END AS stage, split,
    {position("file_name, record_no", by="split")} AS row_idx,
    sentence_1 || '[SEP]' || sentence_2 AS text,
    CASE WHEN label IS NOT NULL THEN [label::FLOAT] END AS targets
FROM records WHERE fault IS NULL
"""

EXPORT_PAIR_FILES = f"""
SELECT split, {position("pair_no", by="split")} AS row_idx, nullif(id, '') AS id,
    nullif(sentence_1, '') AS sentence_1, nullif(sentence_2, '') AS sentence_2, {VALID_LABEL} AS label
FROM sentence_pairs
"""
