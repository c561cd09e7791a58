"""DuckDB SQL equivalents of the queries in `submissions`."""

from pairsim.plans.common_sql import (
    COMPLETE_RUNS,
    CSV_RECORDS,
    LATEST_PREDICTIONS,
    OVERLAP_SCORE,
    PREDICT_PAIRS,
    TEMPLATE_ROWS,
    position,
    round_score,
)

INFERENCE_JOB = f"""
WITH {CSV_RECORDS},
placed AS (
    SELECT split, id, {position("file_name, record_no", by="split")} AS row_idx,
        CASE WHEN fault IS NULL THEN {round_score(OVERLAP_SCORE)} END AS target
    FROM records
)
SELECT row_idx, slot.id, pair.target FROM placed slot JOIN placed pair USING (row_idx)
WHERE slot.split = 'template' AND pair.split = 'predict'
"""

RESUME_SCORING = f"""
SELECT pair_no, split, {OVERLAP_SCORE} AS prediction, {round_score("prediction")} AS target FROM sentence_pairs
"""

SUBMISSION_FROM_BATCHES = f"""
WITH {COMPLETE_RUNS}, {TEMPLATE_ROWS}
SELECT run_id, slot_no, id, {round_score("prediction")} AS target FROM run_scores JOIN slots USING (row_idx)
"""

FILL_SUBMISSION_BY_ID = f"""
WITH {LATEST_PREDICTIONS},
ids AS (
    SELECT id, count(*) AS n_pairs, min(pair_no) AS pair_no
    FROM sentence_pairs WHERE split = 'predict' GROUP BY id
),
wanted AS (
    SELECT * FROM (SELECT DISTINCT model FROM model_predictions),
        (SELECT slot_no, id, count(*) OVER (PARTITION BY id) AS n_slots FROM submission_template)
)
SELECT model, slot_no, id,
    CASE WHEN n_pairs IS NULL THEN 'no_pair' WHEN n_pairs > 1 OR n_slots > 1 THEN 'ambiguous'
        WHEN prediction IS NULL THEN 'no_prediction' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN {round_score("prediction")} END AS target
FROM wanted LEFT JOIN ids USING (id) LEFT JOIN scores USING (model, pair_no)
"""

TEMPLATE_ALIGNMENT = f"""
WITH {TEMPLATE_ROWS}, {PREDICT_PAIRS}
SELECT row_idx, id AS template_id, pair_id,
    CASE WHEN slot_no IS NULL THEN 'no_template_row' WHEN pair_no IS NULL THEN 'no_pair'
        WHEN id IS NULL OR pair_id IS NULL THEN 'null_id'
        WHEN id IN (SELECT pair_id FROM predict_pairs) THEN 'moved' ELSE 'unknown_id' END AS problem
FROM slots FULL JOIN predict_pairs USING (row_idx) WHERE (id = pair_id) IS NOT TRUE
"""
