"""DuckDB SQL equivalents of the queries in `tokens`."""

from pairsim.plans.common_sql import (
    IS_COMPLETE,
    VALID_LABEL,
    WORD_PIECES,
    position,
    words,
)

TOKENIZE_PAIRS = f"""
WITH RECURSIVE {WORD_PIECES}
SELECT pair_no, token_ids, len(token_ids)::INT AS n_tokens,
    len([t FOR t IN token_ids IF t = unk_id])::INT AS n_unknown
FROM tokenized
"""

_SPACED_TEXT = "replace(concat(sentence_1, '[SEP]', sentence_2), '[SEP]', ' [SEP] ')"

TOKENIZE_WHOLE_WORDS = f"""
WITH each_word AS (
    SELECT pair_no, split, complete, unnest(found) AS word, generate_subscripts(found, 1) AS item
    FROM (SELECT *, {IS_COMPLETE} AS complete, {words(_SPACED_TEXT)} AS found FROM sentence_pairs)
),
vocabulary AS (
    SELECT word, 4 + {position("count(*) DESC, word")} AS word_id
    FROM each_word WHERE split = 'train' AND word <> '[SEP]' GROUP BY word QUALIFY word_id < 504
    UNION ALL SELECT '[SEP]', 2
),
chains AS (
    SELECT pair_no, list(coalesce(word_id, 3)::INT ORDER BY item) AS ids
    FROM each_word LEFT JOIN vocabulary USING (word) WHERE complete GROUP BY pair_no
)
SELECT pair_no, list_resize([0] || ids[:158] || [2], 160, 1) AS input_ids,
    len([t FOR t IN ids IF t = 3])::INT AS n_unknown
FROM chains
"""

TRUNCATION_REPORT = f"""
WITH RECURSIVE {WORD_PIECES},
sized AS (
    SELECT split, len(ids_1) AS a, len(ids_2) AS b, len(token_ids) AS t, unnest([64, 160, 512]) AS max_length
    FROM tokenized
)
SELECT split, max_length, count(*) AS n, count(*) FILTER (t > max_length - 2) AS truncated,
    count(*) FILTER (b > 0 AND a + 1 >= max_length - 2) AS second_lost,
    sum(greatest(t - (max_length - 2), 0))::BIGINT AS tokens_lost,
    sum(greatest(max_length - 2 - t, 0))::BIGINT AS padding
FROM sized GROUP BY ALL
"""

UNKNOWN_WORDS = f"""
WITH RECURSIVE {WORD_PIECES}
SELECT unit, count(*) AS occurrences, count(DISTINCT pair_no) AS n_pairs, length(unit) > 100 AS too_long
FROM (SELECT pair_no, unnest([sentence_1, sentence_2]) AS text FROM sentence_pairs)
JOIN units USING (text) ANTI JOIN covered USING (unit)
GROUP BY unit
"""

PREPARE_EXAMPLES = f"""
WITH RECURSIVE {WORD_PIECES}
SELECT pair_no, split, {position("pair_no", by="split")} AS row_idx, input_ids,
    [(i < len(token_ids) + 2)::INT FOR i IN range(160)] AS attention_mask, len(token_ids) > 158 AS truncated,
    CASE WHEN {VALID_LABEL} IS NOT NULL THEN [label::FLOAT] END AS targets
FROM tokenized
"""
