"""SQL fragments shared by the DuckDB reference queries."""

WHITE_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
PUNCTUATION = r"\p{P}$+<=>^`|~"
IS_COMPLETE = "sentence_1 IS NOT NULL AND sentence_2 IS NOT NULL"
VALID_LABEL = "CASE WHEN split <> 'predict' AND isfinite(label) THEN label END"
MODEL_RANKING_ORDER = "round(pearson, 9) DESC NULLS LAST, round(l1, 9)"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{WHITE_SPACE}]+')"


def has_words(text: str) -> str:
    return f"regexp_matches({text}, '[^{WHITE_SPACE}]')"


def jaccard(a: str, b: str, scale: int = 1) -> str:
    ratio = f"{scale}::DOUBLE * len(list_intersect({a}, {b})) / greatest(len(list_distinct({a} || {b})), 1)"
    return f"(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {ratio} END)"


def finite_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def round_score(score: str) -> str:
    return f"(round_even(({score})::FLOAT::DOUBLE * 10, 0) / 10 + 0)"


def pearson(x: str = "prediction", y: str = "label") -> str:
    return f"(CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END)"


def cosine(a: str, b: str) -> str:
    norm_product = f"sqrt(list_dot_product({a}, {a}) * list_dot_product({b}, {b}))"
    return f"(list_dot_product({a}, {b}) / nullif({norm_product}, 0))"


def position(order_by: str, by: str = "") -> str:
    return f"(row_number() OVER ({'PARTITION BY ' + by if by else ''} ORDER BY {order_by}) - 1)"


OVERLAP_SCORE = jaccard(words("sentence_1"), words("sentence_2"), scale=5)

BATCH_SUMMARY = """
    sum(n * pearson) / sum(n) FILTER (pearson IS NOT NULL) AS pearson_batch_mean,
    count(*) - count(pearson) AS undefined_batches"""

LATEST_PREDICTIONS = """
newest AS (
    SELECT * FROM model_predictions
    QUALIFY row_number() OVER (PARTITION BY model, pair_no ORDER BY scored_at DESC, prediction_no DESC) = 1
),
scores AS (
    SELECT model, pair_no, prediction::DOUBLE AS prediction, scored_at FROM newest WHERE isfinite(prediction)
)"""

LABELLED_PREDICTIONS = f"""{LATEST_PREDICTIONS},
judged AS (
    SELECT * FROM scores JOIN sentence_pairs USING (pair_no)
    WHERE isfinite(label) AND split IN ('dev', 'test')
)"""

MEMBER_SCORES = f"""{LATEST_PREDICTIONS},
members AS (SELECT model, weight FROM model_cards WHERE isfinite(weight) AND weight > 0),
blended AS (
    SELECT pair_no, count(*) AS n_models, count(*) = (SELECT count(*) FROM members) AS complete,
        avg(prediction) AS plain_mean, sum(weight * prediction) / sum(weight) AS weighted_mean,
        min(prediction) AS lowest, max(prediction) AS highest, max(scored_at) AS as_of
    FROM scores JOIN members USING (model) GROUP BY pair_no
)"""

BOARDS = f"""
boards AS (
    SELECT *, {position("md5('42:' || pair_no), pair_no")} AS draw_no,
        CASE WHEN draw_no < count(*) OVER () // 2 THEN 'public' ELSE 'private' END AS board
    FROM sentence_pairs WHERE split = 'test'
)"""

TEMPLATE_ROWS = f"slots AS (SELECT slot_no, id, {position('slot_no')} AS row_idx FROM submission_template)"

PREDICT_PAIRS = f"""
predict_pairs AS (
    SELECT pair_no, id AS pair_id, {position("pair_no")} AS row_idx FROM sentence_pairs WHERE split = 'predict'
)"""

# Correlations are computed on `centred` for numerical stability when a run's logits are nearly constant.
STEP_EXAMPLES = """
steps AS (SELECT DISTINCT ON (step_no) * FROM step_outputs),
logged AS (
    SELECT step_no, run_id, stage, epoch, logged_at, targets IS NOT NULL AS has_targets,
        generate_subscripts(logits, 1) AS item, unnest(logits) AS logit, unnest(targets) AS target
    FROM steps
),
examples AS (
    SELECT *, isfinite(logit) AND isfinite(target) AS counts,
        CASE WHEN counts THEN logit::DOUBLE END AS prediction,
        CASE WHEN counts THEN target::DOUBLE END AS label,
        prediction - median(prediction) OVER (PARTITION BY run_id) AS centred
    FROM logged WHERE has_targets AND stage <> 'predict'
)"""

COMPLETE_RUNS = f"""{STEP_EXAMPLES},
run_scores AS (
    SELECT run_id, {finite_or_null("logit")}::DOUBLE AS prediction,
        {position("epoch, step_no, item", by="run_id")} AS row_idx
    FROM logged WHERE stage = 'predict'
    QUALIFY count(*) OVER (PARTITION BY run_id) = (SELECT count(*) FROM submission_template)
)"""

CSV_RECORDS = r"""
marked AS (
    SELECT file_name, kind, line_no,
        CASE WHEN count(*) OVER earlier = 0 THEN ltrim(line, chr(65279)) ELSE line END AS text,
        coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER earlier, 0) % 2 = 0 AS starts
    FROM csv_lines
    WINDOW earlier AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
counted AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY file_name ORDER BY line_no) - 2 AS record_no
    FROM marked WHERE NOT (starts AND text IN ('', chr(13)))
),
cut AS (
    SELECT file_name, kind, record_no,
        regexp_extract_all(
            regexp_replace(string_agg(text, chr(10) ORDER BY line_no), '\r\z', '') || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
    FROM counted GROUP BY file_name, kind, record_no
),
unquoted AS (
    SELECT file_name, kind, record_no,
        [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '') FOR f IN raw] AS fields
    FROM cut
),
headers AS (SELECT file_name, kind, fields AS names FROM unquoted WHERE record_no = -1),
records AS (
    SELECT kind AS split, file_name, record_no,
        fields[list_position(names, 'id')] AS id,
        fields[list_position(names, 'sentence_1')] AS sentence_1,
        fields[list_position(names, 'sentence_2')] AS sentence_2,
        CASE WHEN kind <> 'predict' THEN fields[list_position(names, 'label')] END AS label_text,
        try_cast(label_text AS DOUBLE) AS label,
        CASE WHEN NOT list_has_all(names, ['id', 'sentence_1', 'sentence_2']) THEN 'bad_header'
            WHEN len(fields) <> len(names) THEN 'bad_fields'
            WHEN sentence_1 IS NULL OR sentence_2 IS NULL THEN 'bad_sentence'
            WHEN NOT regexp_full_match(label_text, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_label' END AS fault
    FROM unquoted JOIN headers USING (file_name, kind) WHERE record_no >= 0
)"""

# Requires WITH RECURSIVE. The final CTE, `tokenized`, holds the complete pairs with the token ids of each sentence.
WORD_PIECES = rf"""
texts AS (SELECT DISTINCT unnest([sentence_1, sentence_2]) AS text FROM sentence_pairs),
units AS (
    SELECT text, unnest(found) AS unit, generate_subscripts(found, 1) AS item
    FROM (
        SELECT text, regexp_extract_all(
            text, '\[(?:CLS|PAD|SEP|UNK)\]|[^{WHITE_SPACE}{PUNCTUATION}]+|[{PUNCTUATION}]') AS found
        FROM texts
    )
),
walk AS (
    SELECT DISTINCT unit, unit AS rest, []::BIGINT[] AS ids FROM units WHERE length(unit) <= 100
    UNION ALL
    SELECT unit, rest[max(size) + 1:], list_append(ids, arg_max(token_id, size))
    FROM (SELECT *, unnest(generate_series(1, length(rest))) AS size FROM walk)
    JOIN wordpieces ON token = CASE WHEN len(ids) > 0 THEN '##' ELSE '' END || rest[:size]
    GROUP BY unit, rest, ids
),
covered AS (SELECT unit, ids FROM walk WHERE rest = ''),
special AS (
    SELECT min(token_id) FILTER (token = '[CLS]') AS cls_id, min(token_id) FILTER (token = '[PAD]') AS pad_id,
        min(token_id) FILTER (token = '[SEP]') AS sep_id, min(token_id) FILTER (token = '[UNK]') AS unk_id
    FROM wordpieces
),
text_ids AS (
    SELECT text, flatten(list(coalesce(ids, [unk_id]) ORDER BY item)) AS ids
    FROM special, units LEFT JOIN covered USING (unit) GROUP BY text
),
tokenized AS (
    SELECT p.*, special.*, coalesce(a.ids, []) AS ids_1, coalesce(b.ids, []) AS ids_2,
        ids_1 || [sep_id] || ids_2 AS token_ids,
        list_resize([cls_id] || token_ids[:158] || [sep_id], 160, pad_id) AS input_ids
    FROM special, sentence_pairs p
    LEFT JOIN text_ids a ON a.text = sentence_1 LEFT JOIN text_ids b ON b.text = sentence_2
    WHERE {IS_COMPLETE}
)"""
