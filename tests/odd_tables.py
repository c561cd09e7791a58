"""Small synthetic input tables in which nearly every row is an edge case."""

import random
import unicodedata

from tests.support import INF, NAN, at

_random = random.Random(7)
BOM = "\N{BYTE ORDER MARK}"

TEXTS = [
    None,
    "",
    " \t\N{IDEOGRAPHIC SPACE}",
    "NA",
    "the cat",
    "the  cat ",
    "The cat sat",
    "the\N{NO-BREAK SPACE}dogs\x85ran",
    "cat\x1cdog\N{ZERO WIDTH SPACE}sat",
    'a, "b" \\ c\\',
    '"',
    "line\n\nbreak\r\nand\rreturn\r",
    "#comment",
    f"{BOM}marked\n{BOM}twice",
    "cat[SEP]dog[PAD][UNK] [CLS][sep][[SEP]]",
    "고양이가 sat",
    unicodedata.normalize("NFD", "고양이가 sat"),
    "\N{CAT}\N{DOG}\N{CAT}\N{DOG} cat\N{HORIZONTAL ELLIPSIS}$+",
    "s" * 100 + " " + "s" * 101,
    "the cat sat " * 60,
    "cat " * 157,
    "dog ran",
    "dog sat",
]
LABELS = [
    None,
    NAN,
    INF,
    -1.0,
    -0.0,
    0.0,
    0.2,
    1.0,
    1.0,
    2.5,
    3.3,
    3.3,
    4.0,
    4.9,
    5.0,
    7.0,
]
SCORES = [
    None,
    NAN,
    INF,
    -INF,
    -0.04,
    0.25,
    0.35,
    0.75,
    2.45,
    2.45,
    5.26,
    1.5,
    3.0,
    4.125,
    0.0,
    -2.0,
    1e6,
    3.7,
]
IDS = [None, "", "007", "7", " 7", "a,b", 'q"', *map(str, range(100, 130))]


def _make_sequence_numbers(count: int) -> list[int]:
    """Return ascending sequence numbers starting below zero, with gaps ranging from 1 to 2**62."""
    seq_nos = [-(2**62)]
    for index in range(1, count):
        seq_nos.append(
            seq_nos[-1]
            + (
                2**62
                if index in (9, 40)
                else _random.choice([1, 1, 1, 3, 2**14, 2**35])
            )
        )
    return seq_nos


SENTENCE_PAIRS = [
    (
        pair_no,
        _random.choice(IDS),
        _random.choice(["train", "train", "dev", "dev", "test", "predict"]),
        _random.choice([None, "forum", "Forum"]),
        "the cat" if _random.random() < 0.3 else _random.choice(TEXTS),
        _random.choice(TEXTS),
        _random.choice(LABELS),
        at(_random.randrange(600)),
    )
    for pair_no in _make_sequence_numbers(240)
]
_PREDICT_IDS = [row[1] for row in SENTENCE_PAIRS if row[2] == "predict"]

SUBMISSION_TEMPLATE = [
    (
        seq_no,
        pair_id if _random.random() < 0.6 else _random.choice(IDS),
        _random.choice([None, 0.0, 9.9]),
    )
    for seq_no, pair_id in zip(_make_sequence_numbers(len(_PREDICT_IDS)), _PREDICT_IDS)
]

CSV_FILES = {
    (
        "_train a+b%41 [x].csv",
        "train",
    ): f'{BOM}id,sentence_1,sentence_2,label\r\n007,"a, ""b""","x\r\n\r\ny",1.0\r\n'
    f'\r\n008,NA, pad ,2\r\n009,"",한국어,\r\n{BOM}010,back\\,"slash\\",-0.5\r\n,a,b,\r\n,a,b,\r\n',
    ("train:2.csv", "train"): '"label","extra\nname","sentence_2","id","sentence_1"\n'
    '3,x,b,1,a\nNaN,x,b,2,a\n1e3,x,b,3,a\n1.,x,b,4,a\n 1,x,b,5,a\n"1\n",x,b,6,a\n"4.5",,"""",7,","\n'
    '1,x,b,8\n1,x,b,9,a,\n \n""\n,,,,\n',
    ("1", "train"): "id,sentence_1,Label\n1,a,2\n",
    ("empty.csv", "train"): f"{BOM}\nid,sentence_1,sentence_2,label\n\n",
    ("dev.csv", "dev"): "id,sentence_1,sentence_2,Label\n1,the cat,the dog,x\n",
    (
        "B.csv",
        "predict",
    ): "id,sentence_1,sentence_2,label\n1,a b c,a b d,NaN\n2,,b,\n3,a,a\n",
    ("a.csv", "predict"): "sentence_2,sentence_1,id\na, ,4\n\na b c d,a,\n",
    ("t2.csv", "template"): 'id,target\n"x,y",9\n,\n\n"",1\n',
    ("t10.csv", "template"): f"{BOM}id,target\r\n007,0.0\r\n 8 ,\r\n",
}
_LINES = [
    (name, kind, line)
    for (name, kind), text in CSV_FILES.items()
    for line in text.split("\n")[:-1]
]
CSV_LINES = [
    (seq_no, *line) for seq_no, line in zip(_make_sequence_numbers(len(_LINES)), _LINES)
]

TOKENS = (
    "[CLS] [PAD] [SEP] [UNK] the cat dog sat ran ##s 고양이 ##가 s , [ # a ##at".split()
)
WORDPIECES = [
    (2**40 - 7 * index, token, [_random.uniform(-1, 1) for _ in range(16)])
    for index, token in enumerate(TOKENS)
]

SYNONYMS = [
    *[("cat", "feline")] * 3,
    *[
        ("cat", synonym)
        for synonym in ("kitty", "cat", "", None, "big cat", "tom ", "puss\n")
    ],
    ("dog", "hound"),
    ("sat", "sat"),
    (None, "nothing"),
]

_PIVOT_TEXTS = [None, "", " ", "one", "Two words", "three", "cat the", "ran dog"]
_TRANSLATION_RESPONSES = [
    (
        ("ko", pivot, _random.choice(TEXTS[1:]), _random.choice(_PIVOT_TEXTS))
        if _random.random() < 0.8
        else (pivot, "ko", _random.choice(_PIVOT_TEXTS[1:]), _random.choice(TEXTS))
    )
    for pivot in ["en", "en", "ja", "fr"] * 20
]
TRANSLATIONS = [
    (seq_no, *response)
    for seq_no, response in zip(
        _make_sequence_numbers(len(_TRANSLATION_RESPONSES)), _TRANSLATION_RESPONSES
    )
]
TRANSLATIONS += TRANSLATIONS[::5]


def _make_sentence_state() -> tuple[list[int], list[list[float]]]:
    length = _random.randint(1, 6)
    scale = _random.choice([0, 1, 1, 1, 1, 1, 1, 1e6])
    hidden_states = [
        [scale * _random.uniform(-1, 1) for _ in range(16)] for _ in range(length)
    ]
    return [int(_random.random() < 0.7) for _ in range(length)], hidden_states


SENTENCE_STATES = [
    (seq_no, _random.choice(TEXTS[1:]), *_make_sentence_state())
    for seq_no in _make_sequence_numbers(45)
]

MODEL_CARDS = [
    ("a", 10, 1.0),
    ("B", 10, 2.5),
    ("c", 30, NAN),
    ("it's", 40, 0.5),
    ("idle", 50, -1.0),
]
_SCORED_PAIRS = [row[0] for row in SENTENCE_PAIRS if row[2] != "train"] + [
    5,
    SENTENCE_PAIRS[0][0],
]
MODEL_PREDICTIONS = [
    (
        seq_no,
        model,
        _random.choice(_SCORED_PAIRS),
        0.1 if model == "constant" else _random.choice(SCORES),
        at(_random.choice([-0.001, 0, 0, 23.999, 24, 400])),
    )
    for seq_no, model in zip(
        _make_sequence_numbers(1800), ["a", "B", "c", "it's", "constant"] * 360
    )
]
MODEL_PREDICTIONS += MODEL_PREDICTIONS[::7]

TRAINING_RUNS = [(run_id, "a", 16, 2, True, 1e-5) for run_id in (1, 2, 3, 4, 9)]


def _generate_steps():
    for _ in range(400):
        run_id = _random.choice([1, 1, 1, 2, 3, 4, 5])
        batch_size = _random.choice([1, 2, 5, 16])
        logits = {3: [0.1], 4: [2.5, 2.5000002]}.get(run_id, SCORES[1:])
        targets = (
            _random.choices(LABELS[1:], k=batch_size)
            if _random.random() < 0.9
            else None
        )
        stage = _random.choice(["train", "train", "dev", "test"])
        yield run_id, stage, _random.randrange(3), _random.choices(
            logits, k=batch_size
        ), targets
    for run_id, remaining in (
        (1, len(_PREDICT_IDS)),
        (2, len(_PREDICT_IDS)),
        (3, 5),
        (4, len(_PREDICT_IDS) + 1),
    ):
        while remaining:
            batch_size = min(remaining, _random.choice([1, 4, 16]))
            remaining -= batch_size
            yield run_id, "predict", _random.randrange(2), _random.choices(
                SCORES[1:], k=batch_size
            ), None


_STEPS = list(_generate_steps())
STEP_OUTPUTS = [
    (seq_no, *step, at(_random.randrange(600)))
    for seq_no, step in zip(_make_sequence_numbers(len(_STEPS)), _STEPS)
]
STEP_OUTPUTS += STEP_OUTPUTS[::6]

TABLES = {
    name: _random.sample(rows, len(rows))
    for name, rows in {
        "sentence_pairs": SENTENCE_PAIRS,
        "csv_lines": CSV_LINES,
        "submission_template": SUBMISSION_TEMPLATE,
        "wordpieces": WORDPIECES,
        "synonyms": SYNONYMS,
        "translations": TRANSLATIONS,
        "sentence_states": SENTENCE_STATES,
        "model_predictions": MODEL_PREDICTIONS,
        "model_cards": MODEL_CARDS,
        "training_runs": TRAINING_RUNS,
        "step_outputs": STEP_OUTPUTS,
    }.items()
}
