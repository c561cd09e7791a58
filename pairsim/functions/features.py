"""Numeric features for sentence pairs and longer lists of texts. All pair features are symmetric.

Features are SQL strings rather than Columns so that a scorer can be saved together with its preprocessing.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsim.defaults import MAX_SCORE, TEXT_COLUMNS
from pairsim.functions.text import WORD_PATTERN


def _jaccard(
    pattern: str, cols: Sequence[str] = TEXT_COLUMNS, scale: float = 1.0
) -> str:
    """Build SQL for the Jaccard similarity of the `pattern` captures in two columns; 0 if neither has a match."""
    a, b = (f"regexp_extract_all({name}, r'{pattern}', 1)" for name in cols)
    intersection_size = f"array_size(array_intersect({a}, {b}))"
    union_size = f"array_size(array_union({a}, {b}))"
    return f"{scale}D * {intersection_size} / greatest({union_size}, 1)"


def _dot(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"


def _cosine(a: str, b: str) -> str:
    return f"try_divide({_dot(a, b)}, sqrt({_dot(a, a)} * {_dot(b, b)}))"


def _length_ratio(cols: Sequence[str] = TEXT_COLUMNS) -> str:
    lengths = ", ".join(f"length({name})" for name in cols)
    return f"least({lengths}) / greatest({lengths}, 1)"


# Korean attaches particles and endings to a stem, so inflected forms of a word share their first syllable.
STEM_PATTERN = r"([\p{L}\p{N}])[\p{L}\p{N}]*"

# Character count at which the length feature, normalized to the range 0 to 1, equals 0.5.
MIDDLE_LENGTH = 50

_SQUARED_NORMS = ", ".join(_dot(name, name) for name in ("vector_1", "vector_2"))

OVERLAP_FEATURES = {
    "word_jaccard": _jaccard(f"({WORD_PATTERN})"),
    "trigram_jaccard": _jaccard("(?s)(?=(...))."),
    "length_ratio": _length_ratio(),
}

TEXT_FEATURES = {**OVERLAP_FEATURES, "stem_jaccard": _jaccard(STEM_PATTERN)}

# Trigrams cost as much as all other features combined and add little for space-delimited languages.
WORD_FEATURES = {
    name: sql for name, sql in TEXT_FEATURES.items() if name != "trigram_jaccard"
}

VECTOR_FEATURES = {
    "cosine": _cosine("vector_1", "vector_2"),
    "norm_ratio": f"sqrt(try_divide(least({_SQUARED_NORMS}), greatest({_SQUARED_NORMS})))",
}


def text_list_features(n_texts: int) -> dict[str, str]:
    """Build features for the `texts` array: the normalized length of each text and `WORD_FEATURES` for each pair."""
    texts = [f"texts[{index}]" for index in range(n_texts)]
    features = {
        f"length_{index}": f"length({text}) / (length({text}) + {MIDDLE_LENGTH})"
        for index, text in enumerate(texts)
    }
    for i, j in combinations(range(n_texts), 2):
        pair = texts[i], texts[j]
        features[f"word_jaccard_{i}_{j}"] = _jaccard(f"({WORD_PATTERN})", pair)
        features[f"length_ratio_{i}_{j}"] = _length_ratio(pair)
        features[f"stem_jaccard_{i}_{j}"] = _jaccard(STEM_PATTERN, pair)
    return features


def contains_word_feature(index: int, word: str) -> str:
    """Build SQL that is 1 if `texts[index]` contains `word`, else 0. Hex encoding makes any word safe to embed."""
    literal = f"string(x'{word.encode().hex()}')"
    return f"double(array_contains(regexp_extract_all(texts[{index}], r'({WORD_PATTERN})', 1), {literal}))"


def word_overlap(a: str, b: str) -> Column:
    """Return the word-level Jaccard similarity of two texts; 0 if neither has words, null if either is null."""
    return F.expr(_jaccard(f"({WORD_PATTERN})", (a, b)))


def overlap_score() -> Column:
    """Return the untrained baseline score: word overlap on a 0 to 5 scale, or null if either sentence is null."""
    return F.expr(_jaccard(f"({WORD_PATTERN})", scale=MAX_SCORE))


def cosine(a: str, b: str) -> Column:
    """Return the cosine similarity of two vector columns, or null if either is null or all zeros."""
    return F.expr(_cosine(a, b))
