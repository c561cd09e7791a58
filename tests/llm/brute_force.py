"""Brute-force reference implementations of the operators, used to compute expected results."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def lowercase_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def contamination(
    texts: dict, benchmark_items: list[tuple], ngram_size: int = 10
) -> dict:
    """Return each document's word count, contaminated word positions and matching benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = lowercase_words(text)
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    results = {}
    for doc_id, text in texts.items():
        words = lowercase_words(text)
        matched_positions = set()
        item_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram] - {None}
        results[doc_id] = len(words), sorted(matched_positions), sorted(item_ids)
    return results


def quality_rule_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_baseline_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def find_baseline_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(character) for character in candidate if character.isdigit()]

    def passes_luhn(candidate: str) -> bool:
        weighted_digits = [
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(candidate)[::-1])
        ]
        return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def format_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_similar_pairs(
    texts: dict, threshold: float = 0.8, shingle_size: int = 5
) -> dict[tuple[int, int], float]:
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        if words := (text or "").lower().split():
            shingle_sets[doc_id] = {
                " ".join(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size, 0) + 1)
            }
    pairs = {}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if (
            min(len(left_set), len(right_set)) / max(len(left_set), len(right_set))
            >= threshold
        ):
            n_common = len(left_set & right_set)
            if (
                jaccard := n_common / (len(left_set) + len(right_set) - n_common)
            ) >= threshold:
                pairs[left_id, right_id] = jaccard
    return pairs


def connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted([find_root(left), find_root(right)])
        parents[max_root] = parents[left] = parents[right] = min_root
    return {node: find_root(node) for node in nodes}


def near_duplicate_classes(
    texts: dict, threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple[int, int, int]]:
    pairs = find_similar_pairs(texts, threshold, shingle_size)
    roots = connected_components(texts, pairs)
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    return [(doc_id, roots[doc_id], degrees[doc_id]) for doc_id in sorted(texts)]
