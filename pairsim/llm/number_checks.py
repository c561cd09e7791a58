"""Validate candidate payment card numbers and IPv4 addresses to filter out false positives."""

import re
from collections.abc import Iterator
from string import digits

IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
GROUPED_NUMBER_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")

# Issued cards have 13 to 19 digits.
CARD_DIGITS = range(13, 20)

# RE2-compatible prefilter for texts that contain a candidate for `classify_numbers`.
CANDIDATE_NUMBER_PATTERN = (
    rf"[0-9](?:[\x20-]?[0-9]){{{CARD_DIGITS[0] - 1}}}|[0-9](?:\.[0-9]+){{3}}"
)

UNCHECKED, FAILED, CARD_CHECKED, IP_CHECKED = range(4)


def is_ip(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def is_card_number(found: str, valid_lengths: range = CARD_DIGITS) -> bool:
    """Return whether a number has a valid card length and passes the Luhn check."""
    reversed_digits = [
        int(character) for character in reversed(found) if character in digits
    ]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return len(reversed_digits) in valid_lengths and checksum % 10 == 0


def classify_numbers(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, validation status) for each number long enough for a card or formatted as an IPv4 address."""
    for match in GROUPED_NUMBER_PATTERN.finditer(text):
        if sum(map(str.isdigit, match[0])) >= CARD_DIGITS[0]:
            yield *match.span(), CARD_CHECKED if is_card_number(match[0]) else FAILED
    for match in IP_PATTERN.finditer(text):
        yield *match.span(), IP_CHECKED if is_ip(match[0]) else FAILED
