"""Estimate password strength from the minimum-cost segmentation into patterns that attackers try first.

Based on Wheeler, "zxcvbn: low-budget password strength estimation" (2016). Costs are in bits, the
base-2 logarithm of the number of guesses, so the costs of consecutive segments are additive.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from math import inf, log2
from typing import NamedTuple

# Words commonly found in passwords and password placeholders, most frequent first.
COMMON_WORDS = """
password admin secret test changeme example your my here token key api user root pass login welcome
default none null true false placeholder redacted hidden sample dummy demo todo insert enter change me
the value string required empty unknown new old letmein master dragon monkey iloveyou love sunshine
princess football baseball shadow superman batman hunter trustno hello freedom whatever starwars computer
internet summer winter spring autumn january february march april may june july august september october
november december monday friday sunday correct horse battery staple flower orange purple silver golden
black white green blue red tiger eagle coffee cookie cheese chocolate ginger pepper soccer hockey angel
happy lucky magic money ninja pirate rocket super power secure access private public server database
system service office company guest local prod dev staging backup cloud home world house family friend
""".split()

# The rows of a US keyboard, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Map leetspeak characters to letters. "1" can mean "i" or "l", so both letters are normalised to "i".
_LEET_SUBSTITUTIONS = str.maketrans("@43!1l0$57", "aaeiiiosst")

_SEGMENT_BITS = 1.0
_MAX_REPEAT_UNIT_LENGTH = 16
_YEAR_COUNT = 200

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# Date formats and the number of dates each can represent. The lookahead allows overlapping matches.
_DATE_PATTERNS = [
    (re.compile(f"(?=({regex}))"), num_dates)
    for regex, num_dates in (
        (_YEAR, _YEAR_COUNT),
        (rf"{_YEAR}([-./_]?){_MONTH}\2{_DAY}", _YEAR_COUNT * 366),
        (rf"{_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|[0-9]{{2}})", _YEAR_COUNT * 366),
        (rf"{_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|[0-9]{{2}})", _YEAR_COUNT * 366),
    )
]
_REPEAT = re.compile(rf"(.{{1,{_MAX_REPEAT_UNIT_LENGTH}}})\1++", re.DOTALL)

# Character classes and the number of characters each adds to a brute-force search.
_CHARACTER_CLASSES = (("[0-9]", 10), ("[a-z]", 26), ("[A-Z]", 26), ("[^0-9a-zA-Z]", 33))

_WORD_RANKS = {
    word.translate(_LEET_SUBSTITUTIONS): (rank, word)
    for rank, word in enumerate(COMMON_WORDS, 1)
}
_WORD_PREFIXES = {
    word[:length] for word in _WORD_RANKS for length in range(1, len(word) + 1)
}
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def guess_bits(segments: list[Segment]) -> float:
    """Return the total cost of a segmentation. Each segment adds a penalty, as its pattern must be guessed too."""
    return sum(segment.bits + _SEGMENT_BITS for segment in segments)


def find_min_cost_segmentation(value: str) -> list[Segment]:
    """Split `value` into the words, dates, repeats, walks and brute-force spans that minimise `guess_bits`.

    Uses dynamic programming: `cost[end]` is the minimum cost of the first `end` characters. The best start
    of a brute-force span is tracked incrementally, so run time is linear in the length and match count.
    A value may be a multi-megabyte dump, so only two unboxed numbers are stored per character.
    """
    matches_by_end = defaultdict(list)
    for match in find_pattern_matches(value):
        matches_by_end[match.end].append(match)
    bits_per_char = brute_force_bits(value)

    cost = array("d", [0.0])
    span_starts = array("q", [0])
    best_match_by_end = {}

    def cost_with_match(match: Segment) -> float:
        return cost[match.start] + match.bits

    span_start, span_cost = 0, inf
    for end in range(1, len(value) + 1):
        if cost[-1] < span_cost:
            span_start = end - 1
        min_cost = span_cost = cost[span_start] + (end - span_start) * bits_per_char
        if (
            end in matches_by_end
            and cost_with_match(
                best := min(matches_by_end.pop(end), key=cost_with_match)
            )
            <= span_cost
        ):
            min_cost, best_match_by_end[end] = cost_with_match(best), best
        cost.append(min_cost + _SEGMENT_BITS)
        span_starts.append(span_start)

    segments, end = [], len(value)
    while end:
        start = span_starts[end]
        segments.append(
            best_match_by_end.get(end)
            or Segment("brute_force", start, end, (end - start) * bits_per_char)
        )
        end = segments[-1].start
    return segments[::-1]


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes present in `value`."""
    if re.search("[a-fA-F]", value) and re.fullmatch("[0-9a-f]+|[0-9A-F]+", value):
        return log2(16)
    return log2(
        sum(
            size
            for char_class, size in _CHARACTER_CLASSES
            if re.search(char_class, value)
        )
        or 1
    )


def find_pattern_matches(value: str) -> Iterator[Segment]:
    """Return all pattern matches in `value`. Matches may overlap."""
    walks = _find_walks(
        value, "keyboard_walk", _keyboard_step, directions=len(_ADJACENT_KEY_OFFSETS)
    )
    sequences = _find_walks(value, "sequence", _alphabet_step, directions=2)
    return chain(_words(value), _dates(value), _find_repeats(value), walks, sequences)


def _words(value: str) -> Iterator[Segment]:
    normalised = (
        value.encode("ascii", "replace").decode().lower().translate(_LEET_SUBSTITUTIONS)
    )
    for start in range(len(value)):
        end = start + 1
        while end <= len(value) and normalised[start:end] in _WORD_PREFIXES:
            if normalised[start:end] in _WORD_RANKS:
                rank, word = _WORD_RANKS[normalised[start:end]]
                token = value[start:end]
                variation_bits = (
                    1
                    if token == word.upper()
                    else sum(a != b for a, b in zip(token, word))
                )
                yield Segment("word", start, end, log2(rank + 1) + variation_bits)
            end += 1


def _dates(value: str) -> Iterator[Segment]:
    for regex, num_dates in _DATE_PATTERNS:
        for match in regex.finditer(value):
            yield Segment(
                "date",
                *match.span(1),
                log2(num_dates) + (0 if match[1].isdigit() else 2),
            )


def _find_repeats(value: str) -> Iterator[Segment]:
    for match in _REPEAT.finditer(value):
        unit = match[1][: (match[1] * 2).index(match[1], 1)]
        end = match.end()
        while value.startswith(unit, end):
            end += len(unit)
        num_repeats = (end - match.start()) // len(unit)
        yield Segment(
            "repeat",
            match.start(),
            end,
            guess_bits(find_min_cost_segmentation(unit)) + log2(num_repeats),
        )


def _keyboard_step(key: str, following: str) -> tuple[int, int] | None:
    if key not in _KEY_POSITIONS or following not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[key],
        _KEY_POSITIONS[following],
    )
    step = (next_row - row, next_column - column)
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _alphabet_step(character: str, following: str) -> int | None:
    step = ord(following) - ord(character)
    return step if abs(step) == 1 else None


def _find_walks(
    value: str, pattern: str, get_step: Callable[[str, str], object], directions: int
) -> Iterator[Segment]:
    """Yield maximal runs of three or more adjacent characters. The cost covers the start key, length and turns."""
    start = 0
    for is_adjacent, run in groupby(
        map(get_step, value, value[1:]), key=lambda step: step is not None
    ):
        steps = list(run)
        if is_adjacent and len(steps) >= 2:
            num_straight_runs = sum(1 for _ in groupby(steps))
            bits = log2(
                len(_KEY_POSITIONS) / 2 * len(steps)
            ) + num_straight_runs * log2(directions)
            yield Segment(pattern, start, start + len(steps) + 1, bits)
        start += len(steps)
