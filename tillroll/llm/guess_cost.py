"""Estimate the guesses needed to crack a password from its minimum-cost segmentation into common patterns.

See Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in bits, so they are additive
across segments, and the minimum-cost segmentation is a shortest path over character positions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

# Common passwords and password fragments, most frequent first.
COMMON_PASSWORDS = """
    password 123456 qwerty admin welcome letmein login secret changeme default test root guest user pass master
    monkey dragon iloveyou sunshine princess football baseball shadow superman batman trustno1 hello freedom
    whatever starwars summer winter spring autumn love access hunter ninja flower cookie soccer hockey computer
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
# Maps leetspeak digits and symbols back to letters.
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# Date formats, each paired with the number of dates it can represent.
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))"), n_dates)
    for pattern, n_dates in (
        (rf"{_YEAR}([-/._]?){_MONTH}\2{_DAY}", 200 * 366),
        (rf"{_DAY}([-/._]?){_MONTH}\2{_YEAR}", 200 * 366),
        (rf"{_MONTH}([-/._]?){_DAY}\2{_YEAR}", 200 * 366),
        (rf"{_DAY}([-/._]?){_MONTH}\2[0-9]{{2}}", 100 * 366),
        (rf"{_MONTH}([-/._]?){_DAY}\2[0-9]{{2}}", 100 * 366),
        (_YEAR, 200),
    )
]

SHORTEST_WORD, LONGEST_WORD = 3, 24
_MAX_REPEAT_UNIT_LENGTH = 16
_MIN_KEYBOARD_WALK_LENGTH = 4
# An attacker must also guess which of the five segment kinds comes next.
_BITS_PER_SEGMENT = math.log2(5)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def word_ranks(words: Iterable[str] = ()) -> dict[str, int]:
    """Map each word to its guess rank: common passwords first, then ``words``, which must be lowercase."""
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *words]), 1)
    }


def guess_bits(segments: list[Segment]) -> float:
    return sum(segment.bits + _BITS_PER_SEGMENT for segment in segments)


def find_min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Split a value into words, dates, repeats, keyboard walks and brute-force spans, minimising ``guess_bits``.

    Runs in time linear in the value's length. An empty value has no segments.
    """
    segments_by_end: list[list[Segment]] = [[] for _ in range(len(value) + 1)]
    for segment in match_patterns(value, ranks):
        segments_by_end[segment.end].append(segment)
    char_bits = bits_per_character(value)
    cost, best_segments, brute_start = [0.0], [], 0
    for end in range(1, len(value) + 1):
        # The brute-force cost per character is constant, so only the best start so far needs to be tracked.
        if cost[end - 1] < cost[brute_start] + (end - 1 - brute_start) * char_bits:
            brute_start = end - 1
        brute_segment = Segment(
            "brute", brute_start, end, (end - brute_start) * char_bits
        )
        best_segments.append(
            min(
                [*segments_by_end[end], brute_segment],
                key=lambda segment: cost[segment.start] + segment.bits,
            )
        )
        cost.append(
            cost[best_segments[-1].start] + best_segments[-1].bits + _BITS_PER_SEGMENT
        )
    path = best_segments[-1:]
    while path and path[-1].start:
        path.append(best_segments[path[-1].start - 1])
    return path[::-1]


def bits_per_character(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes present in the value."""
    alphabets = (
        ("[a-z]", 26),
        ("[A-Z]", 26),
        ("[0-9]", 10),
        (r"[\x00-/:-@\[-`{-\x7f]", 33),
        (r"[^\x00-\x7f]", 100),
    )
    return math.log2(
        sum(size for pattern, size in alphabets if re.search(pattern, value)) or 1
    )


def match_patterns(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield a segment for every word, date, repeat and keyboard walk in the value."""
    yield from _match_words(value, ranks)
    yield from _match_dates(value)
    yield from _match_repeats(value, ranks)
    yield from _match_keyboard_walks(value)


def _match_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    lowered = "".join(character.lower()[0] for character in value)
    for variant, extra_bits in {
        lowered.translate(_LEET_SUBSTITUTIONS): 2,
        lowered: 0,
    }.items():
        for start in range(len(value)):
            for end in range(
                start + SHORTEST_WORD, min(start + LONGEST_WORD, len(value)) + 1
            ):
                if rank := ranks.get(variant[start:end]):
                    yield Segment(
                        "word",
                        start,
                        end,
                        math.log2(rank) + extra_bits + _case_bits(value[start:end]),
                    )


def _case_bits(word: str) -> float:
    n_upper = sum(map(str.isupper, word))
    return (
        1.0
        if word.isupper() or (n_upper == 1 and word[0].isupper())
        else math.log2(math.comb(len(word), n_upper))
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, n_dates in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment(
                "date",
                *match.span(1),
                math.log2(n_dates) + (0 if match[1].isdigit() else 2),
            )


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    unit_bits: dict[str, float] = {}
    for width in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
        for match in re.finditer(rf"(.{{{width}}})\1+", value, re.DOTALL):
            if match[1] not in unit_bits:
                unit_bits[match[1]] = (
                    guess_bits(find_min_cost_segmentation(match[1], ranks))
                    - _BITS_PER_SEGMENT
                )
            yield Segment(
                "repeat",
                *match.span(),
                unit_bits[match[1]] + math.log2(len(match[0]) // width),
            )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield maximal runs of adjacent keys, costed by start key, length, and each turn's position and direction."""
    positions, start, steps = (
        [_KEY_POSITIONS.get(character) for character in value],
        0,
        [],
    )
    for end, (pos, next_pos) in enumerate(
        zip(positions, [*positions[1:], None], strict=False), 1
    ):
        if (
            pos
            and next_pos
            and (step := (next_pos[0] - pos[0], next_pos[1] - pos[1]))
            in _ADJACENT_KEY_OFFSETS
        ):
            steps.append(step)
            continue
        if end - start >= _MIN_KEYBOARD_WALK_LENGTH:
            n_straight_runs = 1 + sum(
                before != after for before, after in zip(steps, steps[1:], strict=False)
            )
            bits = math.log2(len(_KEY_POSITIONS)) + n_straight_runs * math.log2(
                len(_ADJACENT_KEY_OFFSETS) * len(steps)
            )
            yield Segment("walk", start, end, bits)
        start, steps = end, []
