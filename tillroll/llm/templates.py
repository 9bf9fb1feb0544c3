"""Convert texts to templates: token sequences in which numbers, names and units are typed slots."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    code_points,
    segment_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tillroll.llm.hashing import mix_bits, hash_spans, hash_windows

LITERAL, NUMBER, NAME, UNIT = range(4)
_OTHER, _DIGIT, _LOWER, _UPPER, _IDEOGRAPH, _SIGN = range(6)

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency, etc. Each also matches with a trailing "s".
_UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot feet
    yard mile mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l milliliter millilitre liter litre
    cup pint quart gallon sec second min minute h hr hour day week month year cent dollar euro yen rupee usd eur gbp
    mph kph percent degree celsius fahrenheit kelvin watt volt joule newton calorie acre hectare kb mb gb
""".split()
# Pronouns that may change when a name is substituted.
_PRONOUN_WORDS = (
    "he him his himself she her hers herself they them their theirs themselves".split()
)
# Longer runs of slots are titles or rows of numbers rather than a single value.
_MAX_VALUE_TOKENS = 4


class Tokens(NamedTuple):
    """Flattened token arrays for a batch of texts. ``values`` holds the hashes of the lowercased tokens.

    ``spans`` holds the number of original tokens each entry represents, which is 1 unless tokens were merged.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    spans: np.ndarray


def _hash_words(words: list[str]) -> np.ndarray:
    codes, offsets = code_points(pa.array(words))
    return hash_spans(codes, offsets[:-1], offsets[1:])


_SLOT_WORD_HASHES = {
    NUMBER: _hash_words(_NUMBER_WORDS),
    UNIT: _hash_words([word + suffix for word in _UNIT_WORDS for suffix in ("", "s")]),
}
_PRONOUN_HASHES = _hash_words(_PRONOUN_WORDS)


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into words, numbers, currency and percent signs, and single ideographs, dropping punctuation.

    A name is a word that starts with an uppercase letter followed by a lowercase one. This includes the first
    word of a sentence, since otherwise "Tom has" could not match "Ann has".
    """
    codes, offsets = code_points(texts)
    classes, lowercase_codes = _classify_chars(codes)
    # Treat a period or comma between digits as part of the number.
    digits = np.flatnonzero(classes[:-2] == _DIGIT)
    separators = (
        digits[
            (classes[digits + 2] == _DIGIT) & np.isin(codes[digits + 1], list(b".,"))
        ]
        + 1
    )
    classes[
        separators[~np.isin(separators, offsets) & ~np.isin(separators + 1, offsets)]
    ] = _DIGIT

    padded = np.concatenate([[_OTHER], classes - (classes == _UPPER), [_OTHER]]).astype(
        np.uint8
    )
    is_split = (padded[1:] != padded[:-1]) | (padded[1:] >= _IDEOGRAPH)
    is_split[offsets] = True
    starts = np.flatnonzero(is_split & (padded[1:] != _OTHER))
    ends = np.flatnonzero(is_split & (padded[:-1] != _OTHER))
    values = hash_spans(lowercase_codes, starts, ends)
    first_char_class = classes[starts]

    kinds = np.zeros(len(starts), np.uint8)
    capitalized = np.flatnonzero((first_char_class == _UPPER) & (ends - starts > 1))
    kinds[capitalized[classes[starts[capitalized] + 1] == _LOWER]] = NAME
    for kind, hashes in _SLOT_WORD_HASHES.items():
        kinds[_find_matching_indices(hashes, values)] = kind
    kinds[first_char_class == _DIGIT], kinds[first_char_class == _SIGN] = NUMBER, UNIT
    token_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(token_offsets))
    return Tokens(
        starts - text_starts,
        ends - text_starts,
        token_offsets,
        values,
        kinds,
        np.ones(len(kinds), np.int64),
    )


def build_token_variants(tokens: Tokens) -> list[Tokens]:
    """Return three variants: original, names as literals (for case-insensitive matching), and normalized.

    Normalization maps all pronouns to one token, moves a unit after its number, and merges a multi-token value
    into one slot, so "Tom pays $5 for his" matches "Mary Jane pays twenty-five euros for her".
    """
    case_insensitive = tokens._replace(kinds=tokens.kinds * (tokens.kinds != NAME))
    return [tokens, case_insensitive, _merge_adjacent_slots(_normalize_tokens(tokens))]


def _normalize_tokens(tokens: Tokens) -> Tokens:
    values = tokens.values.copy()
    kinds = tokens.kinds.copy()
    pronouns = _find_matching_indices(_PRONOUN_HASHES, tokens.values)
    values[pronouns], kinds[pronouns] = _PRONOUN_HASHES[0], LITERAL
    amounts = _find_adjacent_tokens(
        tokens, (kinds[:-1] == UNIT) & (kinds[1:] == NUMBER), gap=0
    )
    for field in (values, kinds):
        field[amounts - 1], field[amounts] = field[amounts], field[amounts - 1]
    return tokens._replace(values=values, kinds=kinds)


def _merge_adjacent_slots(tokens: Tokens) -> Tokens:
    """Merge same-kind slots one character apart. Names use their last word's hash, so "Then Tom" equals "Tom"."""
    kinds = tokens.kinds
    is_run_start = np.ones(len(tokens.kinds), bool)
    is_run_start[
        _find_adjacent_tokens(
            tokens, (kinds[:-1] == kinds[1:]) & (kinds[1:] != LITERAL), gap=1
        )
    ] = False
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(kinds))
    first = np.flatnonzero(
        is_run_start | np.repeat(run_lengths > _MAX_VALUE_TOKENS, run_lengths)
    )
    spans = np.diff(first, append=len(kinds))
    last = first + spans - 1
    offsets = np.searchsorted(first, tokens.offsets)
    values = np.where(
        kinds[first] == NAME, tokens.values[last], np.add.reduceat(tokens.values, first)
    )
    return Tokens(
        tokens.starts[first], tokens.ends[last], offsets, values, kinds[first], spans
    )


def _find_adjacent_tokens(
    tokens: Tokens, pair_mask: np.ndarray, gap: int
) -> np.ndarray:
    """Return the second index of each selected token pair that is ``gap`` characters apart in the same text."""
    second = np.flatnonzero(pair_mask) + 1
    return second[
        (tokens.starts[second] - tokens.ends[second - 1] == gap)
        & ~np.isin(second, tokens.offsets)
    ]


def _find_matching_indices(targets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of values found in a small target set, prefiltering with a lookup on the low 16 bits."""
    prefilter = np.bincount(targets.astype(np.uint16), minlength=1 << 16).astype(bool)
    candidates = np.flatnonzero(prefilter.take(values.astype(np.uint16)))
    return candidates[np.isin(values[candidates], targets)]


def compute_window_keys(
    tokens: Tokens, width: int, anchor_counts: Iterable[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return start indices and key hashes for all ``width``-token windows, including those that span texts.

    A window is keyed by its template. A template with more slots than literals would match any numeric table, so
    it is extended with *anchors*: the literals in and around it and their relative positions. Such a window gets
    a key per run of literals of each length in ``anchor_counts``, plus an exact-value key for copies without them.
    """
    template = tokens.values.copy()
    slots = np.flatnonzero(tokens.kinds)
    template[slots] = mix_bits(tokens.kinds[slots])
    hashes, slot_cumsum = hash_windows(template, width), lengths_to_offsets(
        tokens.kinds != LITERAL
    )
    ambiguous = np.flatnonzero(slot_cumsum[width:] - slot_cumsum[:-width] > width // 2)
    keys = [
        (starts, hashes[starts] + anchors)
        for starts, anchors in _iter_anchor_hashes(
            tokens, ambiguous, width, anchor_counts
        )
    ]
    hashes[ambiguous] = hash_windows(
        tokens.values[(ambiguous[:, None] + np.arange(width)).ravel()], width
    )[::width]
    starts, hashes = map(
        np.concatenate, zip((np.arange(len(hashes)), hashes), *keys, strict=True)
    )
    return starts, mix_bits(hashes)


def _iter_anchor_hashes(
    tokens: Tokens, starts: np.ndarray, width: int, anchor_counts: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per anchor count, yield window starts and hashes of the same-text literal runs covering a window's literals."""
    words = np.flatnonzero(tokens.kinds == LITERAL)
    text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
    word_offsets = np.searchsorted(words, tokens.offsets)
    word_start = np.searchsorted(words, starts)
    word_end = np.searchsorted(words, starts + width)
    for count in filter(None, anchor_counts):
        min_start = np.maximum(word_end - count, word_offsets[text_idx])
        n_runs = np.maximum(
            np.minimum(word_start, word_offsets[text_idx + 1] - count) - min_start + 1,
            0,
        )
        windows = np.repeat(starts, n_runs)
        positions = words[concat_ranges(min_start, n_runs)[:, None] + np.arange(count)]
        yield windows, mix_bits(
            tokens.values[positions] + (positions - windows[:, None]).view(np.uint64)
        ).sum(axis=1)


def required_anchor_counts(tokens: Tokens, widths: np.ndarray) -> np.ndarray:
    """Return the anchor count each text needs for a selective key: half a window, capped at its literal count."""
    return np.minimum(
        widths - widths // 2, segment_sums(tokens.kinds == LITERAL, tokens.offsets)
    )


def find_complete_windows(
    tokens: Tokens, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start token of every window contained in one text, given a width per text."""
    n_windows = np.maximum(np.diff(tokens.offsets) - widths + 1, 0)
    return parent_indices(n_windows), concat_ranges(tokens.offsets[:-1], n_windows)


def extract_slot_values(
    tokens: Tokens, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened slot values of all windows and each window's offset into them."""
    token_idx = starts[:, None] + np.arange(width)
    is_slot = tokens.kinds[token_idx] != LITERAL
    return tokens.values[token_idx[is_slot]].view(np.int64), lengths_to_offsets(
        is_slot.sum(axis=1)
    )


def _classify_chars(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's class and lowercase code point, computed once per distinct character."""
    unique_codes = np.append(np.arange(128), np.unique(codes[codes > 127]))
    classes = np.zeros(unique_codes[-1] + 1, np.uint8)
    lowercase_codes = np.zeros(unique_codes[-1] + 1, np.uint32)
    classes[unique_codes] = [
        _get_char_class(chr(code)) for code in unique_codes.tolist()
    ]
    lowercase_codes[unique_codes] = [
        ord(chr(code).casefold()[0]) for code in unique_codes.tolist()
    ]
    index = codes.astype(np.intp)
    return classes.take(index), lowercase_codes.take(index)


def _get_char_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Nd":
        return _DIGIT
    if category == "Sc" or character in "%°":
        return _SIGN
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return (
        _UPPER
        if category in ("Lu", "Lt")
        else _LOWER if category[0] in "LM" else _OTHER
    )
