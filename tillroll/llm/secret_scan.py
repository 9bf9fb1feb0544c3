"""Detect and redact secrets, using fixed patterns and the guess cost of values found in credential contexts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import slice_batches
from tillroll.llm.guess_cost import (
    LONGEST_WORD,
    SHORTEST_WORD,
    find_min_cost_segmentation,
    guess_bits,
    word_ranks,
)
from tillroll.llm.rows import sanitize_utf8

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "weak", "strong")

# Maps each pattern kind to (regex, minimum secret length). The last capture group is the secret.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
_SECRET_KEYWORDS = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|secret|private)[ _-]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|(<[^<>\n]+>)|([^\s"']*[^\s"'.,;:)]))"""
# Config contexts (assignments, CLI flags, URLs), where any value other than a placeholder is a credential.
_CONFIG_PATTERNS = [
    re.compile(
        rf"""(?ai)(?:{_SECRET_KEYWORDS})["']?[ \t]*(?::=|=>|[:=])[ \t]*{_VALUE_PATTERN}"""
    ),
    re.compile(rf"(?ai)--(?:{_SECRET_KEYWORDS}) +(?!-){_VALUE_PATTERN}"),
    re.compile(r"://[^\s/:@]+:([^\s/@]+)@"),
]
# Prose contexts, where the matched value may be just an ordinary word.
_PROSE_PATTERNS = [
    re.compile(rf"(?ai)(?:{_SECRET_KEYWORDS}) +(?:is|was):? +{_VALUE_PATTERN}"),
    re.compile(r"(?ai)\bbearer +([A-Z0-9._~+/=-]*[A-Z0-9_~+/=-])"),
]
_PLACEHOLDER = re.compile(
    r"\$[A-Z_]+|\$?\{.*\}|<.*>|\[.*\]|%.*%|[*xX.#_-]+|[\w.]+[(\[].*"
)
_ORDINARY_WORD = re.compile(r"[^\W\d_]+(?:[-' ][^\W\d_]+)*[!?]?")
_MIN_VALUE_LENGTH = 6
# Every match of the detection patterns above contains one of these. Arrow finds them much faster than ``re``.
_PREFILTER_PATTERN = rf"(?i:{_SECRET_KEYWORDS}|bearer )|://|AKIA|[0-9a-f]{{24}}"

_FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, guess_bits: double>>"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("guess_bits", pa.float64()),
        ]
    )
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    guess_bits: float | None = None


def build_word_ranks(docs: DataFrame, n_words: int = 30_000) -> dict[str, int]:
    """Build a ranked attack dictionary: common passwords, then the ``n_words`` most frequent words in the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes=1 << 23, max_rows=1 << 16):
            token_counts = pc.value_counts(
                pc.ascii_split_whitespace(batch["text"]).flatten()
            )
            words = pc.utf8_lower(
                pc.ascii_trim(token_counts.field("values"), ".,;:!?\"'()")
            )
            is_word = pc.match_substring_regex(
                words, rf"^\pL{{{SHORTEST_WORD},{LONGEST_WORD}}}$"
            )
            counts = pa.table(
                {"word": words, "n": token_counts.field("counts")}
            ).filter(is_word)
            yield from counts.group_by("word", use_threads=False).aggregate(
                [("n", "sum")]
            ).to_batches()

    partial_counts = docs.select(sanitize_utf8()).mapInArrow(
        count_words, "word string, n_sum long"
    )
    ranked = (
        partial_counts.groupBy("word")
        .agg(F.sum("n_sum").alias("n"))
        .where("n > 1")
        .orderBy(F.desc("n"), "word")
    )
    return word_ranks(ranked.limit(n_words).toArrow()["word"].to_pylist())


def find_secrets(
    ranks: Mapping[str, int],
    text_column: str = "text",
    strong_bits: float = 50.0,
    whole_matches: bool = False,
) -> Column:
    """Return the findings in a text column: ``kind``, ``start`` and ``end`` in code points, and ``guess_bits``.

    ``assign`` is a value assigned to a password, secret, token or API key; ``access`` is a cloud access key; ``hex``
    is a long hexadecimal string. Values in credential contexts are also scored with ``find_min_cost_segmentation``:
    ``strong`` if the guess cost is at least ``strong_bits``, and ``weak`` otherwise. This scoring skips placeholders,
    as well as ordinary words in prose such as "the password is required".

    A finding spans only the secret. With ``whole_matches``, an ``assign`` finding starts at the key name instead.

    Findings may overlap and are sorted by start offset, then in ``KINDS`` order. Null or empty text has no findings.
    Only the text is read, so ids, duplicate rows and other columns do not affect the result.
    """

    def scan_all(texts):
        findings = [
            scan(text, ranks, strong_bits, whole_matches) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(findings, _FINDINGS_ARROW_TYPE)

    return F.arrow_udf(scan_all, _FINDINGS_TYPE)(sanitize_utf8(text_column))


def redact_secrets(
    docs: DataFrame,
    ranks: Mapping[str, int],
    mask: str = "[SECRET]",
    strong_bits: float = 50.0,
) -> DataFrame:
    """Replace each contiguous run of findings in ``text`` with ``mask``, and update ``n_chars`` for changed rows.

    All rows and columns are preserved. Texts without findings, including null and empty ones, are unchanged.
    """

    def redact_all(texts):
        candidates = _prefilter_texts(texts)
        return pa.array(
            [
                text and _mask_findings(text, scan(text, ranks, strong_bits), mask)
                for text in candidates
            ],
            pa.string(),
        )

    redacted = F.arrow_udf(redact_all, "string")(sanitize_utf8())
    updates = {"text": F.coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(F.length(redacted), "n_chars")
    return docs.withColumns(updates)


def scan(
    text: str, ranks: Mapping[str, int], strong_bits: float, whole_matches: bool = False
) -> list[Finding]:
    """Scan a single text for secrets. See ``find_secrets`` for the detection rules."""
    findings = []
    for kind, (pattern, min_length) in _PATTERNS.items():
        matches = (
            match
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        )
        findings += [
            Finding(kind, *match.span(0 if whole_matches else pattern.groups))
            for match in matches
        ]
    is_config_by_span = dict.fromkeys(
        _find_spans(_PROSE_PATTERNS, text), False
    ) | dict.fromkeys(_find_spans(_CONFIG_PATTERNS, text), True)
    for (start, end), is_config in is_config_by_span.items():
        value = text[start:end]
        if len(value) < _MIN_VALUE_LENGTH or _PLACEHOLDER.fullmatch(value):
            continue
        segments = find_min_cost_segmentation(value, ranks)
        is_prose = _ORDINARY_WORD.fullmatch(value) and (
            value[1:].islower() or value.isupper()
        )
        if (
            is_config
            or not is_prose
            or all(segment.kind in ("walk", "repeat") for segment in segments)
        ):
            bits = guess_bits(segments)
            findings.append(
                Finding("strong" if bits >= strong_bits else "weak", start, end, bits)
            )
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _find_spans(patterns: list[re.Pattern], text: str) -> list[tuple[int, int]]:
    return [
        match.span(match.lastindex)
        for pattern in patterns
        for match in pattern.finditer(text)
    ]


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, with None for those that cannot contain a secret."""
    # Avoid Arrow's if_else: it corrupts the strings of a sliced array when the other branch is null.
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    candidates = iter(texts.filter(candidate_mask).to_pylist())
    return [
        next(candidates) if is_candidate else None
        for is_candidate in candidate_mask.to_pylist()
    ]


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str | None:
    """Return the text with its findings replaced by ``mask``, or None if there are no findings."""
    parts, cursor = [], 0
    for finding in findings:
        if finding.start > cursor or not parts:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]]) if findings else None
