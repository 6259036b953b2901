"""Detect short licence notices in texts using fuzzy matching.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one exact
seed. An Aho-Corasick automaton finds all seeds in one pass, and a fuzzy regex then verifies a small
window around each hit. Texts and notices are compared as words joined by single spaces.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import to_utf8_bytes, map_text_column

# Matches runs of digits, letters and non-ASCII characters. Expects ASCII-lowercased text.
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEPARATORS_TO_SPACE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else 32 for byte in range(256)
)

SPAN_SCHEMA = """struct<label string, phrase string, edits int, similarity double,
                 first_word long, last_word long, start long, end long>"""


@dataclass(frozen=True)
class Notice:
    """A lowercase phrase that identifies a licence, and the maximum edit distance for a match.

    Notices in a ``family`` differ by a few letters, so only the closest overlapping match is kept.
    ``name`` is a short word that must match exactly, as one edit would make it an ordinary word.
    """

    label: str
    phrase: str
    max_edits: int
    family: str | None = None
    name: str = ""


LICENSE_NAMES = (
    Notice("mit", "mit license", 1, name="mit"),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
)
# Phrases that declare widely used licences.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1, name="bsd"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc", "creative commons", 1),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("cc-by", "under cc by", 0, "cc"),
    Notice("cc-by-sa", "under cc by sa", 1, "cc"),
    Notice("cc-by-nd", "under cc by nd", 1, "cc"),
    Notice("cc-by-nc", "under cc by nc", 1, "cc"),
    Notice("cc-by-nc-sa", "under cc by nc sa", 1, "cc"),
    Notice("cc-by-nc-nd", "under cc by nc nd", 1, "cc"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2, name="right"),
)


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: Notice


class NoticeMatcher:
    """Matches notices using exact seed lookup followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]):
        self._seeds = ahocorasick.Automaton()
        self._patterns = {}
        for notice in notices:
            phrase, n_seeds = notice.phrase, notice.max_edits + 1
            if (
                phrase != " ".join(WORD_PATTERN.findall(phrase))
                or len(phrase) < n_seeds
            ):
                raise ValueError(
                    f"{phrase!r} must be lower-case words, longer than its edits"
                )
            for start, end in pairwise(
                len(phrase) * n // n_seeds for n in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, end)])
            self._patterns[notice] = [
                regex.compile(rf"(?<= )(?=[^ ])(?:{phrase}){{e<={edits}}}(?<! )(?= )")
                for edits in range(n_seeds)
            ]
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        """Return the text's word count and the spans of matched notices."""
        lowered = text.lower()
        words = lowered.translate(_SEPARATORS_TO_SPACE).split()
        matches = _resolve_overlapping_matches(
            set(self._matches(f" {b' '.join(words).decode()} "))
        )
        return len(words), (
            _matches_to_spans(matches, lowered.decode()) if matches else []
        )

    def _matches(self, normalised_text: str) -> Iterator[_Match]:
        """Yield the match with the fewest edits around each seed hit in the normalised text."""
        for end_index, candidates in (
            self._seeds.iter(normalised_text) if self._patterns else ()
        ):
            for notice, seed_end in candidates:
                start = end_index + 1 - seed_end
                padding = notice.max_edits + 1
                window_start = max(start - padding, 0)
                window = normalised_text[
                    window_start : start + len(notice.phrase) + padding
                ]
                for edits, pattern in enumerate(self._patterns[notice]):
                    if (
                        match := pattern.search(window)
                    ) and f" {notice.name}" in f" {match[0]}":
                        yield _Match(
                            window_start + match.start(),
                            window_start + match.end(),
                            edits,
                            notice,
                        )
                        break


def _resolve_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Resolve overlaps within a notice or family, preferring fewer edits, then longer phrases."""

    def sort_key(match: _Match) -> tuple:
        return (
            match.edits,
            -len(match.notice.phrase),
            match.start,
            match.end,
            match.notice.label,
        )

    covered, selected = set(), []
    for match in sorted(matches, key=sort_key):
        group_key = match.notice.family or match.notice
        positions = {(group_key, offset) for offset in range(match.start, match.end)}
        if covered.isdisjoint(positions):
            covered |= positions
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


def _matches_to_spans(matches: list[_Match], text: str) -> list[dict]:
    """Map matches in the normalised text to word indices and character offsets in the original."""
    word_spans = [word.span() for word in WORD_PATTERN.finditer(text)]
    normalised_starts = list(
        accumulate((end - start + 1 for start, end in word_spans), initial=1)
    )
    spans = []
    for start, end, edits, notice in matches:
        first_word, last_word = (
            bisect_right(normalised_starts, offset) - 1 for offset in (start, end - 1)
        )
        spans.append(
            {
                "label": notice.label,
                "phrase": notice.phrase,
                "edits": edits,
                "similarity": 1 - edits / len(notice.phrase),
                "first_word": first_word,
                "last_word": last_word,
                "start": word_spans[first_word][0],
                "end": word_spans[last_word][1],
            }
        )
    return spans


def find_notices(docs_df: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all notice ``spans`` for each row, without a shuffle.

    Each span has the notice's label and phrase, the edit distance, the first and last word indices
    and the code point range ``[start, end)``, all zero-based. Matches align with word boundaries.

    Null and empty texts have no words or spans, and long texts are not truncated. Duplicate rows
    and null IDs are preserved. Empty input gives an empty result, and other columns are ignored
    regardless of name.
    """
    matcher = NoticeMatcher(notices)

    def scan_batch(texts: pa.Array) -> dict:
        n_words, spans = zip(*map(matcher.scan, to_utf8_bytes(texts)))
        return {"n_words": n_words, "spans": spans}

    texts_df = docs_df.select(corpus.doc_id(), corpus.text_or_empty())
    return map_text_column(
        texts_df, scan_batch, f"n_words long, spans array<{SPAN_SCHEMA}>"
    )
