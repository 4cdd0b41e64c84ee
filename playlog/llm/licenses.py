"""License notice detection with fuzzy matching, to tolerate typos and corrupted text.

A notice that allows k edits is split into k + 1 seeds, so at least one must match exactly. A single
Aho-Corasick pass finds all seeds, and a fuzzy regex then verifies the text around each one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    sort_array,
    transform,
)

from playlog.llm.batches import sliced_udf
from playlog.llm.documents import read_table, sanitized_text

CHARACTERS_PER_EDIT = 10
MAX_EDITS = 3


@dataclass(frozen=True)
class LicenseNotice:
    """A notice with a lowercase ``wording``, of which only the bracketed part is fuzzy matched.

    Short names stay outside the brackets, since one edit turns them into another word. Every exact
    match of a ``base`` notice is reported. A ``fallback`` applies only if no other notice matches.
    """

    label: str
    wording: str
    base: bool = False
    fallback: bool = False

    @property
    def phrase(self) -> str:
        return self.wording.replace("[", "").replace("]", "")

    @property
    def edits(self) -> int:
        return min(MAX_EDITS, len(self.phrase) // CHARACTERS_PER_EDIT) * (
            "[" in self.wording
        )

    def seeds(self) -> list[tuple[int, str]]:
        """Split the phrase into ``edits + 1`` seeds, returned as (offset, seed) pairs."""
        offsets = [
            len(self.phrase) * i // (self.edits + 1) for i in range(self.edits + 2)
        ]
        return [(start, self.phrase[start:end]) for start, end in pairwise(offsets)]

    def pattern(self) -> regex.Pattern:
        """Compile a regex that finds the best whole-word match within the edit distance limit."""
        fuzzy_pattern = self.wording.replace("[", "(?:").replace(
            "]", f"){{e<={self.edits}}}"
        )
        return regex.compile(f"(?b)(?<= )(?! ){fuzzy_pattern}(?<! )(?= )")


# Optional Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "nc": ["noncommercial", "non commercial"],
    "nd": ["noderivatives", "no derivatives", "noderivs", "no derivative works"],
    "sa": ["sharealike", "share alike"],
}
_CC_COMBINATIONS = [[], ["nc"], ["nd"], ["sa"], ["nc", "nd"], ["nc", "sa"]]
# The first word of common SPDX identifiers.
_SPDX_FAMILIES = ["agpl", "apache", "bsd", "epl", "gpl", "isc", "lgpl", "mit", "mpl"]


def _creative_commons_notices() -> Iterator[LicenseNotice]:
    for conditions in _CC_COMBINATIONS:
        label = "-".join(["cc-by", *conditions])
        short_name = " ".join(["cc by", *conditions])
        for spellings in product(*map(_CC_CONDITIONS.get, conditions)):
            yield LicenseNotice(
                label, f"[{' '.join(['creative commons attribution', *spellings])}]"
            )
        yield LicenseNotice(label, f"[licensed under] {short_name}")
        yield LicenseNotice(label, f"[spdx license identifier] {short_name}")
        # Require a condition or a version, since a bare "cc by" could just as well refer to email.
        for version in [""] if conditions else [" 1 0", " 2 0", " 2 5", " 3 0", " 4 0"]:
            yield LicenseNotice(label, short_name + version)


# Names and boilerplate phrases of common licenses.
NOTICES = (
    LicenseNotice("mit", "mit [license]", base=True),
    LicenseNotice("apache", "[apache license]", base=True),
    LicenseNotice("gpl", "[general public license]", base=True),
    LicenseNotice("mit", "[permission is hereby granted free of charge]"),
    LicenseNotice("lgpl", "[lesser general public license]"),
    LicenseNotice("agpl", "[affero general public license]"),
    LicenseNotice("mpl", "[mozilla public license]"),
    LicenseNotice("epl", "[eclipse public license]"),
    LicenseNotice("bsd", "[redistribution and use in source and binary forms]"),
    LicenseNotice("bsd", "bsd [license]"),
    LicenseNotice("bsd", "bsd 2 [clause]"),
    LicenseNotice("bsd", "bsd 3 [clause]"),
    *(
        LicenseNotice(family, f"[spdx license identifier] {family}")
        for family in _SPDX_FAMILIES
    ),
    *_creative_commons_notices(),
    LicenseNotice("public-domain", "[released into the public domain]"),
    LicenseNotice("public-domain", "[spdx license identifier] unlicense"),
    LicenseNotice("public-domain", "cc0 1 0"),
    LicenseNotice("proprietary", "[all rights reserved]", fallback=True),
)

# Lowercase A-Z and map non-alphanumeric ASCII to spaces. Non-ASCII bytes count as word characters.
_NORMALIZATION_TABLE = bytes(
    code if code >= 0x80 else ord(chr(code).lower()) if chr(code).isalnum() else 0x20
    for code in range(256)
)
_WORD_PATTERN = regex.compile("[^ ]+")
_MATCH_SCHEMA = "struct<label:string,start:long,end:long,word:long,edits:int,score:double,base:boolean>"


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: LicenseNotice

    @property
    def is_base(self) -> bool:
        return self.notice.base and not self.edits


class NoticeFinder:
    """Finds license notices in a text after normalizing it to words separated by single spaces."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        seed_index: dict[str, list[tuple[LicenseNotice, int]]] = {}
        for notice in notices:
            for offset, seed in notice.seeds():
                seed_index.setdefault(seed, []).append((notice, offset + len(seed)))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()
        self._pattern = cache(LicenseNotice.pattern)

    def _verified(self, text: str) -> Iterator[_Match]:
        """Yield whole-word matches around seed hits. ``text`` must start and end with a space."""
        candidates = {
            (end_index + 1 - seed_end, notice)
            for end_index, entries in self._seeds.iter(text)
            for notice, seed_end in entries
        }
        for start, notice in candidates:
            end = start + len(notice.phrase)
            margin = notice.edits + 1
            if start > 0 and text.startswith(f" {notice.phrase} ", start - 1):
                yield _Match(start, end, 0, notice)
            elif match := self._pattern(notice).search(
                text, max(0, start - margin), end + margin
            ):
                yield _Match(*match.span(), sum(match.fuzzy_counts), notice)

    def _best(self, text: str) -> list[_Match]:
        """Keep all base matches and resolve other overlaps by phrase length, penalizing edits."""

        def priority_key(match: _Match) -> tuple:
            return (
                3 * match.edits - len(match.notice.phrase),
                match.start,
                match.notice.label,
            )

        covered, selected = bytearray(len(text)), []
        for match in sorted(set(self._verified(text)), key=priority_key):
            if match.is_base or not any(covered[match.start : match.end]):
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected.append(match)
        selected = [
            match for match in selected if not match.notice.fallback
        ] or selected
        return sorted(
            selected, key=lambda match: (match.start, match.end, match.notice.label)
        )

    def scan(self, text: bytes) -> dict:
        """Return the word count of a UTF-8 text and its notices, ordered by position."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        joined = b" ".join([b"", *words, b""]).decode()
        matches = self._best(joined)
        spans = (
            [word.span() for word in _WORD_PATTERN.finditer(normalized.decode())]
            if matches
            else []
        )
        findings, word_idx, cursor = [], -1, 0
        for match in matches:
            word_idx = word_idx + joined.count(" ", cursor, match.start)
            cursor = match.start
            findings.append(
                {
                    "label": match.notice.label,
                    "start": spans[word_idx][0],
                    "end": spans[word_idx + joined.count(" ", match.start, match.end)][
                        1
                    ],
                    "word": word_idx,
                    "edits": match.edits,
                    "score": 1 - match.edits / len(match.notice.phrase),
                    "base": match.is_base,
                }
            )
        return {"n_words": len(words), "notices": findings}


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of the license notices found in each text.

    Each notice has a ``label``, a ``start`` and exclusive ``end`` in code points, the index of its
    first ``word``, its number of ``edits``, and a ``score`` of 1 - edits / phrase length. Case and
    punctuation do not count as edits. Overlaps resolve to the more complete match, so a license
    keeps its conditions; "all rights reserved" is reported only if no license is found. Null and
    empty texts get a word count of 0 and an empty array.
    """

    def create_scanner():
        finder = NoticeFinder(notices)
        finding_type = pa.struct(
            {
                "label": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "word": pa.int64(),
                "edits": pa.int32(),
                "score": pa.float64(),
                "base": pa.bool_(),
            }
        )
        result_type = pa.struct(
            {"n_words": pa.int64(), "notices": pa.list_(finding_type)}
        )
        return lambda texts: pa.array(
            map(finder.scan, texts.cast(pa.binary()).to_pylist()),
            result_type,
            size=len(texts),
        )

    scan_udf = sliced_udf(
        create_scanner, f"struct<n_words:long,notices:array<{_MATCH_SCHEMA}>>"
    )
    return docs.withColumn("notices", scan_udf(sanitized_text())).withColumns(
        {"n_words": col("notices.n_words"), "notices": col("notices.notices")}
    )


def _join_labels(notices: Column) -> Column:
    return array_join(sort_array(array_distinct(notices["label"])), ",")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, from exact base matches and from all matches."""
    notices = col("notices")
    base_notices = F.filter(notices, lambda notice: notice.base)
    spans = transform(notices, lambda x: concat_ws(":", x.label, x.start, x.end))
    return find_notices(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        _join_labels(base_notices).alias("base_labels"),
        _join_labels(notices).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
        array_join(spans, ",").alias("spans"),
    )
