"""Tests for secret and licence scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from playlog.llm import licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    add_conflicting_columns,
    write_documents,
)

FAKE_HEX_SECRET = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP012345"
FAKE_VENDOR_TOKEN = "ghp_" + "MadeUpForThisTest0123"

SECRET_TEXTS = [
    f'🙂 é token = "{FAKE_HEX_SECRET}" and {FAKE_HEX_SECRET[:31]} and {FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:15]}',
    "PassWord:abcdefgh passwd=abcdefg API_KEY'  :  'a+b/c_d.e=f-g apikey=12345678",
    "token=token: abcdefghij secret=secret=abcdefgh toKen=abcdefghij ſecret=abcdefghij",
    f"{FAKE_ACCESS_KEY}{FAKE_ACCESS_KEY}x{FAKE_HEX_SECRET}G{FAKE_HEX_SECRET}{FAKE_HEX_SECRET}",
    f"{generate_text(random.Random(0), 40_000)} secret={FAKE_ACCESS_KEY}",
    " ".join(f"token={i:08}x" for i in range(2_000)),
]


def reference_secret_spans(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def reference_match_positions(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    matches = [
        (start, label)
        for label, phrase in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_positions_match_reference(spark, tmp_path):
    texts = [
        "MIT License",
        "é MIT_license; mit -- LICENSE, the Apache\nLicense",
        "submit license, mit licenses, mit license",
        "GNU Lesser General Public License and general public license",
        f"{generate_text(random.Random(0), 40_000)} mit license",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    labels_df = licenses.license_labels(
        spark,
        write_documents(add_conflicting_columns(documents(spark, rows)), tmp_path),
    )
    columns = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    assert_rows_equal(
        labels_df.select(*columns).collect(),
        [(i, *reference_match_positions(text)) for i, text in rows],
    )
    rows_by_id = {row.doc_id: row for row in labels_df.collect()}
    assert (rows_by_id[103].labels, rows_by_id[103].score) == ("gpl,lgpl", 1.0)
    assert (rows_by_id[0].labels, rows_by_id[0].score) == ("", 0.0)


@pytest.mark.parametrize(
    "text, label, span, edits",
    [
        ("🙂 under the MIT Licence.", "mit", "MIT Licence", 1),
        ("an Apach License here", "apache", "Apach License", 1),
        ("Genral  Pubic-License", "gpl", "Genral  Pubic-License", 2),
        ("(Licensed under CC BY-NC 4.0)", "cc-by-nc", "Licensed under CC BY-NC", 0),
        ("Allrights reserved", "proprietary", "Allrights reserved", 1),
    ],
)
def test_fuzzy_match_returns_label_span_and_edit_distance(text, label, span, edits):
    (match,) = licenses.NoticeFinder(licenses.NOTICES).scan(text.encode())["notices"]
    assert (match["label"], text[match["start"] : match["end"]], match["edits"]) == (
        label,
        span,
        edits,
    )


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Creative Commons Attribution-NoDerivatives 4.0", ["cc-by-nd"]),
        ("Creative Comons Attribution-NonCommercial-ShareAlike", ["cc-by-nc-sa"]),
        (
            "CC BY-ND 4.0, CC BY-NC-ND and CC BY 4.0",
            ["cc-by-nd", "cc-by-nc-nd", "cc-by"],
        ),
        ("SPDX-License-Identifier: GPL-3.0", ["gpl"]),
        ("SPDX-Licence-Identifier: LGPL-2.1", ["lgpl"]),
        (
            "All rights reserved. Redistribution and use in source and binary forms",
            ["bsd"],
        ),
        ("(c) 2024. All rights reserved.", ["proprietary"]),
        ("does it license the patent", []),
        ("a kit license, a bsd 4 clause, and cc by mail", []),
    ],
)
def test_handles_license_variants_spdx_tags_and_near_misses(text, labels):
    matches = licenses.NoticeFinder(licenses.NOTICES).scan(text.encode())["notices"]
    assert [match["label"] for match in matches] == labels


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def split_notice(notice):
    """Split a notice into its exact-match prefix, fuzzy-match part and exact-match suffix."""
    return [*re.split(r"[][]", notice.wording), "", ""][:3]


def reference_min_edit_distance(notice, text):
    """Return the minimum edit distance from the notice to any word span, or None if over its limit."""
    (prefix, fuzzy_part, suffix), words = split_notice(notice), text.split()
    spans = (
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    )
    distances = [
        edit_distance(fuzzy_part, span[len(prefix) : len(span) - len(suffix)])
        for span in spans
        if abs(len(span) - len(notice.phrase)) <= notice.edits
        and span.startswith(prefix)
        and span.endswith(suffix)
    ]
    return min(
        (distance for distance in distances if distance <= notice.edits), default=None
    )


def test_seeded_search_matches_brute_force_edit_distance():
    rng, seen_distances = random.Random(23), set()
    for notice in licenses.NOTICES:
        finder = licenses.NoticeFinder([notice])
        for _ in range(25):
            # Corrupt the phrase at any position, sometimes exceeding the notice's edit limit.
            chars = list(notice.phrase)
            for i in rng.sample(range(len(chars)), rng.randint(0, notice.edits + 1)):
                chars[i] = rng.choice(["q", " ", chars[i] + "q", "q" + chars[i], ""])
            text = f"before a {''.join(chars)} e after"
            distances = [
                match["edits"] for match in finder.scan(text.encode())["notices"]
            ]
            assert min(distances, default=None) == reference_min_edit_distance(
                notice, text
            ), text
            seen_distances.add(min(distances, default=None))
    assert seen_distances == {None, 0, 1, 2, 3}


def test_seeded_search_finds_all_notices_within_edit_limit():
    rng = random.Random(4)
    for notice in licenses.NOTICES:
        finder = licenses.NoticeFinder([notice])
        for _ in range(40):
            # Corrupt the inside of the phrase with substitutions, insertions and deletions.
            chars, (prefix, fuzzy_part, _) = list(notice.phrase), split_notice(notice)
            for i in rng.sample(
                range(len(prefix) + 1, len(prefix + fuzzy_part) - 1), notice.edits
            ):
                chars[i] = rng.choice(["q", chars[i] + "q", ""])
            text = f"before {''.join(chars)} after"
            # Deleting a whole word also removes its space, which exceeds the edit limit by one.
            assert finder.scan(text.encode())["notices"] or "  " in text
        assert not finder.scan(generate_text(rng, 300, "de").encode())["notices"]
