"""Test the pruned licence scan against comparing every text window with every template."""

import random
import re
from fractions import Fraction
from itertools import pairwise

from lotwash.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    NAME_TEMPLATES,
    TEMPLATES,
    TEXT_TEMPLATES,
)
from lotwash.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)

FILLER = " ".join(generate_words(random.Random(0), 400))

# Synthetic notices mapped to their expected licences.
NOTICES = {
    "This software is released under the MIT license, so have fun.": ["MIT"],
    "Our parser (MIT-licensed) is small.": ["MIT"],
    "License: ISC": ["ISC"],
    "The code is available under the Apache 2.0 licence from our site.": ["Apache-2.0"],
    "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
    "Licensed under the Apache License, Version 7.3.": ["Apache"],
    "Licensed under the GNU General Public License, version 1.": ["GPL-1.0"],
    "You may copy it under the terms of the GNU GPLv3 or later.": ["GPL-3.0"],
    "It falls under version 2 of the GNU General Public License.": ["GPL-2.0"],
    "Covered by the GNU Lesser General Public License v2.1.": ["LGPL-2.1"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0"],
    "Text is available under CC BY-SA 4.0 unless noted.": ["CC-BY-SA-4.0"],
    "A Creative Commons Attribution Non-Commercial No Derivs 3.0 photo.": [
        "CC-BY-NC-ND-3.0"
    ],
    "See the Creative Commons Attribution-ShareAlike License; terms may apply.": [
        "CC-BY-SA"
    ],
    "Use of it is governed by a 3-clause BSD license.": ["BSD-3-Clause"],
    "Take the MIT license or the Mozilla Public License 2.0.": ["MIT", "MPL-2.0"],
    "Copyright 2020 Nobody, all rights reserved by them": [ALL_RIGHTS_RESERVED],
    "I studied at MIT. License plates are my hobby.": [],
    "Our server runs Apache 2.0, and my driving license is under the seat.": [],
}


def bigrams(text):
    """Return normalized word bigrams, with None at sentence boundaries.

    Only handles the simple spellings used in these tests.
    """
    text = re.sub(
        r"\b(the\s+terms\s+of|the|an?|version)\b|\bv\.|(?<=\d)\.0\b", "", text.lower()
    )
    text = re.sub(r"\b(non|no|share)(commercial|deriv|alike)", r"\1 \2", text)
    text = re.sub(r"\b(licen)[cs]ed?\b|\b(deriv)atives?", r"\1\2", text)
    words = re.findall(r"[a-z]+|\d+(?:\.\d+)*|\.(?=\s)", text)
    return [None if "." in pair else pair for pair in pairwise(words)]


def find_template_matches(text, templates):
    text_bigrams = bigrams(text)
    for name, template_bigrams, required_bigrams, length in templates:
        hits = [
            pos for pos, bigram in enumerate(text_bigrams) if bigram in template_bigrams
        ]
        for first, last in (
            (a, b) for a in hits if a - 1 not in hits for b in hits if b >= a
        ):
            window = set(text_bigrams[first : last + 1]) - {None}
            dice = Fraction(
                2 * len(window & template_bigrams), len(window) + len(template_bigrams)
            )
            is_valid_window = last + 1 not in hits and last - first + 1 <= 1.5 * length
            if (
                is_valid_window
                and dice >= Fraction(4, 5)
                and required_bigrams <= window
            ):
                yield first, last, (float(dice), len(template_bigrams), name)


def brute_force(doc_id, text, templates):
    selected = []
    for first, last, match in sorted(find_template_matches(text, templates)):
        span = set(range(first, last + 1))
        overlapping = [
            prev
            for prev in selected
            if 2 * len(prev[0] & span) > max(len(prev[0]), len(span))
        ]
        if all(match > other for _, other in overlapping):
            selected = [prev for prev in selected if prev not in overlapping] + [
                (span, match)
            ]
    names = {match[2] for _, match in selected}
    most_specific = [
        m for _, m in selected if not any(name.startswith(f"{m[2]}-") for name in names)
    ]
    dice, _, name = max(most_specific, default=(None, 0, None))
    return doc_id, name, dice, sorted({match[2] for match in most_specific})


def test_matches_brute_force_on_multiline_documents(spark):
    rng = random.Random(3)

    def mutate_template(template):
        words = re.sub("<<|>>", "", template).split(" ")
        for _ in range(rng.randint(0, 1 + len(words) // 6)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 2)
            )
        return " ".join(words)

    def generate_document():
        sampled = [
            rng.choice(
                rng.choice([TEXT_TEMPLATES[:8], TEXT_TEMPLATES, NAME_TEMPLATES])
            )[1]
            for _ in range(2)
        ]
        parts = [
            *map(mutate_template, sampled),
            *(" ".join(generate_words(rng, 7)) for _ in range(2)),
            "in no",
        ]
        return "".join(
            part + rng.choice(["\n", " ", ". "]) for part in rng.sample(parts, 5)
        )

    templates = []
    for name, template in TEMPLATES:
        required_bigrams = {
            b
            for phrase in re.findall("(?s)<<(.*?)>>", template)
            for b in bigrams(phrase)
        }
        templates.append(
            (
                name,
                set(bigrams(template)) - {None},
                required_bigrams,
                len(bigrams(template)),
            )
        )
    rows = [(doc_id, generate_document()) for doc_id in range(400)]
    expected = [brute_force(*row, templates) for row in rows]
    assert sum(row[1] is None for row in expected) > 10
    assert sum(0.8 <= (row[2] or 0) < 1 for row in expected) > 30
    assert_same_rows(scan_licenses(documents(spark, rows)), expected)


def test_detects_embedded_notices_with_correct_version(spark):
    texts = [f"{FILLER} {notice} {FILLER}" for notice in NOTICES]
    results = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    assert {notice: results[i].licenses for i, notice in enumerate(NOTICES)} == NOTICES


def test_detects_full_license_texts_in_any_layout(spark):
    license_texts = {
        name: re.sub("<<|>>", "", template) for name, template in TEXT_TEMPLATES
    }
    layouts = [
        lambda text: "\n".join([FILLER, text.replace("\n\n", "\n"), FILLER]),
        lambda text: " ".join([FILLER, *text.upper().split(), FILLER]),
        lambda text: "\n\n".join([FILLER, re.sub("(?m)^", " * ", text), FILLER]),
    ]
    cases = [
        (name, layout(text))
        for name, text in license_texts.items()
        for layout in layouts
    ]
    combined_licenses = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"]
    texts = [text for _, text in cases] + [
        "\n".join(license_texts[name] for name in combined_licenses * 3)
    ]
    results = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    assert [results[i].licenses for i in range(len(texts))] == [
        [n] for n, _ in cases
    ] + [combined_licenses]
    assert all(row.dice > 0.9 for row in results.values())


def test_edge_case_rows_and_custom_templates(spark):
    templates = [
        ("A", "do as you like"),
        ("B", "Do as you like!"),
        ("C", "word"),
        ("D", ""),
    ]
    long_text = f"{FILLER}\n\n" * 200 + "do as you like " * 20_000
    rows = [(1, None), (2, ""), (3, "word"), (None, "do as you like")] + [
        (4, long_text)
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        scan_licenses(docs, templates),
        [(doc_id, None, None, []) for doc_id in (1, 2, 3)]
        + [(doc_id, "B", 1.0, ["B"]) for doc_id in (None, 4, 4)],
    )
    assert scan_licenses(docs, []).where("license IS NOT NULL").count() == 0
    assert scan_licenses(docs.limit(0)).count() == 0


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, small_dir):
    plan = get_physical_plan(
        scan_licenses(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
