"""The repositories and copyright holders in this module are synthetic test data."""

import itertools
import math
import textwrap
from collections import Counter

import pytest

from forecourt.llm.licence_matching import TemplateIndex
from forecourt.llm.licence_templates import TEMPLATES
from forecourt.llm.licences import SIMILARITY_THRESHOLD, match_licences, scan_licences
from forecourt.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    to_sorted_tuples,
    generate_text,
    read_docs,
    to_string_array,
    extract_words,
)

INDEX = TemplateIndex(TEMPLATES)
MIT = f"MIT License\n\nCopyright (c) 2020 Nobody\n\n{TEMPLATES['MIT'][-1]}\n\nKeep this notice."
APACHE = f"Apache License\n  Version 2.0, January 2004\n\n{generate_text(1, 900)}"


def as_header(wording):
    lines = [
        "Copyright 2020 Nobody. All rights reserved.",
        "",
        *textwrap.wrap(wording, 60),
    ]
    return "".join(f" * {line}\n" for line in lines) + f" */\n\n{generate_text(2, 300)}"


def test_every_template_matches_as_trailing_text_and_header_comment():
    for licence, templates in TEMPLATES.items():
        spdx_tagged_text = (
            f"// SPDX-License-Identifier: {licence}\n{generate_text(3, 50)}"
        )
        cases = [
            spdx_tagged_text,
            *map(as_header, templates),
            *[f"{generate_text(4, 500)} of the\n{template}" for template in templates],
        ]
        assert INDEX.match(to_string_array(*cases), SIMILARITY_THRESHOLD)[
            0
        ].to_pylist() == [licence] * len(cases)


def test_licence_like_phrases_do_not_match():
    cases = [
        "Released under the Moon License.",
        "a copy of the software",
        "All rights are human rights.",
        "version 2.0 of the app",
    ]
    assert INDEX.match(to_string_array(*cases), SIMILARITY_THRESHOLD)[
        0
    ].null_count == len(cases)


def test_similarity_equals_tf_idf_cosine():
    templates = {"A": ["use it as you wish, as you like"], "B": ["use it never"]}

    def count_terms(text):
        words = extract_words(text, r"\w+")
        return Counter([*words, *itertools.pairwise(words)])

    def compute_tf_idf(text):
        licence_terms = [
            {
                *count_terms(variants[0]),
                *count_terms(f"SPDX-License-Identifier: {name}"),
            }
            for name, variants in templates.items()
        ]
        weights = {
            t: (1 + math.log(n))
            * (1 + math.log(3 / (1 + sum(t in term_set for term_set in licence_terms))))
            for t, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    text = "Use it just as you wish as you like"
    expected = sum(
        weight * compute_tf_idf(templates["A"][0])[term]
        for term, weight in compute_tf_idf(text).items()
    )
    licence, similarity = TemplateIndex(templates).match(to_string_array(text), 0.1)
    assert (licence[0].as_py(), similarity[0].as_py()) == ("A", pytest.approx(expected))


@pytest.mark.together
def test_files_inherit_from_nearest_licence_file_in_repository(spark):
    cases = [
        ("r", "LICENSE", MIT, "MIT", "LICENSE", "own"),
        ("r", "a.py", "code", "MIT", "LICENSE", "inherited"),
        ("r", "a.py", "code", "MIT", "LICENSE", "inherited"),
        ("r", "./src//deep/b.py", None, "MIT", "LICENSE", "inherited"),
        ("r", "src/license.py", "", "MIT", "LICENSE", "inherited"),
        (
            "r",
            "src/c.c",
            as_header(TEMPLATES["GPL-2.0"][-1]),
            "GPL-2.0",
            "src/c.c",
            "own",
        ),
        ("r", "lib/COPYING.txt", APACHE, "Apache-2.0", "lib/COPYING.txt", "own"),
        (
            "r",
            "lib/LICENSE-notes.md",
            "see there",
            "Apache-2.0",
            "lib/COPYING.txt",
            "inherited",
        ),
        ("r", "lib/x/y/d.py", "code", "Apache-2.0", "lib/COPYING.txt", "inherited"),
        ("r", "library/e.py", "code", "MIT", "LICENSE", "inherited"),
        ("r", "closed/Licence", "Ask first.", None, "closed/Licence", "unrecognised"),
        ("r", "closed/f.py", "code", None, "closed/Licence", "unrecognised"),
        ("r", None, "code", None, None, "none"),
        ("r", "", MIT, "MIT", "", "own"),
        ("other", "lib/a.py", "code", None, None, "none"),
        (
            "both",
            "LICENSE-MIT",
            "Released under the MIT License.",
            "MIT",
            "LICENSE-MIT",
            "own",
        ),
        ("both", "LICENSE-APACHE", APACHE, "Apache-2.0", "LICENSE-APACHE", "own"),
        ("both", "a.py", "code", "Apache-2.0", "LICENSE-APACHE", "inherited"),
        (None, "LICENSE", APACHE, "Apache-2.0", "LICENSE", "own"),
        (None, "a/b.py", "code", "Apache-2.0", "LICENSE", "inherited"),
    ]
    schema = "doc_id long, repo string, path string, text string, licence string, directory string"
    files_df = create_small_dataframe(
        spark, [(None, *case[:3], "x", "y") for case in cases], schema
    )
    actual = (
        scan_licences(files_df)
        .select("repo", "path", "licence", "licence_path", "origin")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        case[:2] + case[3:] for case in cases
    )
    assert scan_licences(files_df.limit(0)).isEmpty()


@pytest.mark.together
def test_detects_licence_only_in_documents_with_a_notice(spark, medium):
    notices = {
        "MIT License": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    docs = read_docs(medium) + EDGE_CASE_DOCS
    expected = [
        (
            doc_id,
            next(
                (
                    licence
                    for phrase, licence in notices.items()
                    if phrase in (text or "")
                ),
                None,
            ),
        )
        for doc_id, text in docs
    ]
    actual = (
        match_licences(make_docs_df(spark, docs, "similarity"))
        .select("doc_id", "licence")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
