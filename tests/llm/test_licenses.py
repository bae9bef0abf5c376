"""Tests for patience alignment and license scanning on synthetic texts with intact and deliberately altered notices."""

from __future__ import annotations

from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodgerank.llm.jobs import document_licenses
from lodgerank.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from lodgerank.llm.licenses import scan_licenses
from lodgerank.llm.patience import align, longest_increasing
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_key,
    documents,
    replace_random_words,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

MIT_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)

# Maps each notice, as it appears in documents, to its license.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def run_license_scan(spark, texts, **kwargs) -> list:
    results = collect_by_key(scan_licenses(make_documents(spark, texts), **kwargs))
    return [results[doc_id] for doc_id in range(len(texts))]


@given(st.permutations(range(9)))
def test_finds_longest_increasing_subsequence(permutation):
    lengths = []
    for value in permutation:
        lengths.append(
            1
            + max(
                (
                    length
                    for length, previous in zip(lengths, permutation)
                    if previous < value
                ),
                default=0,
            )
        )
    subsequence = longest_increasing(list(enumerate(permutation)))
    assert len(subsequence) == max(lengths) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(subsequence)
    )


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_pairs_equal_tokens_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


def test_aligns_repeated_tokens_between_anchors():
    assert align("xAqtqBqtqC", "AtBtC") == [(1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


def test_each_template_matches_only_its_own_license(spark):
    results = run_license_scan(
        spark,
        [
            f"{generate_text(1, 30)}\n{template.text}\n{generate_text(2, 30)}"
            for template in TEMPLATES
        ],
    )
    assert [row.license for row in results] == [
        template.license for template in TEMPLATES
    ]
    assert {(row.coverage, len(row.matches)) for row in results} == {(1, 1)}


@pytest.mark.parametrize(
    ("name", "ending"),
    [
        ("MIT", "OTHER DEALINGS IN THE SOFTWARE"),
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "unlicense.org"),
    ],
)
def test_spans_and_coverage_include_disclaimer(spark, name, ending):
    full_text = " ".join(
        max(
            (template.text for template in TEMPLATES if template.license == name),
            key=len,
        ).split()
    )
    # Build synthetic variants with the disclaimer removed or rewritten.
    truncated_text = full_text.partition(" SOFTWARE IS PROVIDED")[0].rpartition(" ")[0]
    intact_row, *altered_rows = run_license_scan(
        spark,
        [
            f"{full_text} {generate_text(1, 30)}",
            truncated_text,
            f"{truncated_text} We guarantee that it works.",
        ],
    )
    (match,) = intact_row.matches
    assert (match.license, match.start, match.coverage) == (name, 0, 1) and full_text[
        : match.end
    ].endswith(ending)
    assert all(row.license == name and 0 < row.coverage < 0.8 for row in altered_rows)


def test_distinguishes_spdx_tags_and_license_versions(spark):
    cases = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "# SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
        "SPDX-License-Identifier: Zlib": None,
        "Text is available under CC BY-SA 3.0; more terms may apply.": "CC-BY-SA-3.0",
        "Licensed under CC BY 2.5": "CC-BY-2.5",
        "Licensed under CC BY-NC 3.0. 4.0 stars": "CC-BY-NC-3.0",
    }
    assert [row.license for row in run_license_scan(spark, list(cases))] == list(
        cases.values()
    )


def test_tolerates_small_edits_and_reformatting_but_rejects_scrambled_text(spark):
    commented_text = "\n".join(f" * {word.upper()}" for word in MIT_TEXT.split())
    edited_text = MIT_TEXT.replace(
        "any person", "any person of the kind that we like"
    ).replace("merge, publish,", "")
    texts = [
        replace_random_words(MIT_TEXT, 0, 8),
        commented_text,
        edited_text,
        replace_random_words(MIT_TEXT, 0, 40),
        " ".join(MIT_TEXT.split()[::-1]),
    ]
    texts += [
        "Released under the old License, mit Zucker.",
        "All the rights that we never reserved",
    ]
    results = run_license_scan(spark, texts)
    assert [row.license for row in results] == ["MIT"] * 3 + [None] * 4
    assert [row.coverage for row in results[:3]] == [
        (163 - 8) / 163,
        1,
        (163 - 2) / 163,
    ]


def test_finds_adjacent_notices_with_correct_offsets(spark):
    prefix = "İß \U0001f600 " + generate_text(1, 100_000) + " "
    text = prefix + "Released under the MIT License. " * 2 + "All rights reserved."
    (row,) = run_license_scan(spark, [text])
    matched_spans = [
        (match.license, text[match.start : match.end]) for match in row.matches
    ]
    assert matched_spans == [("MIT", "Released under the MIT License")] * 2 + [
        (ALL_RIGHTS_RESERVED, "All rights reserved")
    ]
    assert row.license == "MIT"


def test_handles_custom_templates_edge_cases_and_conflicting_columns(spark):
    docs = documents(
        spark, [(None, None), (1, ""), *[(2, "for use in our house only")] * 2]
    )
    result_df = scan_licenses(
        with_conflicting_columns(docs, "license"),
        [LicenseTemplate("House", "For use in this house only")],
    )
    assert_conflicting_columns_preserved(result_df)
    actual = sorted(
        (row.coverage, row.license, len(row.matches)) for row in result_df.collect()
    )
    assert actual == [(0, None, 0)] * 2 + [(pytest.approx(5 / 6), "House", 1)] * 2
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_finds_sample_notices_without_false_positives(spark, corpus_dir):
    results = collect_by_key(document_licenses(spark, corpus_dir))
    assert {row.license for row in results.values()} == {None, *NOTICES.values()}
    for row in read_sample_rows(corpus_dir):
        detected_licenses = {
            span.split(":")[0]
            for span in results[row["doc_id"]].spans.split(",")
            if span
        }
        assert detected_licenses >= {
            name for notice, name in NOTICES.items() if notice in row["text"]
        }
        assert not detected_licenses or any(
            word in row["text"].lower() for word in ("license", "reserved")
        )
