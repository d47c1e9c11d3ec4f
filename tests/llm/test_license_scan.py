"""Tests for license detection against brute-force scoring of every passage and template pair."""

import random
import re
from itertools import pairwise
from pathlib import Path

import pytest

from grantlake.llm import queries
from grantlake.llm.license_scan import scan_licenses
from grantlake.llm.license_templates import TEMPLATES
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    assert_rows,
    apply_random_edits,
    make_documents_df,
    random_text,
    read_table_rows,
)

LICENSE_FILES = {
    path.stem: path.read_text("utf-8")
    for path in (Path(__file__).parent / "licenses").glob("*.txt")
}


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def brute_force(rows):
    """Yield each row's ID, best-matching license, its Dice coefficient and all matched licenses."""
    templates = [(name, bigrams(template)) for name, template in TEMPLATES]
    for doc_id, text in rows:
        text, matches = text or "", []
        for passage in map(
            bigrams,
            {
                text,
                *re.split(r"\n\s*\n", text),
                *text.split("\n"),
                *re.split(r"\n|[.!?] ", text),
            },
        ):
            matches.append(
                min(
                    (
                        -2 * len(passage & template) / (len(passage) + len(template)),
                        name,
                    )
                    for name, template in templates
                )
            )
        matches = sorted(match for match in matches if -match[0] >= 0.8)
        matches.sort(key=lambda match: match[1] == "LicenseRef-Proprietary")
        best_match = (matches[0][1], -matches[0][0]) if matches else (None, None)
        yield doc_id, *best_match, sorted({name for _, name in matches})


def test_distinguishes_license_notices(spark):
    mit_text = next(
        text for name, text in TEMPLATES if name == "MIT" and "hereby" in text
    )
    expected = {
        "Some words.\nLICENSED UNDER CC BY-NC 4.0!!": ["CC-BY-NC-4.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "© 2020 Someone. All rights reserved. Released under the MIT Licence.": [
            "LicenseRef-Proprietary",
            "MIT",
        ],
        f"{random_text(random.Random(1), 100_000)}\n\n{mit_text}\n\nMore words.": [
            "MIT"
        ],
        "We talked about the MIT License over lunch.": [],
    }
    result = scan_licenses(make_documents_df(spark, list(enumerate(expected))))
    assert_rows(result.select("doc_id", "licenses"), enumerate(expected.values()))


def test_identifies_verbatim_license_files(spark):
    # Extra matches are expected: the BSD copyright line reserves all rights, and the GPL ends with a sample file header.
    extra_matches = {f"BSD-{n}-Clause": ["LicenseRef-Proprietary"] for n in (2, 3)}
    extra_matches |= {f"GPL-{n}.0-only": [f"GPL-{n}.0-or-later"] for n in (2, 3)}
    expected = [
        (doc_id, name, [name, *extra_matches.get(name, [])])
        for doc_id, name in enumerate(LICENSE_FILES)
    ]
    assert len(expected) == 13
    result = scan_licenses(
        make_documents_df(spark, list(enumerate(LICENSE_FILES.values())))
    )
    assert_rows(result.select("doc_id", "license", "licenses"), expected)


def test_alternate_notice_wording_and_license_variants(spark):
    # These notices and the renamed license texts are synthetic test data.
    gpl_header = next(text for name, text in TEMPLATES if name == "GPL-3.0-or-later")
    expected = {
        "This project is licensed under the MIT License.": "MIT",
        "The code is distributed under the BSD 3-Clause License.": "BSD-3-Clause",
        "This project is not licensed under the MIT License.": None,
        "© 2020 Someone. All rights reserved.": "LicenseRef-Proprietary",
        gpl_header.replace("GNU", "GNU Affero"): "AGPL-3.0-or-later",
        gpl_header.replace("GNU", "GNU Lesser"): "LGPL-3.0-or-later",
        LICENSE_FILES["CC-BY-4.0"].replace(
            "Attribution 4.0", "Attribution-NonCommercial 4.0"
        ): "CC-BY-NC-4.0",
        LICENSE_FILES["CC-BY-4.0"].replace(
            "Attribution 4.0", "Attribution-NoDerivatives 4.0"
        ): "CC-BY-ND-4.0",
    }
    result = scan_licenses(make_documents_df(spark, list(enumerate(expected))))
    assert_rows(result.select("doc_id", "license"), enumerate(expected.values()))


def test_size_filter_has_no_false_negatives(spark):
    rng = random.Random(2)
    notices = [
        apply_random_edits(rng, " ".join(text.split()), n_edits)
        for _, text in TEMPLATES
        for n_edits in (1, 2, 3)
    ]
    rows = [
        *enumerate(
            random_text(rng, 3) + rng.choice([" ", ". ", "\n", "\n\n"]) + text
            for text in notices
        ),
        *EDGE_CASE_ROWS,
    ]
    result = scan_licenses(make_documents_df(spark, rows))
    assert_rows(
        result.select("doc_id", "license", "dice", "licenses"), brute_force(rows)
    )
    assert_extra_columns_kept(result)


def test_custom_templates_tie_breaking_and_empty_input(spark):
    templates = [("B", "free for all"), ("A", "Free, for all!")]
    assert_rows(
        scan_licenses(
            make_documents_df(spark, [(1, "free for all")]), templates
        ).select("license", "dice"),
        [("A", 1.0)],
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents_df(spark, []), [("A", "free")])


def test_query_matches_brute_force(spark, sample):
    expected = list(brute_force(read_table_rows(sample, "documents", "doc_id", "text")))
    assert len({row[1] for row in expected}) > 4
    assert_rows(queries.license_scan(spark, sample.path), expected)
