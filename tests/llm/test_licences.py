import re

import pytest

from skytally.llm import queries
from skytally.llm.licence_expressions import evaluate, tokenize_expression
from skytally.llm.licences import LICENCE_PHRASES, scan_licences
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    read_documents,
    with_conflicting_columns,
)

# Synthetic licence notices, mapped to their expected expression and restriction score.
NOTICES = {
    "é — the MIT\n  LICENSE!": ("mit", 0.2),
    "submit license, mit licenses, éMIT license": (None, 0.0),
    "Under the GNU General Public License, version 3, or, at your option, the MIT license.": (
        "gpl OR mit",
        0.2,
    ),
    "GNU General Public License with the Classpath exception": (
        "gpl WITH classpath-exception",
        0.4,
    ),
    "cc by cc by-NC 4.0. Parts are under the Apache License.": (
        "cc-by AND cc-by-nc AND apache",
        0.8,
    ),
    "All rights reserved.": ("all-rights-reserved", 1.0),
    "All rights reserved. See the BSD license.": ("bsd", 0.2),
    "/* SPDX-License-Identifier: (MIT or GPL-2.0+) */\nMozilla Public License": (
        "(MIT OR GPL-2.0+) AND mpl",
        0.4,
    ),
    "<!-- SPDX-License-Identifier: CC-BY-SA-4.0 -->": ("CC-BY-SA-4.0", 0.6),
    "SPDX-License-Identifier: ISC Copyright 2020, in part under the Apache License": (
        "ISC AND apache",
        0.2,
    ),
    '{"SPDX-License-Identifier": "GPL-3.0-only"}': ("GPL-3.0-only", 0.6),
    "SPDX-License-Identifier: MIT AND\nApache-2.0": ("unknown", 0.9),
}


def brute_force_phrase_matches(text, phrases):
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, phrase)
        for phrase in phrases
        for start, token in enumerate(tokens)
        if phrase.startswith(token)
        and tokens[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    return len(tokens), sorted(matches)


@pytest.mark.parametrize(
    ("expression", "canonical", "restriction"),
    [
        (
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            0.2,
        ),
        (
            "(MIT OR GPL-3.0-only) and CC-BY-NC-4.0",
            "(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0",
            0.8,
        ),
        (
            "ISC AND GPL-2.0+ WITH Classpath-exception-2.0",
            "ISC AND GPL-2.0+ WITH Classpath-exception-2.0",
            0.4,
        ),
        (
            "((LicenseRef-own)) OR (LGPL-2.1 AND 0BSD)",
            "LicenseRef-own OR LGPL-2.1 AND 0BSD",
            0.4,
        ),
        pytest.param(
            "(" * 5000 + "BSD-3-Clause" + ")" * 5000, "BSD-3-Clause", 0.2, id="deep"
        ),
    ],
)
def test_expressions_respect_precedence_and_parentheses(
    expression, canonical, restriction
):
    assert evaluate(tokenize_expression(expression)[0])[:2] == (canonical, restriction)


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "()",
        "MIT OR",
        "AND MIT",
        "MIT ISC",
        "(MIT",
        "MIT)",
        "MIT) OR (ISC",
        "(MIT OR ISC) WITH x",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(re.findall(r"\w+|\S", expression))


def test_detects_notices_and_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((None, text) for text in NOTICES),
        (7, "mit license and " * 3000),
    ]
    scanned = scan_licences(with_conflicting_columns(documents(spark, rows))).collect()
    assert_conflicting_columns_preserved(scanned)
    assert len(scanned) == len(rows)
    for row in scanned:
        assert (
            row.n_words,
            sorted((hit.word, hit.phrase) for hit in row.notices),
        ) == brute_force_phrase_matches(row.text, LICENCE_PHRASES)
        assert all(
            re.split(r"\W+", row.text[hit.start : hit.end].lower())
            == hit.phrase.split()
            for hit in row.notices
        )
    assert {
        row.text: (row.expression, row.restriction)
        for row in scanned
        if row.text in NOTICES
    } == NOTICES
    assert ["gpl", "mit", "mpl"] in [row.licences for row in scanned]


def test_licence_findings_match_brute_force(spark, mission_dir):
    expected = []
    for doc in read_documents(mission_dir):
        n_words, matches = brute_force_phrase_matches(
            doc["text"], queries.BASE_LICENCE_PHRASES
        )
        first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = ",".join(sorted({LICENCE_PHRASES[phrase] for _, phrase in matches}))
        expected.append((doc["doc_id"], n_words, len(matches), first, last, labels))
    findings = queries.get_licence_findings(spark, mission_dir).collect()
    assert_same_rows([row[:6] for row in findings], expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in findings
    )


def test_empty_input(spark):
    assert scan_licences(documents(spark, [])).collect() == []
