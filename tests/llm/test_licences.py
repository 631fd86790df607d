from __future__ import annotations

import pytest

from tasador.llm.licence_expressions import ExpressionError, evaluate, to_postfix
from tasador.llm.licences import PHRASES, scan_licences
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, make_edge_case_rows

NOTICE_POSITIONS_EXPR = (
    "transform(notices, notice -> struct(notice.word, notice.label))"
)


@pytest.mark.parametrize(
    ("expression", "postfix", "value"),
    [
        ("2", "2", 2),
        ("1 OR 4 AND 8", "1 4 8 AND OR", 1),
        ("(1 or 4) and 8", "1 4 OR 8 AND", 8),
        ("1 AND 8 WITH x-exception OR 7", "1 8 x-exception WITH AND 7 OR", 6),
        ("1 AND 8 WITH x OR 7", "1 8 x WITH AND 7 OR", 7),
        ("((1)) AND 2 AND 3", "1 2 AND 3 AND", 3),
    ],
)
def test_operator_precedence(expression, postfix, value):
    assert to_postfix(expression) == postfix.split()
    assert evaluate(postfix.split(), float) == value


@pytest.mark.parametrize(
    "expression",
    ["", "1 2", "1 AND", "OR 1", "(1", "1)", "()", "1 (2)", "(1 OR 2) WITH x"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ExpressionError):
        evaluate(to_postfix(expression), float)


def test_deep_nesting_does_not_hit_recursion_limit():
    assert to_postfix("(" * 50_000 + "MIT" + ")" * 50_000) == ["MIT"]


def test_notices_and_spdx_tags_yield_labels_and_strictest_score(documents):
    cases = {
        "Under the MIT\nLicense; see the (mit) license.": (["mit"], 0.1),
        "We admit licenses, and permit license-free use.": ([], 0.0),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 0.9),
        "/* SPDX-License-Identifier: (GPL-2.0+ OR BSD-3-Clause) AND Apache-2.0 */": (
            ["apache", "bsd", "gpl"],
            0.2,
        ),
        "<!-- spdx-license-identifier: CC-BY-NC-4.0 OR MIT -->": (
            ["cc-by", "cc-by-nc", "mit"],
            0.1,
        ),
        "SPDX-License-Identifier: LGPL-2.1 WITH Some-exception\nText": (
            ["lgpl"],
            0.375,
        ),
        "SPDX-License-Identifier: MIT\nAll rights reserved.": (
            ["mit", "proprietary"],
            0.1,
        ),
        "Copyright 2020. All rights reserved.": (["proprietary"], 1.0),
        "All rights reserved. Redistribution and use in source and binary forms, with": (
            ["bsd", "proprietary"],
            0.1,
        ),
        "SPDX-License-Identifier: MIT Copyright 2020 Foo": (["mit"], 0.1),
        "SPDX-License-Identifier: GPL-3.0 WITH nonsense": (["gpl"], 0.7),
        "Creative Commons Attribution-Non-Commercial": (["cc-by", "cc-by-nc"], 0.9),
        "Creative Commons Attribution-NoDerivs": (["cc-by", "cc-by-nd"], 0.9),
        "SPDX-License-Identifier: MIT OR": (["unknown"], 1.0),
        "SPDX-License-Identifier: MITTEN-1.0": (["unknown"], 1.0),
    }
    result_df = scan_licences(documents(dict(enumerate(cases)))).selectExpr(
        "doc_id", "labels", "score", NOTICE_POSITIONS_EXPR
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, *cases[text], brute_force.notices(text, PHRASES))
            for doc_id, text in enumerate(cases)
        ],
    )


def test_edge_case_rows(odd):
    expected = [
        (
            doc_id,
            len(brute_force.normalized_words(text)),
            brute_force.notices(text, PHRASES),
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        scan_licences(odd).selectExpr("doc_id", "n_words", NOTICE_POSITIONS_EXPR),
        expected,
    )


def test_empty_input(documents):
    assert scan_licences(documents({})).isEmpty()
