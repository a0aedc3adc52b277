"""Tests for the trigram-indexed secret scan against a brute-force scan.

All credentials are fake.
"""

import hashlib
import random
import re
from collections import Counter

import pytest

from shelfwise.llm import secret_scan
from shelfwise.llm.queries import secret_spans
from shelfwise.llm.secret_scan import (
    SecretRule,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from shelfwise.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.comparing import assert_rows_equal, get_executed_plan, to_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, read_table_rows

SIMPLE_RULES = (
    secret_scan.GENERIC_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", min_chars=16),
    SecretRule("hex", "[0-9a-f]+", min_chars=32),
    *secret_scan.FORMAT_RULES,
)
EXAMPLES = [
    "🙂 é PassWord' :  'abcd/efg+h' token=short",
    "token=secret = abcdefghijk",
    "AKIA" + "Z" * 11 + " AKIA" + "Z" * 12 + " " + "f" * 31,
    "API_KEY=" + "0a" * 20 + " apikey:" + "q" * 8,
    "." * 1020 + "passwd=12345678",
    "ghp_"
    + "x" * 36
    + " xoxb-"
    + "1" * 20
    + " AIza"
    + "y" * 35
    + " sk_live_"
    + "z" * 24,
    "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9,
    "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
    "secret=abcdefgh é " * 5000,
]


def brute_force(text: str | None, rules=SIMPLE_RULES) -> list[tuple]:
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text.lower()[i : i + 3] for i in range(len(text) - 2))


def test_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *" =:'\"é🙂\n",
        "token",
        "SECRET",
        "api_key",
        "AKIA",
        "ABCDEF123",
        "0123456789abcdef",
    ]
    texts = EXAMPLES + ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    rows = list(enumerate(texts)) + make_edge_case_rows() + [(None, EXAMPLES[0])] * 2
    expected = [(doc_id, brute_force(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        r.kind for r in SIMPLE_RULES
    }
    actual = to_sorted_rows(find_secrets(documents(spark, rows)))
    assert Counter(actual) == Counter(
        (doc_id, tuple(spans)) for doc_id, spans in expected
    )


def test_report_matches_brute_force_without_python_udfs(spark, larger_dir):
    expected = []
    for doc_id, text in read_table_rows(larger_dir, "documents", "doc_id", "text"):
        spans_str = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in brute_force(text)
        )
        counts = map(spans_str.count, ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    report = secret_spans(spark, larger_dir)
    assert_rows_equal(report, expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report))


def test_index_prefilters_documents_unless_rule_has_no_trigrams(spark):
    rules = [SecretRule("word", "PIN[0-9]"), SecretRule("digits", "[0-9]{2}")]
    docs = documents(spark, [(1, "PIN12"), (2, "PIN34")])
    partial_index = build_trigram_index(docs.where("doc_id = 1"))
    assert_rows_equal(partial_index.select("trigram"), [("pin",), ("in1",), ("n12",)])
    expected = [(1, [("word", 0, 4), ("digits", 3, 5)]), (2, [("digits", 3, 5)])]
    assert_rows_equal(find_secrets(docs, rules, partial_index), expected)
    assert_rows_equal(find_secrets(docs, rules[1:]), [(1, expected[1][1]), expected[1]])


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("AKIA[A-Z0-9]+", ["akia"]),
        ("(?i)(token|api_?key) *=", ["token", "apikey", "api_key"]),
        (r"\bgh[op]_\w+", ["gho_", "ghp_"]),
        ("abc|x", [""]),
        ("[0-9a-f]{32,}", [""]),
        (r"\p{Lu}abc", [""]),
        ("[a-z&&[^b]]cde", [""]),
    ],
)
def test_builds_trigram_query_from_pattern(pattern, alternatives):
    assert build_trigram_query(pattern) == set(map(trigrams, alternatives))
    assert (build_trigram_query(pattern) == MATCH_ALL) == (alternatives == [""])


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(2)
    atoms = [
        "a",
        "B",
        "ab",
        "(abc)",
        "[ab]",
        "[^a]",
        ".",
        "(a|bc)",
        "(ca|)",
        "((?!b)a)",
    ]
    quantifiers = ["", "", "", "?", "*", "+", "{2}", "{1,2}", "{3,4}", "{4}", "{5}"]
    texts = ["".join(rng.choices("aabBc", k=14)) for _ in range(300)]
    for _ in range(500):
        pattern = "".join(rng.choice(atoms) + rng.choice(quantifiers) for _ in range(4))
        query = build_trigram_query(pattern)
        for match in filter(None, map(re.compile(pattern).search, texts)):
            assert any(required <= trigrams(match[0]) for required in query), (
                pattern,
                match[0],
            )


def test_redaction_merges_overlaps_and_preserves_rows(spark):
    expected_by_text = {
        EXAMPLES[0]: "🙂 é #' token=short",
        EXAMPLES[3]: "# #",
        EXAMPLES[-1]: "# é " * 5000,
    }
    docs = documents(spark, list(enumerate(expected_by_text)) + make_edge_case_rows())
    redacted = redact_secrets(docs, marker="#")
    assert redacted.dtypes == docs.dtypes
    assert_rows_equal(
        redacted["doc_id", "text"],
        list(enumerate(expected_by_text.values())) + make_edge_case_rows(),
    )


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
