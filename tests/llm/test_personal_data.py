"""Tests for PII seed rules against reference regexes, and for bootstrapping from their contexts.

All addresses and numbers are synthetic.
"""

import hashlib
import random
import re
import time

from shelfwise.llm.identifiers import PII_KINDS, find_mentions
from shelfwise.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    redact_personal_data,
)
from shelfwise.llm.queries import personal_data_spans
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, read_table_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) << i % 2) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_seed_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_discovered_values(
    spark, texts: list[str], settings: BootstrapSettings = BootstrapSettings()
) -> set[tuple]:
    rows = find_personal_data(
        documents(spark, list(enumerate(texts))), settings
    ).collect()
    spans = ((texts[row.doc_id], span) for row in rows for span in row.spans)
    return {
        (span.kind, text[span.start : span.end])
        for text, span in spans
        if not span.is_seed
    }


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(1)
    fragments = [*"a@.+- (é", "b.c", "x@y.z", "1.2", "0255", "256"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        assert {mention for mention in find_mentions(text) if mention.kind} == set(
            find_seed_spans(text)
        )


def test_long_repetitive_input_takes_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "7", "1.", "a@", "1 ", "+1"):
        find_mentions(fragment * 100_000 + " @")
    assert time.process_time() - start_time < 20


def test_report_contains_all_seeds_and_no_false_positives(spark, larger_dir):
    expected = []
    for doc_id, text in read_table_rows(larger_dir, "documents", "doc_id", "text"):
        spans_str = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_seed_spans(text)
        )
        counts = map(spans_str.count, PII_KINDS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str)
        )
    assert_rows_equal(personal_data_spans(spark, larger_dir), expected)


def test_bootstrapping_learns_patterns_and_identifiers_across_rounds(spark):
    texts = [f"Please call me on +44 20 7946 {i:04}. w{chr(97 + i)}" for i in range(25)]
    local_numbers = [f"020 7946 09{i:02}" for i in range(8)]
    texts += [f"Call me on {number}" for number in local_numbers]
    texts += [f"Fax: {number}" for number in [*local_numbers, "(0113) 496-0000"]]
    texts += [
        "Call me on Monday",
        "Order 123-456-789 left in 2024",
        f"Seen elsewhere {local_numbers[0]}",
    ]
    first_round = {("phone", number) for number in local_numbers}
    assert (
        find_discovered_values(spark, texts, BootstrapSettings(rounds=1)) == first_round
    )
    assert find_discovered_values(spark, texts) == first_round | {
        ("phone", "(0113) 496-0000")
    }


def test_context_patterns_match_any_format_except_common_words(spark):
    handles = [f"jane{letter}doe" for letter in "abcdefghijklmnö"]
    texts = [f"write to user{i}@mail.example.org" for i in range(30)]
    texts += [f"call me on +44 20 7946 {i:04}" for i in range(20)]
    texts += [
        f"{phrase} {handle}" for handle in handles for phrase in ("write to", "ping")
    ]
    texts += [
        "call me on 81234",
        "ping bob",
        "met “JANEÖDOE”",
        "room 54321",
        "write to them",
    ]
    texts += ["tell them"] * 9
    first_round = {("email", handle) for handle in [*handles, "JANEÖDOE"]} | {
        ("phone", "81234")
    }
    assert find_discovered_values(spark, texts) == first_round | {("email", "bob")}


def test_no_patterns_are_learned_from_common_words_or_duplicates(spark):
    texts = [f"the user{i}@mail.example.org" for i in range(20)] + [
        "the cat, the dog"
    ] * 30
    texts += ["write to one@mail.example.org"] * 50 + [
        "the ISO-9001",
        "write to PO-12345",
    ]
    assert find_discovered_values(spark, texts) == set()


def test_redaction_preserves_rows_and_columns(spark):
    pii_row = (None, "🙂 4111111111111111@pay.example.org, 10.0.0.1 and 999.0.0.1")
    docs = documents(spark, [*make_edge_case_rows(), pii_row, pii_row])
    redacted = redact_personal_data(docs, "_")
    assert redacted.dtypes == docs.dtypes
    assert_rows_equal(
        redacted["doc_id", "text"],
        make_edge_case_rows() + [(None, "🙂 _, _ and 999.0.0.1")] * 2,
    )


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
