"""Test PII detection and redaction against a Python regex reference. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

from lanescope.llm.pii import CORE_DETECTORS, find_pii, redact_pii
from lanescope.llm.queries import personal_data_spans, read_corpus_table
from tests.llm.made_up import (
    assert_same_multiset,
    documents,
    make_edge_case_documents,
    prose,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn_check(match):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(extract_digits(match)))
        )
        % 10
        == 0
    )


CORE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in CORE.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_core_spans_match_regex_reference(spark):
    rng = random.Random(3)
    fragments = [*"a_.@-+ \n😀é0199", "x@y.z", "10.0.0.255", "256.", "0000000000007"]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010", " order "]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(1500)
    ]
    pii_df = find_pii(documents(spark, rows), CORE_DETECTORS)
    expected = [(doc_id, reference_pii_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(CORE)
    assert_same_multiset(
        pii_df.selectExpr("doc_id", "transform(spans, s -> (s.kind, s.start, s.end))"),
        expected,
    )


def test_redaction_uses_checksums_and_context_and_preserves_other_text(spark):
    secret = "0123456789abcdef" * 2
    redactions = {
        "é😀 ann@example.com, é bob@example.org": "é😀 [EMAIL], é [EMAIL]",
        "pay GB82 WEST 1234 5698 7654 32 A": "pay [IBAN] A",
        "BE68539007547034": "[IBAN]",
        "SSN: 123-45-6789.": "SSN: [SSN].",
        "123-45-6789 is my social security number": "[SSN] is my social security number",
        "Call (555) 010-0199": "Call [LOCAL_PHONE]",
        "call +1 (555) 010-0199": "call [PHONE]",
        f'api_key = "{secret}"': 'api_key = "[SECRET]"',
        "AKIA" + "X" * 16: "[ACCESS_KEY]",
        "version 10.0.0.1": "version [IP]",
        "root@10.0.0.1 4111111111111111@example.com!": "[EMAIL] [EMAIL]!",
    }
    unchanged = [
        "GB83 WEST 1234 5698 7654 32",
        "part 123-45-6789",
        "ssn 000-45-6789",
        "555-010-0199",
        f"commit {secret}",
    ]
    unchanged += ["4111111111111112", f"monkey {secret}", prose(1), "", None]
    docs_df = documents(spark, enumerate([*redactions, *unchanged]))
    redacted_df = redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_multiset(
        redacted_df.select("doc_id", "text"),
        enumerate([*redactions.values(), *unchanged]),
    )


def test_nearby_context_words_adjust_score(spark):
    rows = enumerate(
        [
            "10.0.0.1",
            "server 10.0.0.1",
            "release 10.0.0.1",
            f"server {'far ' * 20} 10.0.0.1",
        ]
    )
    scores_df = find_pii(documents(spark, rows)).selectExpr("doc_id", "spans[0].score")
    assert_same_multiset(scores_df, [(0, 70), (1, 100), (2, 50), (3, 70)])


def test_handles_long_character_runs_and_many_spans(spark):
    adversarial_texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @ 1",
        "+1" + "(" * 300_000,
    ]
    rows = [
        *enumerate(adversarial_texts),
        (8, "é a@b.co " * 20_000),
        (9, "a@" + "b." * 100_000 + "c"),
    ]
    expected = [
        *enumerate(adversarial_texts),
        (8, "é [EMAIL] " * 20_000),
        (9, "[EMAIL]"),
    ]
    assert_same_multiset(
        redact_pii(documents(spark, rows)).select("doc_id", "text"), expected
    )
    assert find_pii(documents(spark, [])).collect() == []


def test_job_counts_and_hashes_core_spans_without_python_udfs(
    spark, sample_dir, capsys
):
    expected = []
    for row in read_corpus_table(spark, sample_dir).collect():
        spans = reference_pii_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in CORE]
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    result_df = personal_data_spans(spark, sample_dir)
    assert_same_multiset(result_df.drop("spans"), expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
