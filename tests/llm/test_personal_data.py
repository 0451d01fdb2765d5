"""Test PII detection against a regex reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest

from goalpost.llm.personal_data import RECOGNIZERS, detect_pii
from goalpost.llm.queries import personal_data_spans
from tests.llm.samples import EDGE_CASE_TEXTS, documents, load_texts
from tests.support import assert_same_rows

CARD_NUMBER = "4111 1111 1111 1111"


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    luhn_terms = [
        doubled[d] if i % 2 else d for i, d in enumerate(reversed(digits(text)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def reference_pii_result(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized = ",".join(
        "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS]
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def get_scores_by_kind(text):
    return {
        span["kind"]: span["score"]
        for recognizer in RECOGNIZERS
        for span in recognizer.find(text)
    }


def test_query_matches_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@.-_+ ()\né😀",
        "a",
        "b.c",
        "0",
        "12",
        "255",
        "256",
        "1.2.3",
        "x@y.z",
        CARD_NUMBER,
        "+44 20",
    ]
    random_texts = ["".join(rng.choices(fragments, k=14)) for _ in range(3000)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0001.2.3.4.5.6.7.8",
        *random_texts,
        *load_texts().values(),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = personal_data_spans(spark, str(tmp_path)).drop("spans")
    assert_same_rows(
        result,
        [(doc_id, *reference_pii_result(text)) for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        ("card", CARD_NUMBER, "4111 1111 1111 1112"),
        ("iban", "GB82 WEST 1234 5698 7654 32 BIC", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "DE89370400440532013000", "DE89370400440532013001"),
        ("cpf", "111.444.777-35", "111.444.777-36"),
        ("cpf", "123.456.789-09", "111.111.111-11"),
        ("ssn", "123-45-6789", "666-45-6789"),
        ("ip", "192.0.2.255", "192.0.2.256"),
        ("local_phone", "(202) 555-0142", "+1 (202) 555-0142"),
    ],
)
def test_validators_accept_valid_and_reject_invalid_values(kind, valid, invalid):
    assert kind in get_scores_by_kind(valid) and kind not in get_scores_by_kind(invalid)


def test_only_nearby_context_words_affect_score():
    texts = [
        CARD_NUMBER,
        f"My VISA: {CARD_NUMBER}",
        f"{CARD_NUMBER} is the invoice",
        f"visa{' ' * 60}{CARD_NUMBER}",
    ]
    assert [get_scores_by_kind(text)["card"] for text in texts] == [0.7, 1.0, 0.5, 0.7]


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment, suffix in [("a", "@"), ("1", ".1.1"), ("9", ".1.1.1"), ("a@", "")]:
        assert not get_scores_by_kind(fragment * 300_000 + suffix)
    assert time.process_time() - start_time < 10


def test_low_confidence_matches_require_context_and_overlaps_are_redacted_once(spark):
    cases = {
        None: "",
        "😀 ssn 123-45-6789.": "😀 ssn <SSN>.",
        "lot 123-45-6789": "lot 123-45-6789",
        "to bo@192.0.2.1.example or 192.0.2.7": "to <EMAIL> or <IP>",
    }
    docs = documents(spark, [*cases] * 2).selectExpr(
        "text", "1 AS spans", "2 AS redacted"
    )
    result = detect_pii(docs, redact=True).select("text", "redacted")
    assert_same_rows(result, [*cases.items()] * 2)
    assert detect_pii(docs.limit(0)).isEmpty()
