"""PII detection using regex matching, validation and context-based scoring."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from goalpost.llm.corpus import map_text_batches

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words that suggest a number identifies a thing and not a person.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release sample serial sku ticket version".split()
)


@dataclass(frozen=True)
class Recognizer:
    """A recognizer for one kind of PII.

    ``pattern`` finds leftmost, non-overlapping matches; a match that fails ``is_valid`` is dropped
    without a retry. A valid span starts at ``score``, with a bonus if one of the ``cues`` appears
    nearby and a penalty if a negative context word does. ``hint`` is an RE2 prefilter that must
    match every text containing a valid span, so that other texts can skip the search.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[str], bool]
    score: float
    cues: str

    def find(self, text: str) -> Iterator[dict]:
        """Yield the validated spans in a text, with their scores."""
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                start, end = match.span()
                context_words = _get_context_words(text, start, end)
                score = self.score + CONTEXT_BONUS * (
                    not context_words.isdisjoint(self.cues.split())
                )
                score -= NEGATIVE_CONTEXT_PENALTY * (
                    not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
                )
                yield {
                    "kind": self.kind,
                    "start": start,
                    "end": end,
                    "score": round(score, 2),
                }


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    return set(regex.findall(r"\p{L}+", context.lower()))


def _extract_digits(span: str) -> list[int]:
    return [int(character) for character in span if character.isdigit()]


def passes_luhn(span: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    digits = _extract_digits(span)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(span: str) -> bool:
    """Return whether an IBAN has valid check digits (ISO 7064)."""
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(symbol, 36)) for symbol in compact[4:] + compact[:4])) % 97
        == 1
    )


def passes_mod11(span: str) -> bool:
    """Return whether a Brazilian CPF has valid check digits and is not one repeated digit."""
    digits = _extract_digits(span)
    sums = [
        sum((n + 1 - i) * digit for i, digit in enumerate(digits[:n])) for n in (9, 10)
    ]
    return (
        len(set(digits)) > 1 and [total * 10 % 11 % 10 for total in sums] == digits[9:]
    )


def _is_ip(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_issuable_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Country codes grouped by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

# (*SKIP) resumes a failed match after the consumed characters, keeping long runs linear-time.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        is_valid=bool,
        score=0.7,
        cues="contact correo courriel email kontakt mail write",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        hint=r"\.[0-9]+\.[0-9]+\.",
        is_valid=_is_ip,
        score=0.7,
        cues="address adresse client host ip login server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint=r"[0-9](?:[ -]?[0-9]){13}",
        is_valid=lambda span: 14 <= len(_extract_digits(span)) <= 19
        and passes_luhn(span),
        score=0.7,
        cues="amex card carte cartão credit debit karte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        is_valid=lambda span: 10 <= len(_extract_digits(span)) <= 15,
        score=0.7,
        cues="call fax mobile phone tel telefon telefone teléfono téléphone",
    ),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b",
        hint="[A-Z]{2}[0-9]{2}",
        is_valid=passes_mod97,
        score=0.7,
        cues="account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "cpf",
        r"(?<![\w.-])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}(?![\w-])",
        hint=r"\.[0-9]{3}-[0-9]{2}",
        is_valid=passes_mod11,
        score=0.6,
        cues="contribuinte cpf documento",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-[0-9]{2}-[0-9]{4}",
        is_valid=_is_issuable_ssn,
        score=0.3,
        cues="security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(.-]|[0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        hint="[0-9]{3}[.-][0-9]{4}",
        is_valid=lambda span: min(_extract_digits(span)[0], _extract_digits(span)[3])
        >= 2,
        score=0.3,
        cues="call cell fax mobile phone tel",
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    redact: bool = False,
) -> DataFrame:
    """Add the PII ``spans`` found in each full text, ordered by start and then by kind.

    Offsets are in code points and ends are exclusive. Spans of different kinds may overlap. At
    the default ``min_score`` a valid email, IP address, card, international phone number or IBAN
    is reported regardless of context, while kinds without a checksum need a context word. With
    ``redact``, the ``redacted`` column replaces each group of overlapping spans with the first
    span's kind, such as ``<EMAIL>``. Rows are processed independently; a null text has no spans
    and is redacted to ''.
    """

    def detect_spans(texts: pa.Array) -> list[list]:
        row_spans = [[] for _ in range(len(texts))]
        candidate_rows = _find_matching_indices(
            texts, "|".join(recognizer.hint for recognizer in recognizers)
        )
        candidates = texts.take(candidate_rows)
        for recognizer in recognizers:
            for row in candidate_rows.take(
                _find_matching_indices(candidates, recognizer.hint)
            ).to_pylist():
                spans = recognizer.find(texts[row].as_py())
                row_spans[row] += [span for span in spans if span["score"] >= min_score]
        row_spans = [
            sorted(spans, key=lambda span: span["start"]) for spans in row_spans
        ]
        return (
            [row_spans, list(map(_redact_spans, texts.to_pylist(), row_spans))]
            if redact
            else [row_spans]
        )

    return map_text_batches(
        docs, detect_spans, f"spans {SPANS_SCHEMA}" + ", redacted string" * redact
    )


def _find_matching_indices(texts: pa.Array, pattern: str) -> pa.Array:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern))


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
