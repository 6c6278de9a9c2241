"""Find personal data in whole texts.

Patterns propose spans, checks on their digits confirm them: Luhn for payment
cards, modulo 97 for bank accounts (IBAN), ranges for IP addresses, digit counts
for phone numbers.  Nine-digit identity numbers have no check digits; words
that stand close by decide on them.  Every span has a score, which words close
by raise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone", "iban", "id_number")
NEAR = 40           # characters beside a span that may hold a context word
BOTH_SIDES = ("iban", "id_number")      # kinds whose context words may also follow
LEAST_SCORE = 0.5

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can't begin within a run of digits: what fails at the run's start fails later in it too.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
IBAN_LENGTHS = {x[:2]: int(x[2:]) for x in """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29
    ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20
    LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29
    PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
    YE30
""".split()}
ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
NOT_DIGITS = re.compile(r"[^0-9]+")

CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|contact|write|correo|courriel)\b"),
    "ip": re.compile(r"(?i)\b(ip|address|host|server|adresse)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|credit|karte|carte|tarjeta)\b"),
    "phone": re.compile(r"(?i)\b(phone|call|tel|mobile|fax|telefon|téléphone|teléfono)\b"),
    "iban": re.compile(r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b"),
    "id_number": re.compile(r"(?i)\b(ssn|social security|identity|tax id)\b"),
}
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "id_number": 0.3}
CONTEXT_SCORE = 0.3


class Span(NamedTuple):
    kind: str
    start: int      # code points
    end: int        # exclusive
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN's check digits fit: letters count from A = 10, first four characters last."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Accounts with fitting check digits, cut to their country's length: capitals or digits after them are other words."""
    m = IBAN.search(text)
    while m:
        start, end = m.span()
        length = IBAN_LENGTHS.get(text[start:start + 2])
        if length:
            places = [i for i in range(start, end) if text[i] != " "]
            end = places[length - 1] + 1 if len(places) >= length else start
        account = text[start:end].replace(" ", "")
        whole = not text[end:end + 1].isalnum()
        found = whole and 15 <= len(account) <= 34 and mod97(account)
        if found:
            yield start, end
        m = IBAN.search(text, end if found else start + 4)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches; the part before each @ is looked up backwards from it, so long runs cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = start < at and DOMAIN.match(text, at)
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind, each kind in order of its start."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in ibans(text):
        yield "iban", start, end
    for m in ID_NUMBER.finditer(text):
        yield "id_number", *m.span()


def find_spans(text: str | None, least_score: float = LEAST_SCORE) -> list[Span]:
    """Spans of a text by kind (as in ``KINDS``), then start.  A null text has none."""
    spans = []
    for kind, start, end in proposals(text or ""):
        near = CONTEXT[kind].search(text, max(0, start - NEAR), start) or kind in BOTH_SIDES and CONTEXT[kind].search(text, end, end + NEAR)
        score = min(1.0, BASE_SCORE[kind] + (CONTEXT_SCORE if near else 0))
        if score >= least_score:
            spans.append(Span(kind, start, end, score))
    return spans


def personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Spans of personal data in every document.

    Takes ``doc_id`` and ``text``; other columns are ignored and repeated rows
    are answered each.  Returns ``doc_id`` and ``spans``, an array of ``kind,
    start, end, score`` with positions in code points, empty for a null text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            for part in text_slices(batch):
                spans = [[s._asdict() for s in find_spans(t, least_score)] for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(find, "doc_id long, spans array<struct<kind string, start int, end int, score double>>")
