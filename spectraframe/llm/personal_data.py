"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Each :class:`Kind` of data has a function that proposes spans.  A proposal that fails the
kind's check (Luhn for card numbers, modulo 97 for bank accounts, digit counts, number
ranges) is dropped.  The others start from the kind's score, which rises when a word
that goes with the kind stands close by and falls when one that speaks against it does.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40  # how far from a span a word still counts as nearby
CONTEXT_STEP = 0.3  # by how much nearby words move the score
LEAST_SCORE = 0.5

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
SPAN_LIST = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)

Spans = Iterator[tuple[int, int]]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?0[0-9](?:[ ()/.-]{0,2}[0-9]){6,11}(?![0-9])")
_SECURITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

#: Length of a bank account number (IBAN) by country.
ACCOUNT_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24,
    "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21,
    "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24,
    "SE": 24, "SI": 19, "SK": 24, "TR": 26,
}


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn checksum of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether a bank account number's check digits fit: letters count 10 to 35, the first four signs go last."""
    return int("".join(str(int(sign, 36)) for sign in account[4:] + account[:4])) % 97 == 1


def find_emails(text: str) -> Spans:
    """Addresses from the longest possible mailbox on; reads each sign a bounded number of times."""
    free = 0
    for match in _DOMAIN.finditer(text):
        start = at = match.start()
        while start > free and text[start - 1] in _MAILBOX:
            start -= 1
        if start < at:
            free = match.end()
            yield start, free


def find_ip_addresses(text: str) -> Spans:
    for match in _ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 3 or (len(part) == 3 and part <= "255") for part in parts):
            yield match.span()


def find_cards(text: str) -> Spans:
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield match.span()


def _count_digits(text: str) -> int:
    return sum(map(text.count, "0123456789"))


def find_phones(text: str) -> Spans:
    """Numbers in international form."""
    for match in _PHONE.finditer(text):
        if 9 <= _count_digits(match[0]) <= 15:
            yield match.span()


def find_accounts(text: str) -> Spans:
    """Bank account numbers, in groups or not; what follows the country's length is no part of them."""
    for match in _ACCOUNT.finditer(text):
        length, account, end = ACCOUNT_LENGTHS.get(match[0][:2], 0), "", match.start()
        while len(account) < length and end < match.end():
            account += text[end].strip()
            end += 1
        if length and len(account) == length and passes_mod_97(account):
            yield match.start(), end


def find_local_phones(text: str) -> Spans:
    return (match.span() for match in _LOCAL_PHONE.finditer(text))


def find_security_numbers(text: str) -> Spans:
    return (match.span() for match in _SECURITY.finditer(text))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  ``certain`` spans are reported whatever their score."""

    name: str
    find: Callable[[str], Spans]
    score: float
    certain: bool = False
    near: str = ""  # words, split by |, that make the kind likelier
    against: str = ""


KINDS = (
    Kind("email", find_emails, 0.9, True, "mail|email|e-mail|contact|kontakt|correo|courriel"),
    Kind("ip", find_ip_addresses, 0.6, True, "ip|address|host|server|login", "version|release|section|chapter"),
    Kind("card", find_cards, 0.7, True, "card|visa|mastercard|credit|karte|tarjeta|carte", "order|isbn|tracking|serial"),
    Kind("phone", find_phones, 0.7, True, "phone|tel|call|fax|mobile|telefon|téléphone|teléfono"),
    Kind("account", find_accounts, 0.9, False, "iban|account|bank|konto|cuenta|compte"),
    Kind("local_phone", find_local_phones, 0.3, False, "phone|tel|call|fax|mobile|telefon|téléphone|teléfono", "order|isbn|id"),
    Kind("security_number", find_security_numbers, 0.4, False, "ssn|social security|tax id", "order|isbn|part"),
)


class PersonalDataFinder:
    def __init__(self, kinds: tuple[Kind, ...] = KINDS, least_score: float = LEAST_SCORE):
        self.kinds, self.least_score = kinds, least_score
        self.words = [[re.compile(rf"\b(?:{x})\b", re.I).search if x else None for x in (k.near, k.against)] for k in kinds]

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """Spans (kind, start, end, score) in order of the kinds, then of their start."""
        found = []
        for kind, words in zip(self.kinds, self.words):
            for start, end in kind.find(text):
                around = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
                near, against = (bool(search and search(around)) for search in words)
                score = round(min(1.0, max(0.0, kind.score + CONTEXT_STEP * (near - against))), 3)
                if kind.certain or score >= self.least_score:
                    found.append((kind.name, start, end, score))
        return found


def find_personal_data(
    docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, least_score: float = LEAST_SCORE
) -> DataFrame:
    """Add ``spans``: the personal data in each whole text, by kind as listed, then by start.

    ``start`` and ``end`` count code points, ``end`` is exclusive.  Spans of one kind never
    overlap, those of different kinds may.  Null and empty texts have no spans.  Every row
    stays, repeated ones too; an input column named ``spans`` is replaced and an empty
    table gives an empty table.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        finder = PersonalDataFinder(kinds, least_score)
        names = ("kind", "start", "end", "score")
        return pa.array([[dict(zip(names, s)) for s in finder.find(t.as_py() or "")] for t in texts], SPAN_LIST)

    return docs.withColumn("spans", spans(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets, such as ``<email>``.

    Where spans overlap, the one that starts first is named and all of them go.
    Null texts stay null; all other columns and rows stay as they are.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        finder, result = PersonalDataFinder(kinds), []
        for value in texts.to_pylist():
            parts, done = [], 0
            for name, start, end, _ in sorted(finder.find(value or ""), key=lambda span: (span[1], -span[2])):
                if start >= done:
                    parts += [value[done:start], f"<{name}>"]
                done = max(done, end)
            result.append(value if value is None else "".join(parts) + value[done:])
        return pa.array(result, pa.string())

    return docs.withColumn(text, masked(F.col(text)))
