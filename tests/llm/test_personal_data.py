"""Personal data against the plain patterns; all numbers, addresses and accounts are made up."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from spectraframe.llm.personal_data import PersonalDataFinder, find_personal_data, mask_personal_data, passes_luhn

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


PARTS = st.sampled_from(
    ["a", "é", "@", ".", "-", " ", "+", "(", "4111 1111 1111 1111", "4111-1111", "0", "25", "256", "1.2.3.4", "x@y.z", "+49 30 ", "_", "\n"]
)


@settings(max_examples=500, deadline=None)
@given(st.lists(PARTS, max_size=25).map("".join))
def test_certain_kinds_match_the_plain_patterns(text):
    found = [span[:3] for span in PersonalDataFinder().find(text) if span[0] in PLAIN]
    assert found == list(plain_spans(text))


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def kinds_of(text):
    return [(kind, text[start:end]) for kind, start, end, _ in PersonalDataFinder().find(text)]


def test_checksums_and_context_decide():
    account = "DE89 3704 0044 0532 0130 00"
    assert ("account", account) in kinds_of(f"Pay to {account} BIC now")
    assert "account" not in dict(kinds_of(f"Pay to {account[:-1]}1 now"))
    assert ("local_phone", "030 1234567") in kinds_of("Tel. 030 1234567")
    assert kinds_of("Item 030 1234567") == []
    assert ("security_number", "123-45-6789") in kinds_of("SSN: 123-45-6789")
    assert kinds_of("lot 123-45-6789") == []


def test_context_moves_the_score():
    scores = [PersonalDataFinder().find(text)[0][3] for text in ("version 1.2.3.4", "see 1.2.3.4", "server 1.2.3.4")]
    assert scores == sorted(set(scores))


def test_odd_rows_and_long_texts(spark):
    texts = [None, "", "a@b.c", "a@b.c", "1" * 300_000, "a" * 300_000 + "@", "@a" * 50_000, "+1" + "(" * 200_000, "é 🙂 x@y.zz"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, spans int")
    found = [[(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()]
    assert found == [[], [], [("email", 0, 5)], [("email", 0, 5)], [], [], [], [], [("email", 4, 10)]]
    assert find_personal_data(docs.limit(0)).count() == 0
    masked = [r.text for r in mask_personal_data(docs).collect()]
    assert masked[:4] == [None, "", "<email>", "<email>"] and masked[-1] == "é 🙂 <email>"
