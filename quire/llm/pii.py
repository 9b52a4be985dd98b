"""Personal data in text: patterns propose spans, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
SPANS_TYPE = "array<struct<kind:string,start:int,stop:int,score:double>>"

# Score without context by kind, what a context word adds, and the least score that is reported.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_GAIN = 0.3
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax"),
}
_CONTEXT = {kind: re.compile(r"\b(?:" + "|".join(words) + r")\b", re.I) for kind, words in CONTEXT_WORDS.items()}

_EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# No match can begin inside a run of digits when none begins at its start, so only starts of runs are tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Looks ahead only, since an account may begin inside words that look like one.
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)\b)")
# Characters of an IBAN by country, with the countries that use IBANs without being in the registry.
_IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_LOCAL_PHONE = re.compile(r"(?<![0-9+)\x20-])\x20?\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    """Whether the last digit is the card number's check digit."""
    backward = [int(d) for d in reversed(digits)]
    return (sum(backward[::2]) + sum(_DOUBLED[d] for d in backward[1::2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN's check digits fit."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _accounts(text: str):
    free = 0
    for m in _IBAN.finditer(text):
        # Words in capitals may follow the account, so it can end at any blank.
        account = m[1] if m.start() >= free else ""
        while account:
            if len(account) - account.count(" ") == _IBAN_SIZES.get(account[:2]) and mod_97(account):
                free = m.start() + len(account)
                yield m.start(), free
                break
            account = account.rpartition(" ")[0]


def _emails(text: str):
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _EMAIL_NAME:
            start -= 1
        if start < at and (host := _EMAIL_HOST.match(text, at + 1)):
            yield start, host.end()
            free = host.end()
        at = text.find("@", at + 1)


def _spans(text: str):
    """Confirmed (kind, start, end); matches of one kind do not overlap."""
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start() + (m[0][0] == " "), m.end()


def find_spans(text: str | None) -> list[dict]:
    """Personal data in a whole text, by start and then kind; offsets count characters."""
    found = []
    for kind, start, end in _spans(text or ""):
        near = _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = min(1.0, SCORES[kind] + CONTEXT_GAIN * bool(near))
        if score >= LEAST_SCORE:
            found.append({"kind": kind, "start": start, "stop": end, "score": score})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))


def _find_all(texts: pa.Array) -> pa.Array:
    return pa.array([find_spans(t.as_py()) for t in texts], _SPANS_ARROW)


def _redact_all(texts: pa.Array) -> pa.Array:
    out = []
    for item in texts:
        text = item.as_py()
        parts, free = [], 0
        for span in find_spans(text):
            if span["stop"] <= free:
                continue
            parts += [text[free : max(free, span["start"])], f"[{span['kind'].upper()}]"]
            free = span["stop"]
        out.append(text if text is None else "".join([*parts, text[free:]]))
    return pa.array(out, pa.string())


def personal_data(text: Column | str) -> Column:
    """All spans of personal data in a text; none for a NULL or empty one."""
    return arrow_udf(_find_all, SPANS_TYPE)(text)


def redact_personal_data(text: Column | str) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names the gap."""
    return arrow_udf(_redact_all, "string")(text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
