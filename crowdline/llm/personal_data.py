"""Personal data in texts: patterns propose spans, checks confirm them.

Base kinds, each found leftmost and without overlap, and kept whatever stands
around them: e-mail addresses, IPv4 addresses, payment card numbers that pass
the Luhn check, and international phone numbers.

Two further kinds need more evidence, since their patterns alone are weak:
``iban`` (account numbers of their country's length that pass the mod-97 check)
and ``short_card`` (card numbers of 13 to 15 digits that pass Luhn).  Each has a
prior score; a context word within ``CONTEXT`` characters raises it, and a word for
some other kind of number lowers it.  Short cards under ``LEAST`` are dropped;
account numbers are kept at any score.

A null text counts as empty and holds no span.  Offsets are code points, the
end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.llm.texts import map_texts, read_documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card")

CONTEXT = 40
LEAST = 0.6

# A run of characters is scanned once: possessive repeats never give back what
# they took, and a match can only begin at the start of a digit run.
EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
DIGIT = re.compile(r"[0-9]")
ALNUM = re.compile(r"[A-Za-z0-9]")

# Characters of an account number by country, without spaces.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}

CARD_WORDS = re.compile(r"\b(?:card|credit|debit|amex|visa|payment|karte|carte|tarjeta)\b", re.I)
BANK_WORDS = re.compile(r"\b(?:iban|bank|account|konto|compte|cuenta)\b", re.I)
OTHER_WORDS = re.compile(r"\b(?:order|invoice|tracking|serial|isbn|version)\b", re.I)

Span = tuple[str, int, int, float]


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    code = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of known countries, each cut to its country's length, since
    the pattern also takes in short words that follow."""
    found = IBAN.search(text)
    while found:
        start, end = found.span()
        length = IBAN_LENGTHS.get(text[start:start + 2], 0)
        ends = [i + 1 for i in range(start, end) if text[i] != " "]
        end = ends[length - 1] if 0 < length <= len(ends) else start
        whole = end > start and not ALNUM.match(text, end) and passes_mod97(text[start:end])
        if whole:
            yield start, end
        found = IBAN.search(text, end if whole else start + 1)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each at sign outwards."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1] in "._%+-"
                                or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def near(text: str, start: int, end: int, words: re.Pattern) -> bool:
    return bool(words.search(text, max(0, start - CONTEXT), end + CONTEXT))


def scored(text: str, start: int, end: int, prior: float, words: re.Pattern) -> float:
    return (prior + 0.3 * near(text, start, end, words)
            - 0.4 * near(text, start, end, OTHER_WORDS))


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text as (kind, start, end, score), by kind, then start."""
    if not text:
        return []
    spans: list[Span] = []
    if "@" in text:
        spans += [("email", start, end, 1.0) for start, end in emails(text)]
    if not DIGIT.search(text):
        return spans
    spans += [("ip", m.start(), m.end(), 1.0) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                     for p in m.group().split("."))]
    short = []
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = digits_of(m.group())
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                if len(digits) >= 16:
                    spans.append(("card", m.start(), m.end(), 1.0))
                else:
                    short.append(("short_card", m.start(), m.end(),
                                  scored(text, m.start(), m.end(), 0.4, CARD_WORDS)))
    if "+" in text:
        spans += [("phone", m.start(), m.end(), 1.0) for m in PHONE.finditer(text)
                  if 8 <= len(digits_of(m.group())) <= 15]
    spans += [("iban", start, end, scored(text, start, end, 0.7, BANK_WORDS)) for start, end in ibans(text)]
    return spans + [span for span in short if span[3] >= LEAST]


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``found``, its spans with kind, offsets and score."""
    return map_texts(
        docs, text_col, "found array<struct<kind: string, start: long, stop: long, score: double>>",
        lambda: lambda text: ([dict(zip(("kind", "start", "stop", "score"), span, strict=True))
                               for span in find_spans(text)],))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count and list the personal data of every document."""
    found = find_personal_data(read_documents(spark, root).select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
