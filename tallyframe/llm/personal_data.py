"""Find personal data: patterns propose, checksums confirm, context weighs.

Regular expressions propose spans. Card numbers must pass the Luhn check and
bank accounts (IBAN) the mod-97 check. Each kind starts with a score, which
words nearby raise; kinds that are easily mistaken need such a word to count.

The patterns take a run of characters whole, whether it turns out to be a match
or not, so the time stays in proportion to the text, however long a run is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ["email", "ip", "card", "phone", "iban", "national_id"]
THRESHOLD = 0.5
NEAR = 40  # characters before and after a span in which context words count

_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?+"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])*+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "iban": re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?))"),
    "national_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
#: Characters of a bank account number (IBAN) in each country that uses them, officially or not.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
#: Score of a span without context, what a context word adds, and those words.
_SCORES = {
    "email": (0.9, 0.1, r"e-?mail|contact|write"),
    "ip": (0.6, 0.3, r"ip|address|server|host"),
    "card": (0.7, 0.3, r"card|credit|visa|payment"),
    "phone": (0.6, 0.3, r"phone|call|tel|mobile|fax"),
    "iban": (0.8, 0.2, r"iban|account|bank|transfer"),
    "national_id": (0.3, 0.5, r"ssn|social security|national id|insurance"),
}


def luhn(digits: str) -> bool:
    """Whether the digits' check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number, written without spaces, has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _valid(kind: str, match: re.Match) -> bool:
    found = match[0]
    if kind == "email":
        return match[1] is not None
    if kind == "ip":
        return match[1] is not None and all(
            len(part) <= 3 and int(part) <= 255
            for part in (part.lstrip("0") or "0" for part in found.split(".")))
    if kind == "card":
        digits = _digits(found)
        return 14 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 10 <= len(_digits(found)) <= 15
    return True


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each bank account number.

    Words in capitals or numbers may follow it in the same form, so it ends
    where its country's numbers do.
    """
    after = 0
    for match in _PATTERNS["iban"].finditer(text):
        start, run, length = match.start(), match[1], _IBAN_LENGTHS.get(match[1][:2])
        if start < after or not length:
            continue
        account = re.match(rf"(?: ?[A-Z0-9]){{{length}}}(?![A-Za-z0-9])", text[start:start + len(run) + 1])
        if account and mod97(account[0].replace(" ", "")):
            after = start + account.end()
            yield start, after


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (code points, end exclusive) and score of each span, by start, then kind.

    Spans of one kind do not overlap; spans of different kinds may.
    """
    spans = []
    at_sign, digit = "@" in text, re.search("[0-9]", text)
    for kind, pattern in _PATTERNS.items():
        if not (at_sign if kind == "email" else digit) or kind == "phone" and "+" not in text:
            continue
        base, more, words = _SCORES[kind]
        found = _accounts(text) if kind == "iban" else (
            match.span() for match in pattern.finditer(text) if _valid(kind, match))
        for start, end in found:
            around = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
            near = re.search(rf"\b(?:{words})\b", around, re.IGNORECASE)
            score = min(1.0, base + more * bool(near))
            if score >= THRESHOLD:
                spans.append((kind, start, end, score))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: ``(id, spans)``.

    ``spans`` is an array of kind, start, end and score; empty for a text
    without personal data, null and empty texts included.
    """
    span = T.StructType().add("kind", "string").add("start", "integer").add(
        "end", "integer").add("score", "double")
    schema = docs.select(id_col).schema.add("spans", T.ArrayType(span))
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                    ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), span))
                      for span in find_spans(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span_type)],
                                             names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
