"""Personal data in texts, also where it is disguised, with exact source offsets.

Plain e-mail addresses, IPv4 addresses, card and phone numbers are found in the
text as written. Then small transducers rewrite the disguises: look-alike letters
and digits, invisible characters, "at" and "dot" spelled out, digits spelled out.
Each rewritten character keeps the source span it came from, so what is found in
the rewritten text is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.corpus import documents, id_and_text

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, plain: boolean>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТУХаеіјорсухѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοιν", "ABESIJKMHOPCTYXaeijopcyxsdqwABEZHIKMNOPTYXoiv"))
INVISIBLE = "".join(map(chr, (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)))  # soft hyphen, zero-width characters
DIGITS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789"))
NUMBER = "|".join(DIGITS)

ODD = re.compile(f"[{''.join(LOOKALIKES)}{INVISIBLE}！-～٠-٩۰-۹०-९]")
DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
HOST = r"[A-Za-z0-9-]+"
AT = re.compile(
    rf"(?<=[A-Za-z0-9_%+-])(?:\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*(?={HOST}(?:\.|{DOT}){HOST})|\s+at\s+(?={HOST}{DOT}{HOST}))",
    re.IGNORECASE,
)
DOTS = re.compile(rf"(?<=[A-Za-z0-9]){DOT}(?=[A-Za-z0-9])", re.IGNORECASE)
SPELLED = re.compile(rf"\b(?:plus\s+(?=(?:{NUMBER})\b))?(?:{NUMBER})(?:[\s-]+(?:{NUMBER}))*\b", re.IGNORECASE)
HINT = re.compile(rf"[\[({{<]\s*(?:at|@|dot|\.)\s*[\])}}>]|\sdot\s|\b(?:{NUMBER})[\s-]+(?:{NUMBER})\b", re.IGNORECASE)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            yield start, floor
        at = text.find("@", domain.end() if domain else at + 1)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of undisguised data, by kind, then start."""
    out = [("email", *span) for span in emails(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") < 256 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m.group()) <= 15]
    return out


class Rewritten:
    """A text under rewriting; ``starts`` and ``ends`` hold the source span of each character."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def replace(self, pattern: re.Pattern, by) -> None:
        """Replace each match with the characters ``by(match)`` yields as (character, start, end) within this text."""
        text, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            text.append(self.text[at : m.start()])
            starts += self.starts[at : m.start()]
            ends += self.ends[at : m.start()]
            for char, first, last in by(m):
                text.append(char)
                starts.append(self.starts[first])
                ends.append(self.ends[last - 1])
            at = m.end()
        if at:
            self.text, self.starts, self.ends = "".join(text) + self.text[at:], starts + self.starts[at:], ends + self.ends[at:]


def latin(m: re.Match) -> Iterator[tuple[str, int, int]]:
    char = m.group()
    if char in INVISIBLE:
        return
    number = unicodedata.digit(char, None)
    yield LOOKALIKES.get(char) or (str(number) if number is not None else unicodedata.normalize("NFKC", char)), *m.span()


def numerals(m: re.Match) -> Iterator[tuple[str, int, int]]:
    for word in re.finditer(r"[A-Za-z]+", m.group()):
        yield DIGITS.get(word.group().lower(), "+"), m.start() + word.start(), m.start() + word.end()


def spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) of all personal data: plain finds, then those only seen through a disguise.

    A disguised find is left out if a plain one of its kind covers it.
    """
    plain = plain_spans(text)
    out = [(*span, True) for span in plain]
    odd = not text.isascii() and ODD.search(text)
    if odd or HINT.search(text):
        seen = Rewritten(text)
        if odd:
            seen.replace(ODD, latin)
        seen.replace(SPELLED, numerals)
        seen.replace(AT, lambda m: [("@", *m.span())])
        seen.replace(DOTS, lambda m: [(".", *m.span())])
        for kind, first, last in plain_spans(seen.text):
            start, end = seen.starts[first], seen.ends[last - 1]
            if not any(k == kind and s <= start and end <= e for k, s, e in plain):
                out.append((kind, start, end, False))
    return sorted(out, key=lambda x: (KINDS.index(x[0]), x[1], x[2]))


def mask(text: str) -> str:
    """The text with each find replaced by its kind, such as [EMAIL]; overlapping finds become one."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e, _ in spans(text)):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row, in code points with the end exclusive; empty for an empty or missing text."""

    @F.arrow_udf(SPANS)
    def run(column: pa.Array) -> pa.Array:
        fields = ("kind", "start", "end", "plain")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        return pa.array([[dict(zip(fields, span)) for span in spans(text.as_py())] for text in column], kind)

    return id_and_text(docs, id_col, text_col).select("doc_id", run("text").alias("spans"))


def masked(text: Column | str) -> Column:
    """A text column with personal data masked; missing texts stay missing."""

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([mask(text.as_py()) if text.is_valid else None for text in column], pa.string())

    return run(text)


def private_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many plain finds of each kind, a digest of them, and all finds as kind:start:end."""
    found = find(documents(spark, folder)).withColumn("plain", F.filter("spans", lambda s: s.plain))
    kinds = found.withColumn("kinds", F.transform("plain", lambda s: s.kind))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [(F.size("kinds") - F.size(F.array_remove("kinds", kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return kinds.select("doc_id", *counts, F.sha2(listed("plain").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
