"""Find personal data in text, plain or disguised, and give its place in the source text."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# A match starts at the first digit of a number: if that one fails, so do all others.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Latin letters that Cyrillic and Greek letters are drawn like.
LOOKALIKES = str.maketrans({
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T",
    "Х": "X", "І": "I", "α": "a", "ο": "o", "ν": "v", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Ο": "O",
    "＠": "@", "﹫": "@", "．": ".", "。": ".", "․": ".", "＋": "+", "－": "-", "‐": "-", "‑": "-", "–": "-",
    "（": "(", "）": ")", "\u00a0": " ", "\u2009": " ", "\u202f": " ",
} | {0xFF10 + i: str(i) for i in range(10)} | {0xFF21 + i: chr(65 + i) for i in range(26)}
  | {0xFF41 + i: chr(97 + i) for i in range(26)})
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}
# Characters that show nothing and can split an identifier.
INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")
# "at" and "dot" in brackets stand for the signs anywhere; bare words only
# between the parts of one address, so ordinary prose stays as it is.
BRACKETED = re.compile(r"[ ]?(?:\[[ ]?(at|dot)[ ]?\]|\([ ]?(at|dot)[ ]?\)|\{[ ]?(at|dot)[ ]?\}|<(at|dot)>)[ ]?", re.I)
# After an article, "dot" is mostly a noun ("at the dot product"), so there only
# well-known endings and two letters that are no English word make an address.
SPELLED_ADDRESS = re.compile(
    r"(?<![\w.%+-])[\w.%+-]{1,64}(?:[ ]at[ ]|@)"
    r"(?!(?:the|an?|this|that|each|every)[ ]dot[ ](?!(?:com|org|net|edu|gov|info)(?![\w-])|"
    r"(?!a[mnst]|b[ey]|do|he|i[fnst]|m[ey]|no|o[fnr]|so|to|u[ps]|we)[a-z]{2}(?![\w-])))"
    r"[\w-]{1,63}(?:(?:[ ]dot[ ]|\.)[\w-]{1,63}){0,4}[ ]dot[ ][a-z]{2,63}(?![\w-])", re.I)
SPELLED_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:[ ]dot[ ]|\.)[0-9]{1,3}){3}(?!\w)", re.I)
SPACED_SIGN = re.compile(r"[ ](?:at|dot)[ ]", re.I)
SPELLED_DIGITS = re.compile(r"(?<!\w)(?:{0}|[0-9]+)(?:[ .-]{{1,3}}(?:{0}|[0-9]+)){{6,}}(?!\w)".format("|".join(DIGIT_WORDS)), re.I)
# Letters and signs from outside the Latin script that the table above knows, and invisible ones.
FOREIGN = re.compile("[\u00a0\u00ad\u0370-\u052f\u2000-\u2015\u2024\u202f\u2060\u3002\ufe6b\ufeff-\uff5a]")
SIGN_WORDS = (" dot ", *(b + s + w for b in "[({<" for s in ("", " ") for w in ("at", "dot")))


def may_be_disguised(text: str) -> bool:
    """Whether a text holds anything the disguises are made of; plain substring counts keep this cheap."""
    if not text.isascii() and FOREIGN.search(text):
        return True
    low = text.lower()
    if any(w in low for w in SIGN_WORDS):
        return True
    # A separator counts for one of two equal neighbours only, so a count may be half the truth.
    spelled = sum(low.count(mark + w + mark) for w in DIGIT_WORDS for mark in " .-")
    return spelled > 0 and 2 * spelled + sum(map(low.count, "0123456789")) >= 6


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their @ signs, so that text without one is never scanned."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Undisguised personal data as ``(start, end, kind)``, leftmost and apart within each kind."""
    found = [(s, e, "email") for s, e in _emails(text)]
    if not any(map(text.__contains__, "0123456789")):
        return found
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return found


class Transduced:
    """A text under rewriting that remembers where each of its characters came from."""

    def __init__(self, text: str):
        self.text = text
        self.starts = list(range(len(text)))
        self.ends = list(range(1, len(text) + 1))

    def rewrite(self, changes: list[tuple[int, int, str]]) -> None:
        """Replace ``(start, end, new)`` pieces, in order; each new character stands for its whole piece."""
        text, starts, ends, at = [], [], [], 0
        for s, e, new in changes:
            text += [self.text[at:s], new]
            starts += self.starts[at:s] + [self.starts[s]] * len(new)
            ends += self.ends[at:s] + [self.ends[e - 1]] * len(new)
            at = e
        self.text = "".join(text) + self.text[at:]
        self.starts = starts + self.starts[at:]
        self.ends = ends + self.ends[at:]

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def _spell_out(text: str) -> Iterator[tuple[int, int, str]]:
    """Runs of at least seven spelled or written digit groups, one of them spelled, as plain digits."""
    for run in SPELLED_DIGITS.finditer(text):
        parts = list(re.finditer(r"[A-Za-z]+|[0-9]+", run[0]))
        if any(p[0].isalpha() for p in parts):
            digits = "".join(DIGIT_WORDS.get(p[0].lower(), p[0]) for p in parts)
            # Nobody spells out a long number but to be called or paid: without a
            # plus sign, one of a phone's length is taken as a phone number.
            called = 10 <= len(digits) <= 15 and not (len(digits) > 13 and _luhn(digits))
            yield run.start(), run.end(), "+" * (called and text[: run.start()][-1:] != "+") + digits


def disguised_spans(text: str) -> list[tuple[int, int, str]]:
    """Personal data that only shows after undoing disguises, as spans of the given text."""
    t = Transduced(text.translate(LOOKALIKES))  # one character for one, so places stay
    t.rewrite([(*m.span(), "") for m in INVISIBLE.finditer(t.text)])
    signs = {"at": "@", "dot": "."}
    t.rewrite([(*m.span(), signs[next(filter(None, m.groups())).lower()]) for m in BRACKETED.finditer(t.text)])
    t.rewrite([(a.start() + m.start(), a.start() + m.end(), signs[m[0].strip().lower()])
               for a in SPELLED_ADDRESS.finditer(t.text) for m in SPACED_SIGN.finditer(a[0])])
    t.rewrite([(a.start() + m.start(), a.start() + m.end(), ".")
               for a in SPELLED_IP.finditer(t.text) for m in SPACED_SIGN.finditer(a[0])])
    t.rewrite(list(_spell_out(t.text)))
    return [(*t.source(s, e), kind) for s, e, kind in plain_spans(t.text)] if t.text != text else []


def all_spans(text: str | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Plain spans, and those with the disguised ones added, both by start and then kind.

    A disguised span that overlaps a plain one of any kind is left out: the
    plain one stays as it is.
    """
    if not text:
        return [], []
    order = {k: i for i, k in enumerate(KINDS)}
    plain = sorted(plain_spans(text), key=lambda s: (s[0], order[s[2]]))
    spans = plain
    if may_be_disguised(text):
        new = sorted(set(disguised_spans(text)), key=lambda s: (s[0], order[s[2]]))
        kept, i = [], 0
        for span in new:
            while i < len(plain) and plain[i][1] <= span[0]:
                i += 1
            if all(p[0] >= span[1] or p[1] <= span[0] for p in plain[max(0, i - 1) : i + 4]):
                kept.append(span)
        spans = sorted(plain + kept, key=lambda s: (s[0], order[s[2]]))
    return plain, spans


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span, or union of overlapping spans, replaced by its kind in angle brackets."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Email and network addresses, card and phone numbers of every text.

    Takes ``text`` and the columns to ``keep`` (others are ignored). Returns
    per row those columns, ``base`` and ``spans`` (arrays of ``start, end, kind`` in code
    points, end exclusive: the plain ones, and all) and ``redacted`` (the text
    with all spans replaced). Null and empty texts hold nothing, and a null
    text stays null. Rows are handled one by one: repeats give equal results.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [all_spans(t) for t in frame["text"]]
            as_rows = [[[{"start": s, "end": e, "kind": k} for s, e, k in spans] for spans in both] for both in found]
            redacted = [redact(t, s) if s else t for t, (_, s) in zip(frame.pop("text"), found)]
            yield frame.assign(base=[b for b, _ in as_rows], spans=[s for _, s in as_rows], redacted=redacted)

    span = "array<struct<start: int, end: int, kind: string>>"
    rows = docs.select(*keep, F.col("text").cast("string"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInPandas(search, f"{kept}base {span}, spans {span}, redacted string")


def personal_data_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: the number of finds of each kind, all their places, and a digest of the plain ones."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
