"""Personal data in texts, plain or disguised.

Plain identifiers are found by fixed patterns.  For disguised ones, a chain of
transducers rewrites the text: full-width and other look-alike characters to
ASCII, zero-width characters to nothing, spelled digits to digits, and forms like
``[at]`` or `` dot `` to their signs.  Each keeps, for every character it
writes, where that came from, so identifiers found in the rewritten text are
reported at their place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses are looked for from each ``@`` outwards: its local part is the run before it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        match = _DOMAIN.match(text, at)
        start = at
        while start > free and _LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        if match and start < at:
            yield start, match.end()
            free = match.end()
        at = text.find("@", max(at + 1, free))


def plain(text: str) -> list[Span]:
    """(start, end, kind) of identifiers written plainly, by start, then kind."""
    found: list[Span] = [(s, e, "email") for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m.group().split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(len, _DIGITS.findall(m.group()))) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# Letters of other scripts that look like ASCII ones, script by script.
_ALIKE = (
    ("авекмнорстухһіјѕԁԛԝ", "abekmhopctyxhijsdqw"),
    ("АВЕКМНОРСТУХІЈЅԚԜ", "ABEKMHOPCTYXIJSQW"),
    ("αικνορτυχ", "aikvoptux"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
)
LOOKALIKES = {c: plain for letters, alike in _ALIKE for c, plain in zip(letters, alike)}
LOOKALIKES |= {"\u24d0": "@", "\u24b6": "@"}  # a circled "a"
# Dashes between digits, and East Asian full stops within a name or number; elsewhere they part words.
_DASH = re.compile(r"(?<=[0-9)])[\u2010-\u2014\u2212](?=[0-9(])")
_FULL_STOP = re.compile(r"(?<=[A-Za-z0-9])[\u3002\uff61](?=[a-z0-9])")
HIDDEN = "​‌‍⁠﻿­"
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
           "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORDS = "|".join(SPELLED)
_NEXT = rf"(?=(?:{_WORDS}|[0-9]+)(?![\w@%+]))"
# A spelled digit, with the gaps between it and the numbers beside it.
_SPELLED_DIGIT = re.compile(rf"(?:(?<=[0-9])[ -])?(?<![A-Za-z])({_WORDS})(?![A-Za-z])(?:[ -]{_NEXT})?", re.I)
_AFTER = "|".join(rf"(?<=\b{w})" for w in SPELLED)
_COMMA = re.compile(rf"(?:{_AFTER}),\s*{_NEXT}|(?<=[0-9]),\s*(?=(?:{_WORDS})(?![\w@%+]))", re.I)
_BRACKETED = re.compile(r"\s*[\[({<]\s*(at|@|dot|\.|punkt|arroba|punto|point)\s*[\])}>]\s*|\s+[-_*]+(at|dot)[-_*]+\s+", re.I)
# After these words "dot" is a noun, unless a common ending follows.
_NOUN = "".join(rf"(?<!\b{w})" for w in ("the", "a", "an", "this", "that", "each", "every", "no"))
ENDINGS = "com|org|net|edu|gov|info|io|co|uk|de|fr|es|eu|us"
COUNTRIES = "it|ca|ch|at|nl|au|jp"
_DOT = re.compile(rf"(?<=[A-Za-z0-9])(?:{_NOUN}|(?=\s+dot\s+(?:{ENDINGS})\b))\s+dot\s+(?=[A-Za-z0-9])", re.I)
# Before a written dot, "at" is a sign only if the ending is a common one and no verb or pronoun stands before it.
_PROSE = "".join(rf"(?<!\b{w})" for w in "is are was were be been am it us me we you him her them they out up".split()) + "(?<!ed)(?<!ing)(?<!able)"
_AT = re.compile(rf"(?<=[A-Za-z0-9]){_PROSE}\s+at\s+(?=(?:[A-Za-z0-9-]+\.)+(?:{ENDINGS}|{COUNTRIES})\b)", re.I)
_SPELLED_AT = re.compile(r"(?<=[A-Za-z0-9])\s+at\s+(?=(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2})", re.I)
_LOOSE_AT = re.compile(r"(?<=[A-Za-z0-9])\s+@\s*(?=[A-Za-z0-9])|(?<=[A-Za-z0-9])@\s+(?=[A-Za-z0-9])")
_LOOSE_DOT = re.compile(r"(?<=[A-Za-z0-9])\s+\.\s*(?=[A-Za-z]{2})")
_IN_DOMAIN = re.compile(r"@[A-Za-z0-9.-]+$")
# Signs as web pages escape them.
_ESCAPED = re.compile(r"&#(?:0*64|x0*40);|&commat;|%40|&#(?:0*46|x0*2e);|&period;", re.I)
# An address in one word: name_at_example_dot_com.
_ONE_WORD = re.compile(rf"(?<=[A-Za-z0-9])[_-]at[_-]((?:[A-Za-z0-9-]{{1,63}}?[_-]dot[_-]){{1,8}}(?:{ENDINGS}|{COUNTRIES}))(?![A-Za-z0-9])", re.I)
_PLUS = re.compile(r"\bplus[ -]+(?=\(?[0-9])", re.I)
# Numbers in which letters stand for 0 and 1.
_LETTERED = re.compile(r"(?<![\w@.%+-])\+?[0-9OIl](?:[ ().-]{0,2}[0-9OIl]){4,}+(?![\w@%])")
_AS_DIGITS = str.maketrans("OIl", "011")
_SPACED_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?: \. ?[0-9]{1,3}){3}(?![\w.])")
_GROUPS = re.compile(r"(?<![\w.])[0-9]{4}([._/])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)")
_NUMBER_HINT = re.compile(r"[0-9][ .()-]{0,2}[OIl](?![a-km-z])|(?<![A-Za-z])[OIl][ .()-]{0,2}[0-9]|[0-9] \. ?[0-9]|[0-9]{4}[._/][0-9]{4}[._/][0-9]{4}"
                          r"|%40|&#|&commat|[_-]dot[_-]|\bplus[ -]", re.I)
_HINT = re.compile(r"[^\x00-ɏ]|\s@|@\s|\s[-_*]+(?:at|dot)[-_*]+\s|[­]|[\[({<]\s*(?:at|@|dot|\.|punkt|arroba|punto|point)\s*[\])}>]|\sdot\s|\sat\s+[a-z0-9-]+\.[a-z0-9]"
                   rf"|\b(?:{_WORDS})\b[ ,.()-]+(?:{_WORDS}|[0-9])|[0-9][ ,.()-]+(?:{_WORDS})\b", re.I)


class Rewritten:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = list(range(len(text)))
        self.ends = list(range(1, len(text) + 1))

    def replace(self, pattern: re.Pattern[str], new: Callable[[re.Match[str]], str]) -> None:
        """Rewrite every match; each new character stands for the whole match, or for its own if there are as many."""
        text, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            s, e = m.span()
            written = new(m)
            if written == m.group():
                continue
            text += [self.text[at:s], written]
            same = len(written) == e - s
            starts += self.starts[at:s] + (self.starts[s:e] if same else [self.starts[s]] * len(written))
            ends += self.ends[at:s] + (self.ends[s:e] if same else [self.ends[e - 1]] * len(written))
            at = e
        self.text = "".join(text) + self.text[at:]
        self.starts, self.ends = starts + self.starts[at:], ends + self.ends[at:]


def _plain_character(m: re.Match[str]) -> str:
    c = m.group()
    if c in HIDDEN:
        return ""
    folded = LOOKALIKES.get(c) or str(unicodedata.decimal(c, "")) or unicodedata.normalize("NFKC", c)
    return folded if folded.isascii() and ".." not in folded else c  # an ellipsis belongs to no identifier


def _sign(m: re.Match[str]) -> str:
    return "@" if (m.group(1) or m.group(2)).lower() in ("at", "@", "arroba") else "."


def _unescaped(m: re.Match[str]) -> str:
    return "@" if m.group().lower().strip("&#x0;") in ("64", "4", "commat", "%4") else "."


def _lettered(m: re.Match[str]) -> str:
    """Letters are digits where most of a number is written in digits."""
    number = m.group()
    digits, letters = sum(map(len, _DIGITS.findall(number))), sum(map(number.count, "OIl"))
    return number.translate(_AS_DIGITS) if digits > letters else number


def _dot_of_domain(m: re.Match[str]) -> str:
    """A dot between spaces belongs to an address if it follows the beginning of a domain."""
    return "." if _IN_DOMAIN.search(m.string[max(0, m.start() - 80):m.start()]) else m.group()


def disguised(text: str) -> list[Span]:
    """Identifiers that only show once their disguise is undone, at their place in ``text``."""
    if not _HINT.search(text) and not _NUMBER_HINT.search(text):
        return []
    view = Rewritten(text)
    view.replace(re.compile(r"[^\x00-¬®-ɏ\u3002\uff61]"), _plain_character)
    view.replace(_DASH, lambda m: "-")
    view.replace(_FULL_STOP, lambda m: ".")
    view.replace(_ESCAPED, _unescaped)
    view.replace(_ONE_WORD, lambda m: "@" + re.sub("[_-]dot[_-]", ".", m.group(1), flags=re.I))
    view.replace(_BRACKETED, _sign)
    view.replace(_COMMA, lambda m: " ")
    view.replace(_SPELLED_DIGIT, lambda m: SPELLED[m.group(1).lower()])
    view.replace(_LETTERED, _lettered)
    view.replace(_PLUS, lambda m: "+")
    view.replace(_SPACED_IP, lambda m: m.group().replace(" ", ""))
    view.replace(_GROUPS, lambda m: m.group().replace(m.group(1), "-"))
    spelled = _DOT.search(view.text) is not None
    view.replace(_DOT, lambda m: ".")
    view.replace(_SPELLED_AT if spelled else _AT, lambda m: "@")
    view.replace(_LOOSE_AT, lambda m: "@")
    view.replace(_LOOSE_DOT, _dot_of_domain)
    return sorted((view.starts[s], view.ends[e - 1], kind) for s, e, kind in plain(view.text))


def find(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain identifiers, and the disguised ones that lie in none of them."""
    text = text or ""
    base, more, at, reach = plain(text), [], 0, 0
    for d in disguised(text):
        while at < len(base) and base[at][0] <= d[0]:
            reach = max(reach, base[at][1])
            at += 1
        if d[1] > reach:
            more.append(d)
    return base, more


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{s}:{e}" for s, e, kind in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Where each document's ``text`` holds personal data.

    ``spans`` lists all of it as kind:start:end in code points, ``plain`` only what
    is written plainly, and the counts are of the plain ones.  Null texts count as
    empty.  Repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, more = find(text.as_py())
                every = sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))
                counts = [sum(s[2] == kind for s in base) for kind in KINDS]
                rows.append((*counts, len(more), _listed(base), _listed(every)))
            if rows:
                yield pa.record_batch([batch.column(0), *map(pa.array, zip(*rows))],
                                      ["doc_id", *(f"n_{k}" for k in KINDS), "n_disguised", "plain", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, n_disguised bigint, "
             "plain string, spans string")
