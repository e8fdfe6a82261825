"""Finding and masking personal data by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, scheme marks, plus signs,
digits and words that announce an account or an address. From each anchor a parser for
its kind expands to both sides and checks what it has read: label structure for
addresses of mail, ranges for network addresses, check digits for cards and accounts.

Defined results: a null or empty text has no spans and stays as it is; repeated rows and
other columns are passed on. Spans of different kinds may overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hearthbook.llm.spans import SPANS
from hearthbook.llm.workers import map_arrow, replace_columns

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "address")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:?#]{1,256}:[^\s/@?#]{1,256}@[A-Za-z0-9.-]+")
_ACCOUNT = re.compile(r"[ \t]{0,3}(?i:(?:no|nr|number|nummer)\.?)?[ \t:#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8}|[0-9][0-9 -]{4,32}[0-9])\b")
_STREET_NUMBER = re.compile(r" ([0-9]{1,5}[a-z]?)\b")
_BEFORE_STREET = re.compile(r"\b[0-9]{1,5}[a-z]? (?:[^\W\d_]+\.? ){1,3}$")

ACCOUNT_CUES = ("iban", "account", "konto", "cuenta", "compte")
STREET_CUES = ("street", "avenue", "road", "straße", "strasse", "calle", "rue")


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def iban(code: str) -> bool:
    code = code.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def build_automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, words in (("at", ["@"]), ("scheme", ["://"]), ("plus", ["+"]), ("digit", list("0123456789")),
                        ("account", ACCOUNT_CUES), ("street", STREET_CUES)):
        for word in words:
            for form in {word, word.capitalize(), word.upper()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def _digit_spans(text: str, i: int, free: dict[str, int]) -> Iterator[tuple[int, str, int]]:
    """Network addresses and cards that start at digit ``i``; ``free`` holds the position
    from which each kind may match again."""
    if i >= free["ip"]:
        if m := _IP.match(text, i):
            free["ip"] = m.end()
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m.groups())):
                yield i, "ip", m.end()
        else:
            free["ip"] = _DIGITS.match(text, i).end()
    if i >= free["card"] and (m := _CARD.match(text, i)):
        free["card"] = m.end()
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield i, "card", m.end()


def _cue_spans(text: str, kind: str, begin: int, end: int) -> Iterator[tuple[int, str, int]]:
    """Accounts and street addresses next to the words that announce them."""
    if kind == "account" and (begin == 0 or not text[begin - 1].isalpha()):
        if (m := _ACCOUNT.match(text, end)) and (m[1][0].isdigit() or iban(m[1])):
            yield m.start(1), "account", m.end(1)
    elif kind == "street" and not text[end:end + 1].isalpha():
        while begin and text[begin - 1].isalpha():
            begin -= 1
        if m := _STREET_NUMBER.match(text, end):
            yield begin, "address", m.end()
        elif m := _BEFORE_STREET.search(text, max(0, begin - 80), begin):
            yield m.start(), "address", end


def find_spans(text: str, automaton) -> list[tuple[int, int, str, int]]:
    """``start, rank of the kind, kind, end`` of all personal data, in that order."""
    found: list[tuple[int, str, int]] = []
    free = dict.fromkeys(BASE_KINDS, 0)
    for last, (anchor, length) in automaton.iter(text):
        i = last - length + 1
        if anchor == "digit":
            found += _digit_spans(text, i, free)
        elif anchor == "at":
            begin = i
            while begin > free["email"] and text[begin - 1] in _LOCAL:
                begin -= 1
            if begin < i and (m := _DOMAIN.match(text, i + 1)):
                free["email"] = m.end()
                found.append((begin, "email", m.end()))
        elif anchor == "plus":
            if i >= free["phone"] and (m := _PHONE.match(text, i)):
                free["phone"] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append((i, "phone", m.end()))
        elif anchor == "scheme":
            if m := _LOGIN.match(text, last + 1):
                found.append((m.start(), "login", m.end()))
        else:
            found += _cue_spans(text, anchor, i, last + 1)
    return sorted((a, KINDS.index(k), k, b) for a, k, b in found)


def mask(text: str, spans: list[tuple[int, int, str, int]]) -> str:
    """``text`` with every stretch of personal data replaced by its first kind's name."""
    parts, at = [], 0
    for start, _, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


_automaton = None


def find_personal_data(df: DataFrame, text: str = "text", output: str = "spans", masked: str | None = None) -> DataFrame:
    """Add ``output``, the spans of personal data in ``text``, and ``masked``, if named: the
    text without them (``masked`` may be ``text`` itself)."""
    added = {output: SPANS} | ({masked: T.StringType()} if masked else {})

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        global _automaton
        _automaton = _automaton or build_automaton()
        texts = batch.column(text).to_pylist()
        spans = [find_spans(t, _automaton) if t else [] for t in texts]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
        new = {output: pa.array([[dict(zip(("start", "rank", "kind", "end"), s)) for s in row] for row in spans], kind)}
        if masked:
            new[masked] = pa.array([mask(t, s) if s else t for t, s in zip(texts, spans)], pa.string())
        yield replace_columns(batch, new)

    return map_arrow(df, run, added)
