"""Personal data in texts, plain and disguised, as spans of the original text.

Plain e-mail addresses, IP addresses, payment cards and phone numbers are
matched as written. For disguised ones a transducer rewrites the text
(look-alike characters, spelled digits, written-out "at" and "dot") and keeps
the source offset of everything it emits; the same detectors run over the
rewritten text, and what they find is mapped back.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters that look like Latin ones.
_ALIKE = dict(zip("аеорсухіјѕԁɡһκοραντ", "aeopcyxijsdghkopavt"))
_ALIKE |= dict(zip("АВЕКМНОРСТУХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEKMHOPCTYXIJSABEZHIKMNOPTYX"))
#: These equal I, i, s and K when case is ignored.
_ALIKE |= dict(zip("\u0130\u0131\u017f\u212a", "IisK"))
#: Digit words of English, German, French and Spanish.
_DIGITS = {
    "zero": 0, "null": 0, "zéro": 0, "cero": 0, "one": 1, "eins": 1, "un": 1, "uno": 1, "two": 2, "zwei": 2,
    "deux": 2, "dos": 2, "three": 3, "drei": 3, "trois": 3, "tres": 3, "four": 4, "vier": 4, "quatre": 4,
    "cuatro": 4, "five": 5, "fünf": 5, "cinq": 5, "cinco": 5, "six": 6, "sechs": 6, "seis": 6, "seven": 7,
    "sieben": 7, "sept": 7, "siete": 7, "eight": 8, "acht": 8, "huit": 8, "ocho": 8, "nine": 9, "neun": 9,
    "neuf": 9, "nueve": 9,
}
_AT, _DOT = r"(?:at|arroba|chez|ät)", r"(?:dot|punkt|point|punto)"
_LABEL = r"[A-Za-z0-9-]+"
_REWRITE = re.compile(
    rf"(?P<at> *[(\[{{<] *{_AT} *[)\]}}>] *)|(?P<dot> *[(\[{{<] *{_DOT} *[)\]}}>] *)"
    rf"|(?P<bareat>(?<=[a-z0-9]) {_AT} (?={_LABEL}(?: {_DOT} {_LABEL})+))|(?P<baredot>(?<=[a-z0-9]) {_DOT} (?=[a-z0-9]))"
    rf"|(?P<plus>\bplus (?=[0-9]|(?:{'|'.join(_DIGITS)})\b))|\b(?P<digit>{'|'.join(_DIGITS)})\b",
    re.IGNORECASE,
)
_SPELLED, _GAP = f"(?:{'|'.join(_DIGITS)})", "[ ().+-]+"
#: In lower-case texts without "@" and unusual letters, only these let a rewrite add or change an identifier: a
#: written-out at, dot or plus, or a digit word beside another digit. All identifiers but e-mail addresses have many digits.
_HINTS = [
    re.compile(pattern)
    for pattern in (
        rf"[(\[{{<] *(?:{_AT}|{_DOT}) *[)\]}}>]",
        rf" {_DOT} ",
        r"plus [0-9]",
        rf"[0-9]{_GAP}{_SPELLED}\b",
        rf"\W{_SPELLED}{_GAP}(?:[0-9]|{_SPELLED}\b)",
    )
]
_INVISIBLE = "­​‌‍⁠﻿"


def _compatible() -> dict[str, str]:
    """Wide, mathematical and circled forms of letters, digits and marks, by Unicode's own rule."""
    wanted = set(_LOCAL + "@ ()")
    blocks = [*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800), *range(0x2460, 0x24EA), 0xFE52, 0xFE6B, 0x2024]
    forms = ((chr(c), unicodedata.normalize("NFKC", chr(c))) for c in blocks)
    return {c: plain for c, plain in forms if plain in wanted and len(plain) == 1}


_ALIKE |= _compatible()
_TABLE = str.maketrans(_ALIKE)
_STRANGE = frozenset(_ALIKE) | frozenset(_INVISIBLE)
_HIDDEN = re.compile(f"[{_INVISIBLE}]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    own = [int(c) for c in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans as written, by kind and then start; matches of one kind never overlap."""
    spans, after = [], 0
    for m in _DOMAIN.finditer(text):
        part = text[max(after, text.rfind("@", 0, m.start()) + 1) : m.start()]
        local = len(part) - len(part.rstrip(_LOCAL))
        if local:
            spans.append(("email", m.start() - local, m.end()))
            after = m.end()
    for m in _DOTTED.finditer(text):
        numbers, start = m[0].split("."), m.start()
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or 0) <= 255 for n in four):
                spans.append(("ip", start, end))
            start = end + 1
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def rewrite(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """The normalised text, and for each of its stretches: start, start in the source, and source length.

    A stretch whose source length equals its own was copied character by
    character; any other stands for its whole source.
    """
    plain = text.translate(_TABLE)
    edits = [(m.start(), m.end(), "") for m in _HIDDEN.finditer(plain)]
    for m in _REWRITE.finditer(plain):
        kind = m.lastgroup or ""
        new = str(_DIGITS[m["digit"].lower()]) if kind == "digit" else "@" if "at" in kind else "." if "dot" in kind else "+"
        edits.append((m.start(), m.end(), new))
    out, starts, sources, lengths, at, size = [], [], [], [], 0, 0
    for start, end, new in [*sorted(edits), (len(plain), len(plain), "")]:
        if start < at:
            continue
        for part, source, length in ((plain[at:start], at, start - at), (new, start, end - start)):
            if part:
                out.append(part)
                starts.append(size)
                sources.append(source)
                lengths.append(length)
                size += len(part)
        at = end
    return "".join(out), starts, sources, lengths


def may_disguise(text: str) -> bool:
    """False only if the normalised text shows the same identifiers as the text itself."""
    if "@" in text or not (text.isascii() or _STRANGE.isdisjoint(text)):
        return True
    lower = f" {text.lower()}"
    return any(hint.search(lower) for hint in _HINTS)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans that only the normalised text shows, in source characters; no plain one of its kind covers any."""
    if not may_disguise(text):
        return []
    clean, starts, sources, lengths = rewrite(text)
    sizes = [b - a for a, b in zip(starts, [*starts[1:], len(clean)])]
    taken = {k: [(s, e) for kind, s, e in plain if kind == k] for k in KINDS}
    begins = {k: [s for s, _ in v] for k, v in taken.items()}
    found = []
    for kind, start, end in plain_spans(clean):
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        begin = sources[i] + (start - starts[i] if lengths[i] == sizes[i] else 0)
        stop = sources[j] + (end - starts[j] if lengths[j] == sizes[j] else lengths[j])
        before = bisect_right(begins[kind], begin) - 1
        if before < 0 or taken[kind][before][1] < stop:
            found.append((kind, begin, stop))
    return found


def written(spans: list[Span]) -> str:
    """kind:start:end of each span, by kind as listed and then start, joined with commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1])))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document with the personal data of its whole text.

    doc_id; n_email, n_ip, n_card and n_phone count what is written plainly;
    base_sha256 is the SHA-256 of those spans; spans lists all, disguised ones
    included; n_disguised counts the latter. A disguised one that reaches beyond
    a plain one stands beside it. Offsets are code points, ends
    exclusive. A null or empty text has no spans; repeated rows repeat in the
    result; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                plain = plain_spans(text := text.as_py() or "")
                more = disguised_spans(text, plain)
                counts = [sum(k == kind for k, _, _ in plain) for kind in KINDS]
                digest = hashlib.sha256(written(plain).encode()).hexdigest()
                rows.append((*counts, digest, written(plain + more), len(more)))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"],
            )

    key = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {key}, {counts}, base_sha256 string, spans string, n_disguised long"
    )
