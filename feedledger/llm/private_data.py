"""Personal data found in plain and in disguised form, with source positions.

A text is searched twice: as written, and after three transducers have undone
common disguises (look-alike letters and invisible characters, digits spelled
as words, "at"/"dot" spelled out).  Every transducer keeps an alignment to the
text it read, so a match in the normalised text maps back to the characters of
the source, which is what a redaction has to replace.

Positions are code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

KINDS = ("email", "ip", "card", "phone")

# --- detectors ---------------------------------------------------------------

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a digit run begins, so the look-behind changes
# no result; it keeps the search linear on very long digit runs.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, in time linear in the text.

    The local part of an address is the run of local characters before its
    ``@``, so the search goes from one ``@`` to the next.
    """
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_CHARS))
        free = at + 1
        if start < at and (domain := EMAIL_DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_address(match: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in match.split(".")]
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def is_card(match: str) -> bool:
    digits = NOT_DIGIT.sub("", match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(match: str) -> bool:
    return 9 <= len(NOT_DIGIT.sub("", match)) <= 15


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Identifiers of each kind in the text as it stands."""
    def kept(pattern: re.Pattern, holds: Callable[[str], bool]) -> list[tuple[int, int]]:
        return [m.span() for m in pattern.finditer(text) if holds(m[0])]

    return {
        "email": list(find_emails(text)),
        "ip": kept(IP, is_address),
        "card": kept(CARD, is_card),
        "phone": kept(PHONE, is_phone),
    }


# --- transducers -------------------------------------------------------------

# Letters of other scripts that look like the Latin letter they are paired with.
LOOK_ALIKES = dict(zip(
    "абвгдеёзіјкмнорстухѕԁһԛԝАВСЕНІЈКМОРТХЅαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "a6brдee3ijkmhopctyxsdhqwABCEHIJKMOPTXSaeiкvoptuxABEZHIKMNOPTYX", strict=True))
# Characters that show nothing: soft hyphen, zero-width marks, word joiner, byte-order mark.
INVISIBLE = "­​‌‍⁠﻿"

DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
ANY_DIGIT = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
AT_WORDS, DOT_WORDS = r"at|arroba|arobase", r"dot|punkt|point|punto"

#: An edit puts ``new`` in the place of the characters start to end.
Edit = tuple[int, int, str]


class Aligned:
    """A rewritten text and, for each edit, where it came from in the source."""

    def __init__(self, text: str, edits: list[tuple[int, int, int, int]] | None = None):
        self.text = text
        # (start, end) in this text and (start, end) in the source, in order
        self.edits = edits or []
        self.starts = [e[0] for e in self.edits]

    def source_start(self, at: int) -> int:
        """The source position of the character that stands at ``at``."""
        k = bisect_right(self.starts, at) - 1
        if k < 0:
            return at
        _, end, source, source_end = self.edits[k]
        return source if at < end else source_end + at - end

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        k = bisect_right(self.starts, end - 1) - 1
        if k >= 0 and end - 1 < self.edits[k][1]:
            return self.source_start(start), self.edits[k][3]
        return self.source_start(start), self.source_start(end - 1) + 1

    def is_rewritten(self, start: int, end: int) -> bool:
        """Whether the span holds or spans an edit."""
        k = bisect_right(self.starts, end - 1) - 1
        return k >= 0 and (self.edits[k][1] > start or self.edits[k][0] > start)

    def rewrite(self, edits: Iterable[Edit]) -> Aligned:
        """Apply further edits, given in order, and keep the alignment to the source."""
        pieces: list[str] = []
        out: list[tuple[int, int, int, int]] = []
        done = length = old = 0

        def copy_until(stop: int) -> None:
            nonlocal done, length, old
            while old < len(self.edits) and self.edits[old][1] <= stop:
                start, end, source, source_end = self.edits[old]
                if start >= done:
                    out.append((start - done + length, end - done + length, source, source_end))
                old += 1
            pieces.append(self.text[done:stop])
            length += stop - done
            done = stop

        for start, end, new in edits:
            source, source_end = self.source_span(start, end)
            copy_until(start)
            pieces.append(new)
            out.append((length, length + len(new), source, source_end))
            length += len(new)
            done = end
        if not out:
            return self
        copy_until(len(self.text))
        return Aligned("".join(pieces), out)


@cache
def plain_character(char: str) -> str:
    """The ASCII character that ``char`` stands for, itself if there is none."""
    if char in INVISIBLE:
        return ""
    if char in LOOK_ALIKES:
        return LOOK_ALIKES[char]
    plain = unicodedata.normalize("NFKC", char)
    if unicodedata.category(char) == "Nd":
        plain = str(unicodedata.digit(char))
    return plain if len(plain) == 1 and plain.isascii() and plain != " " else char


def look_alike_edits(text: str) -> Iterator[Edit]:
    """Look-alike, full-width and invisible characters, one edit for each."""
    if text.isascii():
        return
    odd = "".join(re.escape(c) for c in sorted(set(text)) if not c.isascii() and plain_character(c) != c)
    if odd:
        for m in re.finditer(f"[{odd}]", text):
            yield m.start(), m.end(), plain_character(m[0])


# These patterns read lower-case text and begin with a plain set of characters,
# which lets the search skip quickly through prose.
OPEN, CLOSE = r"[\[({<]", r"[\])}>]"
DOT_SIGNS = [f" {word} " for word in DOT_WORDS.split("|")] + list("[({<")
DISGUISED_AT = re.compile(
    rf"[\s\[({{<](?:(?<=\s){OPEN}|(?<={OPEN}))\s?(?:{AT_WORDS}|@)\s?{CLOSE}\s?"
    rf"|\s(?:{AT_WORDS})\s(?=[a-z0-9-]{{1,63}}(?: (?:{DOT_WORDS}) |\s?{OPEN}\s?(?:{DOT_WORDS}|\.)))")
DISGUISED_DOT = re.compile(
    rf"[\s\[({{<](?:(?<=\s){OPEN}|(?<={OPEN}))\s?(?:{DOT_WORDS}|\.)\s?{CLOSE}\s?"
    rf"| (?:{DOT_WORDS}) (?=[a-z0-9])")
BETWEEN = r"[\s,-]{1,2}"
TWO_DIGIT_WORDS = re.compile(rf"{BETWEEN}(?:{ANY_DIGIT}){BETWEEN}(?:{ANY_DIGIT})(?![^\W_])")
DIGIT_RUN = re.compile(
    rf"(?<![^\W_])(?:plus[\s-])?(?:{ANY_DIGIT}|[0-9]+)(?:{BETWEEN}(?:{ANY_DIGIT}|[0-9]+))+(?![^\W_])")
DIGIT_PART = re.compile(rf"(?:plus)?[\s,-]*(?:{ANY_DIGIT})|plus[\s-]")
WORD = re.compile(r"[^\W\d_]+")
#: A spelled number shorter than this is prose ("two one-way streets").
LEAST_SPELLED = 4


def lower(text: str) -> str:
    """Lower case, character by character, so that positions stay."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def spelled_digit_edits(text: str) -> Iterator[Edit]:
    """Runs of at least ``LEAST_SPELLED`` digit words become digits."""
    low = lower(text)
    if not TWO_DIGIT_WORDS.search(low):  # holds in any run of three or more
        return
    for run in DIGIT_RUN.finditer(low):
        words = [w for w in WORD.findall(run[0]) if w != "plus"]
        if len(words) < LEAST_SPELLED:
            continue
        for part in DIGIT_PART.finditer(low, run.start(), run.end()):
            said = WORD.findall(part[0])
            yield part.start(), part.end(), "".join("+" if w == "plus" else DIGIT_WORDS[w] for w in said)


def spelled_sign_edits(text: str) -> Iterator[Edit]:
    """"at" and "dot" in place of the signs, bracketed or between words."""
    low = lower(text)
    if not any(sign in low for sign in DOT_SIGNS):  # an address needs a dot
        return
    found = [(m.start(), m.end(), "@") for m in DISGUISED_AT.finditer(low)]
    found += [(m.start(), m.end(), ".") for m in DISGUISED_DOT.finditer(low)]
    end = 0
    for edit in sorted(found):
        if edit[0] >= end:
            end = edit[1]
            yield edit


TRANSDUCERS = (look_alike_edits, spelled_digit_edits, spelled_sign_edits)


def undisguise(text: str) -> Aligned:
    aligned = Aligned(text)
    for transducer in TRANSDUCERS:
        aligned = aligned.rewrite(transducer(aligned.text))
    return aligned


def find_disguised(text: str, plain: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Identifiers that only the normalised text shows, at their source positions."""
    aligned = undisguise(text)
    if not aligned.edits:
        return {kind: [] for kind in KINDS}
    found = {}
    for kind, spans in find_spans(aligned.text).items():
        mapped = [aligned.source_span(*s) for s in spans if aligned.is_rewritten(*s)]
        known = plain[kind]
        starts = [s for s, _ in known]
        found[kind] = []
        for start, end in mapped:
            k = bisect_right(starts, start) - 1
            if k < 0 or known[k][1] < end:  # not inside a span that is known already
                found[kind].append((start, end))
    return found


def joined(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


# --- Spark -------------------------------------------------------------------

REPORT_SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                 "base_sha256 string, spans string, n_disguised long")


def find_private_data(docs: DataFrame) -> DataFrame:
    """Count and locate personal data in every document.

    One row per input row: the counts of plainly written identifiers by kind,
    the SHA-256 of their span list, all spans (plain and disguised) as
    ``kind:start:end`` joined by commas, and how many were disguised.  A NULL
    text counts as empty; repeated rows give repeated results; other columns
    are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                plain = find_spans(text)
                disguised = find_disguised(text, plain)
                rows.append((*(len(plain[k]) for k in KINDS),
                             hashlib.sha256(joined(plain).encode()).hexdigest(),
                             joined({k: plain[k] + disguised[k] for k in KINDS}),
                             sum(map(len, disguised.values()))))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(search, REPORT_SCHEMA)


def redact(text: str) -> str:
    """The text with each identifier replaced by its kind in angle brackets.

    Where spans overlap, the one that begins first names the whole stretch.
    """
    plain = find_spans(text)
    disguised = find_disguised(text, plain)
    spans = sorted((a, -b, k) for k in KINDS for a, b in plain[k] + disguised[k])
    pieces, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            pieces += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, -end)
    return "".join([*pieces, text[done:]]) if spans else text


def redact_private_data(docs: DataFrame) -> DataFrame:
    """Documents with personal data replaced in ``text`` and ``n_chars`` set anew.

    All rows and columns stay; a NULL text stays NULL.
    """
    at, size = docs.columns.index("text"), docs.columns.index("n_chars")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else redact(t) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            columns[size] = pa.array([None if t is None else len(t) for t in texts], batch.schema.field(size).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return find_private_data(spark.read.parquet(f"{folder}/documents.parquet"))
