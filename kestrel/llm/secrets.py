"""Secrets in text: known patterns, and strings whose letters look random.

Three patterns find assigned credentials, access key ids and long hexadecimal strings.
Beyond these, every long unbroken string is scanned by a sliding window: the Shannon
entropy of the window is kept from letter counts that change by one letter in and one
out, and compared with the limit of the string's character class.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import schema_with, text_chunks

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# character class of a window and the least entropy, in bits a letter, that looks random;
# letters of one case alone are never reported, as words can be long
LIMITS = {"hex": 2.9, "mixed": 3.6}
# whole strings that are random by design and public, or plainly no secrets: numbers, unique
# ids, rulers
ALLOWED_STRING = re.compile(r"[0-9]+|[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}|[=_/+-]+")
# parts of strings that are exempt, while what stands around them is scanned: checksums with
# their name, and words of sample values
ALLOWED_PART = re.compile(r"(?i:sha(?:1|256|512)-[a-z0-9+/]+=*|example|integrity|placeholder|0123456789|abcdefghij)")
# what leads to the path of a web address; a query after it can hold keys and is scanned
ADDRESS = re.compile(r"[^?#]*\b(?:https?://|www\.)[^?#]*\Z", re.IGNORECASE)
_BREAKS = " \n\t\r\"'<>()"
_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]
_HEX_LETTERS = frozenset("0123456789abcdefABCDEF")
_NOT_HEX = bytes(0x20 if chr(b) not in "0123456789abcdef" else 0x61 for b in range(256))


def pattern_spans(text: str, lowered: str, data: bytes) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the known patterns, leftmost first and without overlap in each
    kind.  ``lowered`` and ``data`` are the text in lower case and in UTF-8: plain searches
    there rule most texts out before a pattern runs."""
    found = []
    if any(word in lowered for word in ("password", "passwd", "secret", "token", "api")):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    if b"a" * LEAST_HEX in data.translate(_NOT_HEX):
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def random_spans(string: str) -> Iterator[tuple[int, int]]:
    """Joined windows of ``string`` whose entropy reaches the limit of their class."""
    counts: dict[str, int] = {}
    total = 0.0  # sum of n * log2(n) over the letter counts
    digits = lower = upper = other = 0
    start = end = -1
    for i, letter in enumerate(string):
        n = counts.get(letter, 0)
        total += _TERMS[n + 1] - _TERMS[n]
        counts[letter] = n + 1
        digits += letter.isdigit()
        lower += letter.islower()
        upper += letter.isupper()
        other += letter not in _HEX_LETTERS
        if i >= WINDOW:
            gone = string[i - WINDOW]
            n = counts[gone]
            total += _TERMS[n - 1] - _TERMS[n]
            counts[gone] = n - 1
            digits -= gone.isdigit()
            lower -= gone.islower()
            upper -= gone.isupper()
            other -= gone not in _HEX_LETTERS
        if i < WINDOW - 1 or not digits or not (lower or upper):
            continue
        if math.log2(WINDOW) - total / WINDOW >= LIMITS["mixed" if other else "hex"]:
            if i - WINDOW + 1 > end:
                if end > 0:
                    yield start, end
                start = i - WINDOW + 1
            end = i + 1
    if end > 0:
        yield start, end


def _in_address(text: str, start: int) -> bool:
    """Whether the string at ``start`` belongs to the host or path of a web address."""
    begin = 1 + max(text.rfind(c, 0, start) for c in _BREAKS)
    return bool(ADDRESS.match(text[begin:start]))


def _candidates(text: str) -> Iterator[tuple[int, str]]:
    """(start, string) of the unbroken strings to scan, without their exempt parts."""
    for m in CANDIDATE.finditer(text):
        string = m[0]
        if not any(c.isdigit() for c in string) or ALLOWED_STRING.fullmatch(string):
            continue
        at = 0
        for part in ALLOWED_PART.finditer(string):
            yield m.start() + at, string[at:part.start()]
            at = part.end()
        yield m.start() + at, string[at:]


def secret_spans(text: str, data: bytes | None = None) -> list[tuple[int, int, str]]:
    """All (start, end, kind) of a text by start, then by kind as in ``KINDS``; positions
    count characters.  Of an entropy span, the parts outside all patterns' spans are reported."""
    found = pattern_spans(text, text.lower(), text.encode() if data is None else data)
    covered = sorted(found)
    for begin, string in _candidates(text):
        spans = list(random_spans(string)) if len(string) >= WINDOW else []
        if spans and _in_address(text, begin):
            continue
        for start, end in spans:
            start, end = start + begin, end + begin
            for s, e, _ in [*covered, (end, end, "")]:
                if start < min(s, end) and any(map(str.isalnum, text[start:min(s, end)])):
                    found.append((start, min(s, end), "entropy"))
                start = max(start, e)
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span replaced by a mark that names its kind."""
    parts, at = [], 0
    for start, end, kind in spans:
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], f"[{kind} removed]"]
        at = end
    return "".join(parts) + text[at:]


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` (with a ``text``) and, for each row, the array ``secrets`` of (start,
    end, kind) and ``clean_text`` without them (null where the text is null).  Columns that
    already have one of these names are replaced.  Null, empty and blank texts have no
    secrets; texts of any length are scanned whole."""
    documents = documents.drop("secrets", "clean_text")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in text_chunks(batch):
                texts = part.column("text").to_pylist()
                spans = [secret_spans(t or "") for t in texts]
                clean = [redacted(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
                rows = [[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in spans]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(rows, kind), pa.array(clean, pa.string())],
                    [*part.schema.names, "secrets", "clean_text"])

    return documents.mapInArrow(scan, schema_with(
        documents, "secrets array<struct<start:long,end:long,kind:string>>, clean_text string"))


def secret_digests(documents: DataFrame) -> DataFrame:
    """One row per document: how often each pattern matches, a SHA-256 over the patterns'
    spans, and all spans written as kind:start:end."""
    found = find_secrets(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))

    def text_of(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("secrets", lambda s: s.kind != "entropy")
    return found.select(
        "doc_id", *[count_of(kind) for kind in KINDS[:3]],
        F.sha2(text_of(patterns), 256).alias("base_sha256"), text_of(F.col("secrets")).alias("spans"),
        count_of("entropy"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the document table."""
    return secret_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
