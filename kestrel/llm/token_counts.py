"""Exact token counts of whole texts for byte-pair vocabularies, without encoding them.

The distinct words of a slice of documents are held as one ragged array of symbols.  In
each round every word merges its lowest-ranked adjacent pair, all words at once, until no
pair of any word is in the merge table; the surviving symbols are the tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import text_chunks

CONTEXT_TOKENS = 2048
REMEMBERED_CHUNKS = 400_000  # per worker; the store starts afresh when full
_NO_RANK = np.int64(1 << 40)
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PairMerger:
    """Token counts for a byte-level vocabulary file in the JSON format of the tokenizers
    library: a split pattern, an end-of-word suffix and a merge list."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, normal = spec["model"], json.dumps(spec["normalizer"])
        self.lower, self.compose = '"Lowercase"' in normal, '"NFC"' in normal
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"]
        self.specials = [t["content"] for t in spec["added_tokens"]]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + suffix] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = max(ids.values()) + 1
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)[order]
        self.known: dict[str, int] = {}
        self._compiled = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "_compiled": None}

    def chunks(self, text: str) -> tuple[list[str], int]:
        """The pieces of a text between white space, which no token crosses, and the number
        of special tokens."""
        if self._compiled is None:
            self._compiled = (regex.compile(self.pattern),
                              regex.compile("|".join(map(regex.escape, self.specials)) or r"(?!)"))
        found = 0
        if "<" in text:
            parts = self._compiled[1].split(text)
            text, found = " ".join(parts), len(parts) - 1
        # str.split also cuts at the four separators U+001C to U+001F, which are no white space here
        if any(c in text for c in _SEPARATORS):
            return regex.split(r"\s+", text), found
        return text.split(), found

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk, which are merged separately."""
        if self.compose:
            chunk = unicodedata.normalize("NFC", chunk)
        if self.lower:  # letter by letter: a final sigma stays a plain one
            chunk = chunk.replace("Σ", "σ").lower()
        return self._compiled[0].findall(chunk)

    def merge_counts(self, words: list[str]) -> list[int]:
        """Symbols left of each (non-empty) word after all merges."""
        if not words:
            return []
        encoded = [w.encode() for w in words]
        sizes = np.array([len(e) for e in encoded])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        counts = sizes.copy()
        while len(symbols) > 1:
            keys = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks = np.where((self.keys[at] == keys) & (word[:-1] == word[1:]), self.ranks[at], _NO_RANK)
            ranks = np.append(ranks, _NO_RANK)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(ranks, starts)
            hit = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks < _NO_RANK))
            if not len(hit):
                break
            # of overlapping pairs (a a a) every second one merges, from the left
            run_start = np.append(True, np.diff(hit) != 1)
            place = np.arange(len(hit)) - np.maximum.accumulate(np.where(run_start, np.arange(len(hit)), 0))
            hit = hit[place % 2 == 0]
            symbols[hit] = self.merged[at[hit]]
            np.subtract.at(counts, word[hit], 1)
            # words without a further pair are finished
            stay = np.repeat(lowest < _NO_RANK, lengths)
            stay[hit + 1] = False
            symbols, word = symbols[stay], word[stay]
        return counts.tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = [self.chunks(t) for t in texts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        fresh = list(set().union(*(c for c, _ in split)).difference(self.known))
        words = [self.words(c) for c in fresh]
        distinct = list(set().union(*words))
        tokens = dict(zip(distinct, self.merge_counts(distinct), strict=True))
        self.known.update((c, sum(map(tokens.__getitem__, ws))) for c, ws in zip(fresh, words, strict=True))
        return [specials + sum(map(self.known.__getitem__, chunks)) for chunks, specials in split]


def token_counts(documents: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``documents`` (doc_id, text;
    other columns are ignored): UTF-8 bytes and tokens of the whole text by the
    ``vocabulary`` file, and whether it has more than ``limit`` tokens.  Special tokens
    written out in a text count as one token.  A null text is an empty one, with no bytes
    and no tokens; repeated rows and null ids are kept as they are."""
    merger = PairMerger(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, offsets in text_chunks(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                tokens = np.array(merger.count(texts), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(tokens),
                     pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the document table by the lower-case word vocabulary in the folder
    that TOKENIZER_DIR names."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
