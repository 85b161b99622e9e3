"""Encode texts into byte-pair tokens and back as streams, in constant memory.

An encoder takes a text piece by piece and gives out each token as soon as nothing that
follows can change it.  Within a word this takes a fixed number of further bytes, which
follows from the merge list alone: two texts that part at some byte can be cut into different
tokens before it only by a chain of merges, each of a later rank than the one before and each
joining one more symbol on the left.  The longest such chain is the lookahead.  Words
longer than a window are therefore encoded window by window.  The decoder turns tokens into
bytes and bytes into characters, holding back an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.arrays import schema_with
from kestrel.llm.token_counts import _byte_letters

#: how byte-level vocabularies cut a text into words
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: what goes on with a word that has reached the end of the known text
_CONTINUED = [r"\p{L}*", r"\p{N}*", r"[^\s\p{L}\p{N}]*", r"(?:\s+(?!\S))?"]
PIECE = 1 << 16  # characters or tokens handled at once
_SYMBOL, _NO_RANK = (1 << 32) - 1, 1 << 62
REMEMBERED_WORDS = 500_000  # per task; the store starts afresh when full


def _packed(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


class MergeList:
    """The merges of a byte-level vocabulary file in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, model = spec["pre_tokenizer"], spec["model"]
        if split["type"] != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is no plain byte-level vocabulary")
        ids, letters = model["vocab"], _byte_letters()
        of_letter = {letter: byte for byte, letter in enumerate(letters)}
        self.bytes = {i: bytes(of_letter[c] for c in token) for token, i in ids.items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes.update((i, content.encode()) for content, i in self.specials.items())
        self.single = [ids[letter] for letter in letters]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        # rank and merged symbol in one number, so that the lowest number is the next merge
        self.ranks = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(merges)}
        self.lookahead = self._lookahead()
        self.window = 4 * max(self.lookahead, *map(len, self.bytes.values()))

    def _lookahead(self) -> int:
        """Bytes after a token that can still change it: the longest chain of merges in which
        each takes, as its right part, a symbol that begins with the left part of an earlier one."""
        chain: dict[int, int] = {}   # longest chain that ends with this symbol as a left part
        begins: dict[int, int] = {}  # the left part of each merged symbol
        for (a, b), merged in self.ranks.items():
            merged &= _SYMBOL
            if merged in begins:
                raise ValueError("a symbol is merged in two ways")
            longest, part = chain.get(b, 0), b
            while part in begins:
                part = begins[part]
                longest = max(longest, chain.get(part, 0))
            begins[merged] = a
            chain[a] = max(chain.get(a, 0), len(self.bytes[a]) + longest)
        return max(chain.values(), default=0)

    def merge(self, data: bytes) -> list[int]:
        """The tokens of one word, lowest rank first and from the left."""
        ids, rank = [self.single[b] for b in data], self.ranks.get
        found = [rank(pair, _NO_RANK) for pair in zip(ids, ids[1:])]
        while found and (lowest := min(found)) < _NO_RANK:
            i = found.index(lowest)
            ids[i] = merged = lowest & _SYMBOL
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = rank((ids[i - 1], merged), _NO_RANK)
            if i < len(found):
                found[i] = rank((merged, ids[i + 1]), _NO_RANK)
        return ids

    def settled(self, word: bytearray, complete: bool) -> bytes:
        """Take from the front of ``word`` the tokens that no further byte can change, all of
        them if the word is ``complete``; the rest stays."""
        tokens: list[int] = []
        while len(word) > self.window or (complete and word):
            part = bytes(word[:self.window])
            ids, taken = self.merge(part), 0
            stable = len(part) if complete and len(part) == len(word) else len(part) - self.lookahead
            for i in ids:
                if taken + len(self.bytes[i]) > stable:
                    break
                taken += len(self.bytes[i])
                tokens.append(i)
            del word[:taken]
        return _packed(tokens)


class _Words(dict):
    """The tokens of each word met so far, found by its first lookup."""

    def __init__(self, merges: MergeList):
        self.merges = merges

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        if len(data) > self.merges.window:
            return self.merges.settled(bytearray(data), True)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = tokens = _packed(self.merges.merge(data))
        return tokens


class Encoder:
    """Tokens of texts that arrive in pieces, as little-endian 32-bit numbers."""

    def __init__(self, merges: MergeList):
        self.merges, self.words = merges, _Words(merges)
        self.pattern = regex.compile(WORDS)
        self.continued = [regex.compile(p) for p in _CONTINUED]
        self.last_gap = regex.compile(r"(?r)(?<=\S)\s")
        self.special = regex.compile("|".join(map(regex.escape, merges.specials)) or r"(?!)")
        self.longest_special = max(map(len, merges.specials), default=1)
        self.text = ""           # not yet divided into words
        self.word = bytearray()  # the rest of a long word whose end isn't known yet
        self.open: regex.Pattern | None = None  # how that word goes on

    def feed(self, piece: str, last: bool = False) -> bytes:
        """The tokens settled by one more piece of the text; by its ``last`` one, all."""
        text, tokens = self.text + piece, []
        while found := self.special.search(text):
            tokens += self._divide(text[:found.start()], True), self.merges.specials[found[0]].to_bytes(4, "little")
            text = text[found.end():]
        held = "" if last else self._begun_special(text)
        tokens.append(self._divide(text[:len(text) - len(held)], last))
        self.text += held
        return b"".join(tokens)

    def _begun_special(self, text: str) -> str:
        """The end of ``text`` that may be the beginning of a special token."""
        for size in range(min(self.longest_special - 1, len(text)), 0, -1):
            if any(s.startswith(text[-size:]) for s in self.merges.specials):
                return text[-size:]
        return ""

    def _divide(self, text: str, last: bool) -> bytes:
        """Tokens of the finished words of ``text``; the others wait in ``self.text``."""
        tokens, self.text = b"", ""
        if self.open:
            size = self.open.match(text).end()
            if size == len(text) and not last:
                # white space before a word isn't part of the gap, so its last character waits
                size -= bool(size and text[-1].isspace())
                self.word += text[:size].encode()
                self.text = text[size:]
                return self.merges.settled(self.word, False)
            self.word += text[:size].encode()
            tokens, text, self.open = self.merges.settled(self.word, True), text[size:], None
        if not last:
            gap = self.last_gap.search(text)
            done = gap.start() if gap else 0
            text, self.text = text[:done], text[done:]
            if len(self.text) > PIECE:
                return tokens + self._known(text) + self._open_word()
        return tokens + self._known(text)

    def _known(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.pattern.findall(text)))

    def _open_word(self) -> bytes:
        """Divide a waiting text without a gap; a long word at its end is opened."""
        text, tokens = self.text, []
        for word in self.pattern.finditer(text):
            if word.end() > len(text) - 3:  # two more characters can make a short form such as 'll
                break
            tokens.append(self.words[word[0]])
        self.text = text[word.start():]
        if word.end() == len(text) and len(word[0]) > PIECE // 2:
            self.open = next(p for p in self.continued if p.fullmatch(text[-1]))
            known = len(text) - text[-1].isspace()
            self.word, self.text = bytearray(text[word.start():known].encode()), text[known:]
            tokens.append(self.merges.settled(self.word, False))
        return b"".join(tokens)

    def encode(self, text: str) -> bytes:
        """All tokens of a text, whatever its length, in pieces of bounded size."""
        if len(text) <= PIECE:
            return self.feed(text, True)
        return b"".join(self.feed(text[at:at + PIECE], at + PIECE >= len(text)) for at in range(0, len(text), PIECE))


class Decoder:
    """Text of token numbers that arrive in pieces; bytes that form no character become U+FFFD."""

    def __init__(self, merges: MergeList):
        self.bytes = merges.bytes
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, tokens: bytes, last: bool = False) -> str:
        """The characters finished by more tokens; unknown numbers give nothing."""
        data = b"".join([self.bytes.get(i, b"") for i in np.frombuffer(tokens, "<u4").tolist()])
        return self.characters.decode(data, last)

    def decode(self, tokens: bytes) -> str:
        size = 4 * PIECE
        return "".join(self.feed(tokens[at:at + size], at + size >= len(tokens))
                       for at in range(0, len(tokens), size))


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, tokens) for every row of ``documents`` (doc_id, text; other columns
    are ignored): the whole text in tokens of the ``vocabulary`` file, packed as little-endian
    unsigned 32-bit numbers.  Special tokens written out in a text are encoded as such.  A
    null or empty text has no tokens; repeated rows and null ids are kept as they are."""
    merges = MergeList(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(merges)
        for batch in batches:
            tokens = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) // 4 for t in tokens], pa.int64()),
                 pa.array(tokens, pa.binary())], ["doc_id", "n_tokens", "tokens"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encode, "doc_id long, n_tokens long, tokens binary"))


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the ``text`` of its ``tokens``; null tokens give an empty text."""
    merges = MergeList(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Decoder(merges).decode(tokens.as_py() or b"") for tokens in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, schema_with(encoded, "text string"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the tokens of all documents, by the byte-level vocabulary in the folder that
    TOKENIZER_DIR names, and of the texts decoded from them, for comparing token stores."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    return decode_tokens(tokens, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
