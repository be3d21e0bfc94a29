"""Byte-pair encoding and decoding as streams with constant memory.

Merging a word the usual way needs the whole word, because a late letter can
change an early merge.  It cannot reach far, though: a change travels left only
by merges of growing rank, each passing over one token.  ``sufficient_lookahead``
follows these chains through the merge list and returns the longest distance.
The encoder reads a word into a buffer, and tokens that end further than this
from the buffer's end are final and leave it.  A word of any length is thus
encoded in a buffer of fixed size, with the same tokens as when merged whole.

The decoder takes ids in any portions and returns text as soon as its bytes form
whole characters.

Vocabulary files are the JSON files of the ``tokenizers`` library for byte-level
BPE, with or without word-end marks.  Their path comes from the caller.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonwise.llm.workers import worker_memory

# Tokens of short words remembered by a worker; when full, the memory starts again.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 40

# How byte-level vocabularies without a pattern of their own cut text into words.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]], word_end: str = "") -> int:
    """How many symbols before the end of a buffer tokens can still change.

    When the merge (left, right) happens only for one way the text goes on, the agreed part ends before
    ``left``.  A later merge moves this border again only if its right part begins with ``left``.
    """
    parts: dict[str, str] = {}
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        parts.setdefault(left + right, left)
        before, token = 0, right
        while True:
            before = max(before, reach.get(token, 0))
            if token not in parts:
                break
            token = parts[token]
        total = before + len(left.removesuffix(word_end) if word_end else left)
        reach[left] = max(reach.get(left, 0), total)
        longest = max(longest, total)
    return longest


class Codec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.lookahead = sufficient_lookahead(merges, self.word_end)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        steps = spec["normalizer"] or {"type": "Sequence", "normalizers": []}
        kinds = {s["type"] for s in steps.get("normalizers", [steps])}
        self.compose, self.lower = "NFC" in kinds, "Lowercase" in kinds
        split = [s for s in spec["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
        self.words = regex.compile(split[0]["pattern"]["Regex"] if split else _BYTE_LEVEL_WORDS)
        self.letters = dict(enumerate(byte_letters()))
        self.to_bytes = spec["decoder"] is not None
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        byte_of = {c: b for b, c in self.letters.items()}
        self.pieces = {
            i: bytes(byte_of[c] for c in t) if self.to_bytes and t not in self.special else t.encode() for i, t in self.names.items()
        }
        self.memory: dict[str, tuple[int, ...]] = {}

    def _merge(self, symbols: list[str]) -> list[str]:
        """Join neighbours in order of rank, the leftmost first, until no pair is in the merge list."""
        rank, none = self.ranks.get, len(self.ranks)
        symbols = [*symbols]
        ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), none)
        return symbols

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, each as soon as nothing that follows can change it."""
        keep = self.lookahead + 1
        buffer: list[str] = []
        for symbol in symbols:
            buffer.append(symbol)
            if len(buffer) < 2 * keep + 64:
                continue
            at = 0
            for token in self._merge(buffer):
                if at + len(token) > len(buffer) - keep:
                    break
                at += len(token)
                yield token
            buffer = buffer[at:]
        if buffer:
            buffer[-1] += self.word_end
            yield from self._merge(buffer)

    def encode_word(self, word: str) -> tuple[int, ...]:
        symbols = word.encode("utf-8").decode("latin-1").translate(self.letters)
        if len(symbols) > self.lookahead:
            return tuple(self.ids[t] for t in self.stream(symbols))
        tokens = tuple(self.ids[t] for t in self._merge([*symbols[:-1], symbols[-1] + self.word_end]))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.memory) >= REMEMBERED_WORDS:
                self.memory.clear()
            self.memory[word] = tokens
        return tokens

    def _encode_plain(self, text: str) -> list[int]:
        if self.compose and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            # Letter by letter: sigma has one lower-case form wherever it stands.
            text = text.replace("Σ", "σ").lower()
        known, encode, ids = self.memory.get, self.encode_word, []
        for word in self.words.findall(text):
            ids += known(word) or encode(word)
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text; special tokens written out in it are recognised. Null counts as empty."""
        if not text:
            return []
        ids, at = [], 0
        if "<" in text or any(s[0] != "<" for s in self.special):
            for found in self.specials.finditer(text):
                ids += self._encode_plain(text[at : found.start()])
                ids.append(self.special[found[0]])
                at = found.end()
        return ids + self._encode_plain(text[at:])

    def decoder(self) -> Decoder:
        return Decoder(self)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a whole list of ids; vocabularies without a decoder give their tokens with blanks between."""
        decoder = self.decoder()
        return decoder.feed(ids) + decoder.finish()


class Decoder:
    """Turns ids into text portion by portion; holds at most an unfinished character."""

    def __init__(self, codec: Codec) -> None:
        self._pieces = codec.pieces
        self._between = b"" if codec.to_bytes else b" "
        self._started = False
        self._text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        pieces = self._pieces
        data = self._between.join([pieces[i] for i in ids])
        if data and self._started:
            data = self._between + data
        self._started = self._started or bool(data)
        return self._text.decode(data)

    def finish(self) -> str:
        return self._text.decode(b"", True)


def _codec(source: str) -> Codec:
    """The codec of a vocabulary, built once in each worker."""
    memory = worker_memory("bpe")
    key = sha256(source.encode()).digest()
    if key not in memory:
        memory[key] = Codec(source)
    return memory[key]


# Documents whose ids and decoded texts a worker holds at a time.
_ROWS = 500


def encode_documents(documents: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``documents`` with the array column ``ids`` (in place of any of that name).

    ``vocabulary`` is the path of a vocabulary file on the machine that plans the job.
    Null and empty texts have no ids; every row is kept.  ``decoded`` names an extra column for the text
    decoded from the ids, by the same workers: a second set of them would hold the vocabulary twice.
    """
    source = _shared(documents, vocabulary)

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(source.value)
        for texts in batches:
            yield pd.Series([codec.encode(t) for t in texts], dtype="object")

    @F.pandas_udf("ids array<int>, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(source.value)
        for texts in batches:
            for at in range(0, len(texts), _ROWS):
                found = [codec.encode(t) for t in texts.iloc[at : at + _ROWS]]
                yield pd.DataFrame({"ids": pd.Series(found, dtype="object"), "text": [codec.decode(f) for f in found]})

    if decoded is None:
        return documents.withColumn(ids, encoded(F.col(text)))
    done = documents.withColumn("__done", both(F.col(text)))
    return done.withColumns({ids: F.col("__done.ids"), decoded: F.col("__done.text")}).drop("__done")


def _shared(documents: DataFrame, vocabulary: str):
    """The vocabulary file as a broadcast value: a few megabytes, whatever the size of the input."""
    with open(vocabulary, encoding="utf-8") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def decode_documents(documents: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``documents`` with the column ``text`` (in place of any of that name), decoded from the array column ``ids``.

    ``vocabulary`` is the path of the file that the ids were encoded with.  No ids give an empty text, null gives null.
    """
    source = _shared(documents, vocabulary)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(source.value)
        for rows in batches:
            yield pd.Series([None if row is None else codec.decode(row.tolist()) for row in rows], dtype="object")

    return documents.withColumn(text, decoded(F.col(ids)))
