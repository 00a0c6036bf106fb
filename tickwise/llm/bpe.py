"""Byte-level BPE encoding and decoding as bounded-lookahead transducers.

The encoder reads a text from left to right in chunks and emits a token as soon
as no later character can change it:

* a pre-token (word, number, punctuation or white-space run) is settled once two
  more characters have been seen, the most the split pattern looks ahead;
* a short pre-token is merged as a whole. In a long one (an unbroken run of
  letters, say) the last token of the encoding of every prefix is tracked. A
  later token can only start within the longest token's length of the end, so
  the tokens that all those prefixes share are settled and are emitted.

Memory therefore depends on the vocabulary, not on the length of a text. The
decoder turns token ids back into bytes and bytes into characters with an
incremental UTF-8 decoder; bytes that are no UTF-8 become U+FFFD.

The vocabulary file is a ``tokenizers`` JSON file of a byte-level BPE model, at a
path that every executor can open.
"""

from __future__ import annotations

import codecs
import gc
import json
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.words import LEFT_BEHIND, free_memory

#: How byte-level BPE models split a text before merging: contractions, words, numbers, other marks, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that the pattern above looks at beyond the end of a match.
PRE_TOKEN_LOOKAHEAD = 2
#: A space before a character that is no white space always starts a pre-token; other spaces may not.
BEFORE_WORD = regex.compile(r" (?=\S)")
LOOSE_SPACE = regex.compile(r" (?:\s|\Z)")
CHUNK_CHARS = 1 << 16
SHORT_BYTES = 96
#: Pre-tokens whose ids are kept, in each worker process; as many older ones stay until it is full again.
CACHE_ENTRIES = 1 << 19
_NONE = 1 << 60


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(own)]
    return [chr(b) if b in set(own) else chr(0x100 + other.index(b)) for b in range(256)]


class _Recent(dict):
    """Encoded pre-tokens; when full, those not used since the last time go."""

    def __init__(self, encode, entries: int) -> None:
        super().__init__()
        self.encode, self.entries, self.older = encode, entries, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(self) >= self.entries:
            self.older = self.copy()
            self.clear()
        self[piece] = ids
        return ids


class Transducer:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS, short_bytes: int = SHORT_BYTES) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, byte_of = spec["model"], {c: b for b, c in enumerate(byte_characters())}
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        self.bytes = {i: token for token, i in self.ids.items()}
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        #: The rank of each pair that merges, and by rank the token that it becomes.
        self.merges: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = map(as_bytes, pair if isinstance(pair, list) else pair.split(" "))
            self.merges[self.ids[left], self.ids[right]] = rank
            self.merged.append(self.ids[left + right])
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes |= {i: content.encode() for content, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_at = regex.compile("|".join(map(regex.escape, longest_first))) if self.added else None
        #: A token that is still to come starts at most this many bytes before the end of what was read.
        self.lookahead = max(map(len, self.ids))
        self.chunk_chars, self.short_bytes = chunk_chars, short_bytes
        self.recent = _Recent(self._encode_piece, CACHE_ENTRIES // 4)
        self.spaced = _Recent(self._encode_spaced, CACHE_ENTRIES)
        self.neighbours: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> array:
        """The ids of a whole text; strings of added tokens in it become those tokens."""
        ids = array("i")
        for part in self.stream(text):
            ids.frombytes(part)
        return ids

    def stream(self, text: str) -> Iterator[bytes]:
        """Settled ids, as 32-bit integers, chunk by chunk."""
        at = 0
        for found in self.added_at.finditer(text) if self.added_at else ():
            yield from self._plain(text, at, found.start())
            yield array("i", [self.added[found[0]]]).tobytes()
            at = found.end()
        yield from self._plain(text, at, len(text))

    def _plain(self, text: str, at: int, end: int) -> Iterator[bytes]:
        """Ids of text without added tokens, cut where a space stands before another character."""
        size = self.chunk_chars
        while at < end:
            until = min(end, at + size)
            if until < end:
                cut = text.rfind(" ", at + 1, until - 1)
                while cut > at and text[cut + 1].isspace():
                    cut = text.rfind(" ", at + 1, cut)
                if cut <= at:  # no such space: cut behind the last settled pre-token
                    pieces, cut = PRE_TOKEN.findall(text[at:until]), until
                    while pieces and cut > until - PRE_TOKEN_LOOKAHEAD:
                        cut -= len(pieces.pop())
                    if pieces:
                        yield b"".join(map(self.recent.__getitem__, pieces))
                        at, size = cut, self.chunk_chars
                    else:  # one pre-token fills the chunk
                        size *= 2
                    continue
                until = cut
            part = text[at:until]
            first, *rest = BEFORE_WORD.split(part) if LOOSE_SPACE.search(part) else part.split(" ")
            yield b"".join([*map(self.recent.__getitem__, PRE_TOKEN.findall(first)), *map(self.spaced.__getitem__, rest)])
            at, size = until, self.chunk_chars

    def _encode_spaced(self, unit: str) -> bytes:
        """Ids of a space and what follows it up to the next one; a pre-token always starts at that space."""
        first, *rest = PRE_TOKEN.findall(" " + unit)
        if not rest:
            return self._encode_piece(first)
        return self.spaced[first[1:]] + b"".join(map(self.recent.__getitem__, rest))

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        return array("i", self._merge(data) if len(data) <= self.short_bytes else self._long(data)).tobytes()

    def _merge(self, data: bytes) -> list[int]:
        """Apply the merge of the lowest rank, the leftmost first, until none is left."""
        ids, find = [self.byte_ids[b] for b in data], self.merges.get
        orders = [find(pair, _NONE) for pair in zip(ids, ids[1:])]
        while orders and (best := min(orders)) != _NONE:
            at = orders.index(best)
            ids[at:at + 2] = [self.merged[best]]
            del orders[at]
            if at:
                orders[at - 1] = find((ids[at - 1], ids[at]), _NONE)
            if at < len(orders):
                orders[at] = find((ids[at], ids[at + 1]), _NONE)
        return ids

    def _stand(self, left: int | None, right: int) -> bool:
        """Whether the two tokens stay as they are next to each other."""
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= CACHE_ENTRIES:
                self.neighbours.clear()
            tokens = [right] if left is None else [left, right]
            known = self.neighbours[left, right] = self._merge(b"".join(self.bytes[t] for t in tokens)) == tokens
        return known

    def _long(self, data: bytes) -> Iterator[int]:
        """Tokens of a long pre-token, each as soon as it is settled.

        ``last[i]`` is the last token of the encoding of the first i bytes. An
        encoding without its last token is the encoding of what is left, so
        these tokens hold the encodings of all prefixes.
        """
        last: dict[int, int | None] = {0: None}
        settled = 0
        for end in range(1, len(data) + 1):
            for start in range(max(settled, end - self.lookahead), end):
                token = self.ids.get(data[start:end])
                if token is not None and start in last and self._stand(last[start], token):
                    last[end] = token
                    break
            if end - settled >= 8 * self.lookahead or end == len(data):
                live = {end} if end == len(data) else set(range(end - self.lookahead + 1, end + 1))
                while len(live) > 1:
                    position = max(live)
                    live.remove(position)
                    live.add(position - len(self.bytes[last[position]]) if position > settled else settled)
                common, tokens = live.pop(), []
                position = common
                while position > settled:
                    tokens.append(last[position])
                    position -= len(self.bytes[last[position]])
                yield from reversed(tokens)
                for position in range(settled, common):
                    last.pop(position, None)
                settled = common

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids; ids outside the vocabulary stand for nothing."""
        return "".join(self.characters(np.asarray(ids, np.int64)))

    def characters(self, ids: np.ndarray) -> Iterator[str]:
        """That text, chunk by chunk; a character is given out once its last byte is there."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), CHUNK_CHARS):
            yield state.decode(b"".join([self.bytes.get(i, b"") for i in ids[at:at + CHUNK_CHARS].tolist()]))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """One transducer for each vocabulary file and worker process."""
    return Transducer(path)


def drop_transducers() -> None:
    """Forget this process's transducers, whose encoded pre-tokens take far more memory than their vocabulary."""
    if transducer.cache_info().currsize:
        transducer.cache_clear()
        gc.collect()  # a transducer and its pre-tokens refer to each other


LEFT_BEHIND.append(drop_transducers)


def encode_column(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, as an array of integers; null counts as empty."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        coder, ids, ends = transducer(vocabulary), array("i"), array("i", [0])
        for text in texts:
            for part in coder.stream(text.as_py() or ""):
                ids.frombytes(part)
            ends.append(len(ids))
        free_memory()
        values = pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)])
        return pa.ListArray.from_arrays(pa.array(memoryview(ends), pa.int32()), values)

    return encode(text)


def decode_column(ids: Column, vocabulary: str) -> Column:
    """The text of an array of token ids; null counts as empty."""

    @F.arrow_udf(T.StringType())
    def decode(rows: pa.Array) -> pa.Array:
        coder, data, ends = transducer(vocabulary), bytearray(), array("i", [0])
        for row in rows:
            for part in coder.characters(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else ():
                data += part.encode()
            ends.append(len(data))
        free_memory()
        return pa.StringArray.from_buffers(len(rows), pa.py_buffer(ends), pa.py_buffer(data))

    return decode(ids)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of its text column; every other column and row stays.

    Null and empty texts give an empty array. A column that already has the name
    of the new one is replaced.
    """
    return df.withColumn(ids, encode_column(F.col(text), vocabulary))


def decode_texts(df: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that its token ids stand for."""
    return df.withColumn(text, decode_column(F.col(ids), vocabulary))


def token_round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: how many tokens its text has, and digests of the ids and of the text decoded from them."""
    rows = encode_texts(documents.select("doc_id", "text"), vocabulary)
    rows = decode_texts(rows.select("doc_id", "token_ids"), vocabulary)
    return rows.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
