"""Align the tokens of two tokenizers: byte-level BPE, and word pieces with byte fallback.

Both cut the same bytes, a space followed by the text. Where tokens of both end
together, the text can be cut for both at once. Shared cuts are found by divide and
conquer: near the middle of a stretch, an end of the first tokenizer is looked up by
bisection among the ends of the second. If it is shared, both halves are searched in
the same way; a stretch without a shared end is a group of tokens that belong together.
All stretches of many texts are searched side by side, one level of halves at a time.

How often two token ids end together across the corpus tells which token of one
vocabulary stands for which of the other. Documents are read in blocks of some
megabytes, and only each block's different id pairs travel, not every occurrence.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.bpe import PRE_TOKEN, byte_characters
from tickwise.llm.words import text_buffers
from tickwise.session import shared_dir

SLICE_BYTES = 1 << 20
BLOCK_BYTES = 8 << 20


def _near_middle(ours: np.ndarray, theirs: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each stretch ``low:high`` of our ends, the shared one nearest to its middle, or -1."""
    middle, cut = (low + high) // 2, np.full(len(low), -1)
    open_, reach = np.arange(len(low)), 0
    while len(open_):
        first = np.maximum(low[open_], middle[open_] - reach)
        size = np.minimum(high[open_], middle[open_] + reach + 1) - first
        stretch = np.repeat(open_, size)
        at = np.arange(len(stretch)) + np.repeat(first - np.cumsum(size) + size, size)
        shared = theirs[np.searchsorted(theirs, ours[at])] == ours[at]
        stretch, at = stretch[shared], at[shared]
        nearest = np.lexsort((np.abs(at - middle[stretch]), stretch)) if reach else slice(None)
        found, place = np.unique(stretch[nearest], return_index=True)
        cut[found] = at[nearest][place]
        open_ = open_[(cut[open_] < 0) & (size < high[open_] - low[open_])]
        reach = 4 * reach + 1
    return cut


def shared_cuts(ours: np.ndarray, theirs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Indices of our ends that also occur in theirs; row i has the ends ``first[i]:first[i + 1]``, and its last is shared."""
    low, high = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    cuts = [high]
    while len(low):
        some = high > low
        low, high = low[some], high[some]
        cut = _near_middle(ours, theirs, low, high)
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        cuts.append(cut)
        low, high = np.stack([low, cut + 1], axis=1).ravel(), np.stack([cut, high], axis=1).ravel()
    return np.sort(np.concatenate(cuts))


@dataclass
class Aligned:
    """Tokens of some texts in one array for each tokenizer, a and b.

    Text i has the tokens ``a_first[i]:a_first[i + 1]``; ``a_cut`` and ``b_cut`` are the
    last tokens of each group, and text i has the groups ``group_first[i]:group_first[i + 1]``.
    """

    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    a_cut: np.ndarray
    b_cut: np.ndarray
    group_first: np.ndarray


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    first = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter(chain.from_iterable(lists), np.int64, first[-1]), first


class Aligner:
    """Two tokenizers, read from a ``tokenizers`` JSON file and a ``sentencepiece`` model."""

    def __init__(self, byte_vocabulary: str, piece_model: str) -> None:
        with open(byte_vocabulary, encoding="utf-8") as file:
            model = json.load(file)["model"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        tokens = list(dict.fromkeys([*byte_characters(), *merged]))
        #: Vocabulary ids in the order of the merges.
        self.a_ids = np.array([model["vocab"][t] for t in tokens])
        a_bytes = list(map(as_bytes, tokens))
        self.byte_coder = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN.pattern, mergeable_ranks={t: i for i, t in enumerate(a_bytes)}, special_tokens={})
        self.piece_coder = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = [(i, self.piece_coder.id_to_piece(i)) for i in range(self.piece_coder.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self.piece_coder.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        #: Each id with the mark that follows it in a written alignment: inside a group, and at its end.
        marks = [f"{i}{mark}" for ids, last in ((self.a_ids.tolist(), "|"), (range(len(pieces)), ";")) for i in ids for mark in (",", last)]
        self.written = pa.array(marks, pa.large_string())

    def align(self, texts: list[str | None]) -> Aligned:
        """Tokens and groups of each text; none where a tokenizer does not keep its bytes."""
        spaced = [" " + t if t else "" for t in texts]
        a_lists, b_lists = [self.byte_coder.encode_ordinary(t) for t in spaced], self.piece_coder.encode([t or "" for t in texts], num_threads=1)
        kept = np.ones(len(texts), dtype=bool)
        for table, lists in ((self.a_bytes, a_lists), (self.b_bytes, b_lists)):
            ids, first = _flat(lists)
            _, offsets, data = table.take(pa.array(ids)).buffers()
            ends, data = np.frombuffer(offsets, np.int64)[first].tolist(), data.to_pybytes() if data is not None else b""
            kept &= [data[at:end] == text.encode() for at, end, text in zip(ends, ends[1:], spaced)]
        for i in np.flatnonzero(~kept):
            a_lists[i] = b_lists[i] = []
        (a, a_first), (b, b_first) = _flat(a_lists), _flat(b_lists)
        a_ends, b_ends = (np.cumsum(np.diff(np.frombuffer(table.buffers()[1], np.int64))[ids]) for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        a_cut = shared_cuts(a_ends, b_ends, a_first)
        return Aligned(a, b, a_first, b_first, a_cut, np.searchsorted(b_ends, a_ends[a_cut]), np.searchsorted(a_cut, a_first))

    def digests(self, found: Aligned) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        a_size, b_size = np.diff(found.a_cut, prepend=-1), np.diff(found.b_cut, prepend=-1)
        marks = np.zeros(len(found.a) + len(found.b), dtype=np.int64)
        a_place = np.arange(len(found.a)) + np.repeat(np.cumsum(b_size) - b_size, a_size)
        b_place = np.arange(len(found.b)) + np.repeat(np.cumsum(a_size), b_size)
        marks[a_place], marks[b_place] = 2 * found.a, 2 * (found.b + len(self.a_ids))
        marks[a_place[found.a_cut]] += 1
        marks[b_place[found.b_cut]] += 1
        _, offsets, data = self.written.take(pa.array(marks)).buffers()
        ends, data = np.frombuffer(offsets, np.int64)[found.a_first + found.b_first].tolist(), memoryview(data or b"")
        return [sha256(data[at:end - 1]).hexdigest() if end > at else "" for at, end in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    """One aligner for each pair of vocabularies and worker process."""
    return Aligner(byte_vocabulary, piece_model)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Rows of about a megabyte of text at a time, and their bytes."""
    size, row = text_buffers(batch["text"])[0], 0
    while row < len(batch):
        until = max(row + 1, int(np.searchsorted(size, size[row] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(row, until - row), int(size[until] - size[row])
        row = until


def token_groups(documents: DataFrame, byte_vocabulary: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the token ids of each group by both tokenizers, ``a_groups`` and ``b_groups``.

    The i-th group of one covers the same bytes as the i-th of the other. Null and
    empty texts have no groups, nor have texts that a tokenizer does not keep byte for byte.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = aligner(byte_vocabulary, piece_model)
        for part, _ in chain.from_iterable(map(_slices, batches)):
            found = coder.align(part["text"].to_pylist())
            groups = [pa.ListArray.from_arrays(pa.array(found.group_first, pa.int32()), pa.ListArray.from_arrays(pa.array(np.append(0, cut + 1), pa.int32()), pa.array(ids, pa.int32())))
                      for ids, cut in ((coder.a_ids[found.a], found.a_cut), (found.b, found.b_cut))]
            yield pa.record_batch([part["id"], *groups], names=["id", "a_groups", "b_groups"])

    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, a_groups array<array<int>>, b_groups array<array<int>>").withColumnRenamed("id", "doc_id")


#: One row for each document; the first of a block also holds the block's different id pairs and how often each is linked.
_READ = "id long, n_a long, n_b long, n_groups long, digest string, block long, links binary, pairs binary, times binary"


def _block_rows(block: int, parts: list[dict], links: list[np.ndarray]) -> pa.RecordBatch:
    """The rows of a block; links are kept as places in the block's sorted pairs, with their number."""
    columns = {name: pa.concat_arrays([pa.array(p[name]) for p in parts]) for name in parts[0]}
    rows, size = len(columns["id"]), columns["n_groups"].to_numpy()
    pairs, place, times = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
    own, count = np.unique(np.repeat(np.arange(rows), size) * max(1, len(pairs)) + place, return_counts=True)
    row, place = own // max(1, len(pairs)), own % max(1, len(pairs))
    edges = np.searchsorted(row, np.arange(rows + 1)).tolist()
    packed = [zlib.compress(np.concatenate([np.diff(place[a:z], prepend=0), count[a:z]]).astype(np.uint32).tobytes(), 1) for a, z in zip(edges, edges[1:])]
    only_first = lambda values: pa.array([values.astype(np.int64).tobytes(), *[None] * (rows - 1)], pa.binary())
    return pa.record_batch(columns | {"block": np.full(rows, block), "links": pa.array(packed, pa.binary()), "pairs": only_first(pairs), "times": only_first(times)})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, pairs, times in zip(*(batch[c].to_pylist() for c in ("block", "pairs", "times"))):
            pairs = np.frombuffer(pairs, np.int64)
            yield pa.record_batch({"block": np.full(len(pairs), block), "pair": pairs, "b": pairs & 0xFFFFFFFF, "times": np.frombuffer(times, np.int64)})


_JUDGED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum decimal(38,0), groups_sha256 string"


def _judge(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Count each document's links by what the whole corpus says about their pairs."""
    known = known.sort_by("pair")
    total, best = known["total"].to_numpy(), known["is_best"].to_numpy()
    n_best, sums = [], []
    for packed in rows["links"].to_pylist():
        place, count = np.frombuffer(zlib.decompress(packed), np.uint32).astype(np.int64).reshape(2, -1)
        place = np.cumsum(place)
        n_best.append(int(count[best[place]].sum()))
        sums.append(sum((count * (total[place] >> 32)).tolist()) * (1 << 32) + sum((count * (total[place] & 0xFFFFFFFF)).tolist()))
    columns = [rows[c] for c in ("id", "n_a", "n_b", "n_groups", "n_groups")]
    return pa.table([*columns, pa.array(n_best, pa.int64()), pa.array(sums, pa.decimal128(38, 0)), rows["digest"]], names=[c.split()[0] for c in _JUDGED.split(", ")])


def alignment_report(documents: DataFrame, byte_vocabulary: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``documents``: numbers of tokens, groups and links, a digest of the groups, and how common its links are.

    A link is a token of each tokenizer that end together, which is the end of a group.
    ``count_sum`` adds up how often the ids of each link are linked in the whole corpus,
    and ``n_best`` counts links that are the most common one of their second id, ties
    included. Texts without groups (see ``token_groups``) have zeros and an empty digest.
    Rows without a key and repeated rows stay and count. Other columns are ignored.
    """
    shared_dir(documents.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, block, parts, links, size = aligner(byte_vocabulary, piece_model), TaskContext.get().partitionId() << 32, [], [], 0
        for part, length in chain.from_iterable(map(_slices, batches)):
            found = coder.align(part["text"].to_pylist())
            links.append(coder.a_ids[found.a[found.a_cut]] << 32 | found.b[found.b_cut])
            parts.append({"id": part["id"], "n_a": np.diff(found.a_first), "n_b": np.diff(found.b_first), "n_groups": np.diff(found.group_first), "digest": coder.digests(found)})
            size += length
            if size >= BLOCK_BYTES:
                yield _block_rows(block, parts, links)
                block, parts, links, size = block + 1, [], [], 0
        if parts:
            yield _block_rows(block, parts, links)

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(read, _READ).checkpoint()
    entries = rows.filter("pairs IS NOT NULL").select("block", "pairs", "times").mapInArrow(_unpack, "block long, pair long, b long, times long")
    totals = entries.groupBy("pair", "b").agg(F.sum("times").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("is_best"))
    known = entries.select("block", "pair").join(judged, "pair")
    return rows.drop("pairs", "times").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_judge, _JUDGED)
