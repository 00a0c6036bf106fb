"""Remove long passages that have already occurred earlier in a corpus.

A passage of ``window`` words is repeated when the same words, unchanged, also
start earlier: in a document with a smaller id, or further up in the same one.
Windows are compared level by level. At the first level only short windows are
compared. Those that repeat are extended to twice the length, and only they are
compared at the next level, until the full length is reached; where no candidate
survives, nothing is left to compare.

Below the full length not every short window needs comparing: within each full
window the short one with the smallest hash stands for it, and equal full windows
choose the same one. That is about a sixth of all positions.

Documents are dealt into parts of even size by a hash of their id. A part first
compares its own windows and then sends each different one once, so a passage
that a third of all documents share costs one entry per part and not one per copy.
Entries travel as packed arrays, grouped into buckets by their hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.words import WHITE_SPACE, Words, mix, split_words, window_hashes

WINDOW_WORDS = 20
FIRST_LEVEL_WORDS = 10
PART_BYTES = 12_000_000

_ENTRIES = "bucket int, part int, keys binary, notes binary"
_KNOWN = "part int, keys binary"


def level_lengths(window: int, first: int) -> list[int]:
    """Window lengths from ``first``, each twice the one before, up to ``window``."""
    lengths = [min(first, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


class Part:
    """The words of one part's documents, ordered by document."""

    def __init__(self, table: pa.Table, window: int) -> None:
        self.table = table.sort_by([("_key", "ascending"), ("_text", "ascending")]).combine_chunks()
        text = self.table["_text"]
        self.slices: list[Words] = list(split_words(text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text, WHITE_SPACE))
        self.hashes = np.concatenate([s.hashes for s in self.slices] or [np.zeros(0, np.uint64)])
        rows = np.concatenate([s.document() + s.row for s in self.slices] or [np.zeros(0, np.int64)])
        self.row, self.window = rows, window
        #: Where full windows start.
        self.full = np.flatnonzero(rows[:max(0, len(rows) - window + 1)] == rows[window - 1:]) if len(rows) >= window else np.zeros(0, np.int64)

    def level(self, length: int) -> np.ndarray:
        """For each full window, the hash of the window of this length that stands for it."""
        hashes = window_hashes(self.hashes, length)
        choices = self.window - length + 1
        if choices == 1 or not len(self.full):
            return hashes[self.full]
        least = hashes[:len(hashes) - choices + 1].copy()
        for i in range(1, choices):
            np.minimum(least, hashes[i:i + len(least)], out=least)
        return least[self.full]

    def candidates(self, length: int, known: np.ndarray) -> np.ndarray:
        """Which full windows are still in question after the level of this length."""
        return np.isin(self.level(length), known)


def _packed(rows: list[tuple], names: str) -> pa.Table:
    schema = pa.schema([(n.split()[0], pa.binary() if n.endswith("binary") else pa.int32()) for n in names.split(", ")])
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _numbers(column: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _entries(part: int, keys: np.ndarray, notes: np.ndarray, buckets: int, spread: np.ndarray) -> pa.Table:
    """Keys and what is noted about them, one row for each bucket."""
    bucket = (mix(spread) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    keys, notes = keys[order], notes[order]
    return _packed([(b, part, keys[a:z].tobytes(), notes[a:z].tobytes()) for b, (a, z) in enumerate(zip(edges, edges[1:])) if z > a], _ENTRIES)


def _repeated(bucket: pa.Table) -> pa.Table:
    """For each part, those of its keys that occur twice or more anywhere."""
    keys, twice = _numbers(bucket["keys"]), _numbers(bucket["notes"], np.bool_)
    different, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = count > 1
    repeated[place[twice]] = True
    return _by_part(bucket, keys, repeated[place])


def _occurred_earlier(bucket: pa.Table) -> pa.Table:
    """For each part, those of its keys that another part has in an earlier document."""
    keys, documents = _numbers(bucket["keys"]), _numbers(bucket["notes"], np.int64)
    order = np.lexsort((documents, keys))
    ordered = keys[order]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = ordered[1:] == ordered[:-1]
    return _by_part(bucket, keys, later)


def _by_part(bucket: pa.Table, keys: np.ndarray, chosen: np.ndarray) -> pa.Table:
    rows, at = [], 0
    for part, size in zip(bucket["part"].to_pylist(), [len(k) // 8 for k in bucket["keys"].to_pylist()]):
        if (own := chosen[at:at + size]).any():
            rows.append((part, keys[at:at + size][own].tobytes()))
        at += size
    return _packed(rows, _KNOWN)


def _kept_text(words: Words, kept: np.ndarray) -> pa.Array:
    """For each row of a slice, its kept words between single spaces."""
    row, start, size = words.document()[kept], words.start[kept], (words.end - words.start)[kept]
    joined = np.zeros(len(row), dtype=np.int64)
    joined[:-1] = row[1:] == row[:-1]
    ends = np.cumsum(size + joined)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size - joined), size + joined)
    data = words.data[np.minimum(place, max(0, len(words.data) - 1))] if len(place) else np.zeros(0, np.uint8)
    data[(ends - 1)[joined > 0]] = 0x20
    offsets = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(words.rows + 1))]
    return pa.LargeStringArray.from_buffers(words.rows, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())).cast(pa.string())


def remove_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW_WORDS,
                   first_level: int = FIRST_LEVEL_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """``documents`` with repeated passages taken out of the text, plus ``n_words`` and ``n_removed``.

    Every word inside a repeated window goes; windows are judged on the input.
    What stays is joined by single spaces. Null and empty texts come back empty;
    texts shorter than a window lose nothing. Rows without a key come last, and
    rows with equal keys are ordered by text, so of two equal rows the second
    loses its windows. Columns that are named like the new ones are replaced.
    """
    own = documents.drop("n_words", "n_removed")
    size = own.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    dealt = own.withColumns({"_part": F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"), "_key": F.col(key).cast("long"), "_text": F.coalesce(text, F.lit(""))}).drop(text)
    read = dealt.select("_part", "_key", "_text") if len(own.columns) > 2 else dealt
    lengths = level_lengths(window, first_level)

    def compare(length: int, before: int | None = None):
        """A function of a part, and of what repeats at the level before, that returns what to compare at this one."""

        def entries(table: pa.Table, known: pa.Table | None) -> pa.Table:
            if not table.num_rows:
                return _packed([], _ENTRIES)
            part, own_part = Part(table, window), table["_part"][0].as_py()
            keys = part.level(length)
            asked = np.ones(len(keys), bool) if known is None else part.candidates(before, _numbers(known["keys"]))
            if length < window:
                # neighbouring full windows share the short one that stands for them: count places, not windows
                hashes = window_hashes(part.hashes, length)
                places = np.flatnonzero(np.isin(hashes, keys[asked]))
                different, count = np.unique(hashes[places], return_counts=True)
                return _entries(own_part, different, count > 1, parts, different)
            different, first = np.unique(keys[asked], return_index=True)
            at = part.full[asked][first]
            ids = part.table["_key"].to_numpy()[part.row[at]] if not part.table["_key"].null_count else np.array(
                [np.iinfo(np.int64).max if i is None else i for i in part.table["_key"].to_pylist()], np.int64)[part.row[at]]
            # equal windows begin alike, so a hash of their first half adds to the key's 64 bits
            return _entries(own_part, different, ids.astype(np.int64), parts, window_hashes(part.hashes, max(1, window // 2))[at])

        return (lambda table: entries(table, None)) if before is None else (lambda table, known: entries(table, known))

    known = read.groupBy("_part").applyInArrow(compare(lengths[0]), _ENTRIES)
    for before, length in zip(lengths, lengths[1:]):
        known = known.groupBy("bucket").applyInArrow(_repeated, _KNOWN)
        known = read.groupBy("_part").cogroup(known.groupBy("part")).applyInArrow(compare(length, before), _ENTRIES)
    earlier = known.groupBy("bucket").applyInArrow(_occurred_earlier, _KNOWN)

    kept_columns = [f for f in own.schema.fields if f.name != text]
    schema = T.StructType([*kept_columns, T.StructField(text, T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def judge(table: pa.Table, known: pa.Table) -> pa.Table:
        part = Part(table, window)
        keys = part.level(window)
        later = np.isin(keys, _numbers(known["keys"]))
        first = np.unique(keys, return_index=True)[1]
        again = np.ones(len(keys), dtype=bool)
        again[first] = False
        change = np.zeros(len(part.hashes) + 1, dtype=np.int64)
        hit = part.full[later | again]
        np.add.at(change, hit, 1)
        np.add.at(change, hit + window, -1)
        gone = np.cumsum(change[:-1]) > 0
        texts, at = [], 0
        for words in part.slices:
            texts.append(_kept_text(words, ~gone[at:at + len(words.hashes)]))
            at += len(words.hashes)
        count = lambda rows: pa.array(np.bincount(rows, minlength=part.table.num_rows), pa.int64())
        columns = [part.table[f.name] for f in kept_columns]
        return pa.table([*columns, pa.chunked_array(texts, pa.string()), count(part.row), count(part.row[gone])], names=schema.names)

    result = dealt.groupBy("_part").cogroup(earlier.groupBy("part")).applyInArrow(judge, schema)
    return result.select(*own.columns, "n_words", "n_removed")


def repeats_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, how many are removed as repeated, and a digest of the text that is kept."""
    kept = remove_repeats(documents.select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
