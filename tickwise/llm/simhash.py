"""Find documents whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits, each set when more than half of the document's
shingles have it set in their hash, so similar texts differ in few bits.

Comparing every pair is avoided with anchor points: the codewords of a covering
code. Bits 0 to 22 and 23 to 45 are each covered by the perfect binary Golay code,
in which every word lies within 3 bits of exactly one codeword. A pair of codewords
is an anchor, 2^24 in all. Each fingerprint lives at the anchor that covers it, and
also visits every anchor within the covering radius plus the allowed distance. Two
fingerprints within that distance always meet where the smaller one lives, and only
fingerprints at the same anchor are compared, in all 64 bits.

Equal fingerprints are joined beforehand, so a text with many copies is one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickwise.llm.components import connected_components
from tickwise.llm.words import WHITE_SPACE, Words, split_words
from tickwise.session import shared_dir

HASH_SEED = 42
CODE_BITS = 23
RADIUS = 3
#: The Golay code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
CHECK_BITS = 11


def _shingles(words: Words, size: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Text of a slice with single spaces between words, where each shingle begins and ends, and each row's first shingle."""
    text = words.data.copy()
    text[(text >= 0x41) & (text <= 0x5A)] += 0x20
    kept = ~WHITE_SPACE[text]
    row = words.document()
    follows = words.end[:-1][row[1:] == row[:-1]]
    kept[follows], text[follows] = True, 0x20
    place = np.concatenate([[0], np.cumsum(kept)])
    start, end = place[words.start], place[words.end]

    count = np.diff(words.first)
    shingles = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(shingles)])
    begin = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    last = begin + np.repeat(np.minimum(count, size), shingles) - 1
    return text[kept].tobytes(), start[begin], end[last], first


def fingerprints(texts: pa.Array, size: int = 3) -> np.ndarray:
    """The fingerprint of each text over its shingles of ``size`` words; texts without words have 0."""
    found = np.zeros(len(texts), dtype=np.uint64)
    for words in split_words(texts, WHITE_SPACE):
        if not len(words.start):
            continue
        text, start, end, first = _shingles(words, size)
        hashes = np.fromiter((xxh64_intdigest(text[a:z], HASH_SEED) for a, z in zip(start.tolist(), end.tolist())), np.uint64, len(start))
        some = np.flatnonzero(np.diff(first))
        total = np.diff(first)[some]
        for bit in range(64):
            votes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first[some]).astype(np.int64)
            found[words.row + some] |= (2 * votes > total).astype(np.uint64) << np.uint64(bit)
    return found


@lru_cache
def _syndromes() -> np.ndarray:
    """The remainder of each power of x up to 22 when divided by the generator."""
    remainders = [1]
    while len(remainders) < CODE_BITS:
        shifted = remainders[-1] << 1
        remainders.append(shifted ^ GENERATOR if shifted >> CHECK_BITS else shifted)
    return np.array(remainders, dtype=np.int64)


@lru_cache
def _changes(excess: int) -> tuple[np.ndarray, np.ndarray]:
    """The changes that lead from a word to codewords ``excess`` bits beyond the radius, and where those of each syndrome begin."""
    weights = range(RADIUS + 1) if excess == 0 else [RADIUS + excess]
    chosen = [list(bits) for weight in weights for bits in combinations(range(CODE_BITS), weight)]
    words = np.array([sum(1 << bit for bit in bits) for bits in chosen], dtype=np.int64)
    syndrome = np.array([np.bitwise_xor.reduce(_syndromes()[bits]) if bits else 0 for bits in chosen], dtype=np.int64)
    order = np.argsort(syndrome, kind="stable")
    return words[order], np.searchsorted(syndrome[order], np.arange((1 << CHECK_BITS) + 1))


def anchors(prints: np.ndarray, excess: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors whose distances go beyond the radius by ``excess`` bits in all: positions in ``prints``, and anchors."""
    halves = [(prints >> np.uint64(shift)).astype(np.int64) & ((1 << CODE_BITS) - 1) for shift in (0, CODE_BITS)]
    syndromes = []
    for half in halves:
        total = np.zeros(len(half), dtype=np.int64)
        for bit, remainder in enumerate(_syndromes()):
            total ^= ((half >> bit) & 1) * remainder
        syndromes.append(total)
    rows, found = [], []
    for lower in range(excess + 1):
        (low, low_first), (high, high_first) = _changes(lower), _changes(excess - lower)
        n_low, n_high = (np.diff(first)[s] for first, s in zip((low_first, high_first), syndromes))
        each = n_low * n_high
        row = np.repeat(np.arange(len(prints)), each)
        place = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
        left = halves[0][row] ^ low[low_first[syndromes[0][row]] + place // n_high[row]]
        right = halves[1][row] ^ high[high_first[syndromes[1][row]] + place % n_high[row]]
        rows.append(row)
        found.append(left | right << CODE_BITS)
    return np.concatenate(rows), np.concatenate(found)


def _at_anchors(distance: int, visits: bool):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 2000) for at in range(0, len(batch), 2000)):
                prints = part["print"].to_numpy()
                for excess in range(distance + 1 if visits else 1):
                    row, anchor = anchors(prints.view(np.uint64), excess)
                    yield pa.record_batch({"print": prints[row], "anchor": anchor})

    return place


def close_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (``a`` < ``b``) of different values of ``print`` that differ in at most ``distance`` bits."""
    home, guest = (prints.mapInArrow(_at_anchors(distance, visits), "print long, anchor long") for visits in (False, True))
    pairs = home.withColumnRenamed("print", "a").join(guest.withColumnRenamed("print", "b"), "anchor")
    return pairs.filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for each row of ``documents``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key within reach. Letters A-Z are folded to lower
    case. A text of fewer words than a shingle is one shingle. Null, empty and blank
    texts have fingerprint 0, which is linked like any other. Rows without a key are
    returned with a null component and link nothing; repeated rows stay. Other columns
    of ``documents`` are neither used nor returned.
    """
    shared_dir(documents.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch["id"], "print": fingerprints(batch["text"], words).view(np.int64)})

    judged = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(judge, "id long, print long").checkpoint()
    different = judged.filter("id IS NOT NULL").groupBy("print").agg(F.min("id").alias("least")).checkpoint()
    pairs = close_fingerprints(different.select("print"), distance)
    named = lambda side: different.select(F.col("print").alias(side), F.col("least").alias(f"{side}_id"))
    links = pairs.join(named("a"), "a").join(named("b"), "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    reached = connected_components(links)
    classes = different.join(reached, F.col("least") == F.col("node"), "left").select("print", F.coalesce("component", "least").alias("component_id"))
    joined = judged.join(classes, "print", "left")
    return joined.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
