"""Find benchmark questions and answers inside training documents.

Benchmark items and documents are normalised alike: A-Z become lower case, and
every run of ASCII marks and white space becomes one space. All windows of ten
consecutive item words go into one Aho-Corasick automaton, which reads each
document once. Matches are mapped back to word numbers and to characters of the
original text.

The benchmark is a fixed question set, not part of the corpus. It is cut into
blocks of at most ``block_chars`` pattern characters, one automaton each, so that
a large one needs more passes and not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.words import PUNCTUATION

WINDOW_WORDS = 10
BLOCK_CHARS = 20_000_000

_SPACED = bytes(0x20 if PUNCTUATION[b] else b + 0x20 * (0x41 <= b <= 0x5A) for b in range(256))

_HITS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("hits", T.ArrayType(T.StructType([T.StructField(c, T.IntegerType()) for c in ("first_word", "last_word", "start", "end")]))),
])


def normal_words(text: str) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_SPACED).split(b" ") if text else []


def normalise(text: str) -> str:
    """Words between single spaces, one character for each UTF-8 byte."""
    return (b" " + b" ".join(filter(None, normal_words(text))) + b" ").decode("latin-1")


def item_windows(text: str, size: int = WINDOW_WORDS) -> Iterator[str]:
    """Every window of an item; an item with fewer words is one window, one without words has none."""
    words = normalise(text).split(" ")[1:-1]
    if words and words[0]:
        for i in range(max(1, len(words) - size + 1)):
            yield " " + " ".join(words[i:i + size]) + " "


class Scanner:
    """One automaton over windows, each with the ids of its items."""

    def __init__(self, windows: dict[str, list[str]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for window, items in windows.items():
            self.automaton.add_word(window, (window.count(" ") - 1, len(window), items))
        self.automaton.make_automaton()

    def read(self, text: str | None) -> dict:
        """Number of words, items that occur, and the runs of words that their windows cover."""
        plain = normalise(text or "")
        n_words, items, found = plain.count(" ") - 1 if len(plain) > 2 else 0, set(), []
        for end, (words, length, ids) in self.automaton.iter(plain) if len(self.automaton) else ():
            items.update(ids)
            found.append((end + 1 - length, words))
        runs: list[list[int]] = []
        if found:
            spaces = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 0x20)
            for first, words in sorted((int(np.searchsorted(spaces, at)), words) for at, words in found):
                if runs and first <= runs[-1][1] + 1:
                    runs[-1][1] = max(runs[-1][1], first + words - 1)
                else:
                    runs.append([first, first + words - 1])
        return {"n_words": n_words, "items": sorted(items), "hits": self._places(text, runs)}

    @staticmethod
    def _places(text: str, runs: list[list[int]]) -> list[dict]:
        if not runs:
            return []
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        inside = np.concatenate([[False], ~PUNCTUATION[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        return [{"first_word": a, "last_word": b, "start": int(characters[edges[2 * a]]), "end": int(characters[edges[2 * b + 1]])} for a, b in runs]


def _blocks(benchmark: DataFrame, size: int, block_chars: int) -> Iterator[dict[str, list[str]]]:
    block, chars = {}, 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").filter("text IS NOT NULL").distinct().toLocalIterator():
        for window in item_windows(row.text, size):
            if window not in block:
                block[window], chars = [], chars + len(window)
            if row.item_id is not None and row.item_id not in block[window]:
                block[window].append(row.item_id)
        if chars >= block_chars:
            yield block
            block, chars = {}, 0
    yield block


def _scan(shared: Broadcast):
    @F.arrow_udf(_HITS)
    def scan(texts: pa.Array) -> pa.Array:
        if not hasattr(shared, "scanner"):  # one for each worker process
            shared.scanner = Scanner(shared.value)
        place = pa.struct([(c, pa.int32()) for c in ("first_word", "last_word", "start", "end")])
        rows = [shared.scanner.read(t.as_py()) for t in texts]
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("hits", pa.list_(place))]))

    return scan


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS,
                        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` with ``contamination``: a struct of ``n_words``, ``items`` and ``hits``.

    ``items`` are the ids (as strings, sorted) of benchmark items of which a window
    occurs; ``hits`` are runs of covered words, with the place of each run in the
    text (code points, end exclusive). Null and empty texts have no words. An
    item without an id still covers words; an item without words matches nothing.
    """
    spark, found = documents.sparkSession, []
    for i, block in enumerate(_blocks(benchmark, window, block_chars)):
        found.append(f"_block_{i}")
        documents = documents.withColumn(found[-1], _scan(spark.sparkContext.broadcast(block))(F.col(text)))
    merged = F.struct(F.col(found[0]).n_words.alias("n_words"),
                      F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(c)["items"] for c in found])))).alias("items"),
                      F.array_sort(F.flatten(F.array(*[F.col(c).hits for c in found]))).alias("hits")) if len(found) > 1 else F.col(found[0])
    return documents.withColumn("contamination", merged).drop(*found)


def covered_words(hits):
    """How many different words a sorted array of runs covers."""
    step = lambda a, h: F.struct((a["n"] + F.greatest(F.lit(0), h["last_word"] - F.greatest(h["first_word"] - 1, a["last"]))).alias("n"),
                                 F.greatest(a["last"], h["last_word"]).alias("last"))
    return F.aggregate(hits, F.struct(F.lit(0).alias("n"), F.lit(-1).alias("last")), step, lambda a: a["n"].cast("long"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items that they come from."""
    found = find_benchmark_text(documents.select("doc_id", "text"), benchmark).select("doc_id", "contamination.*")
    n_hit = covered_words(F.col("hits"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits")


def drop_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    own = documents.select("*") if "contamination" not in documents.columns else documents.withColumnRenamed("contamination", "_own")
    clean = find_benchmark_text(own, benchmark).filter(F.size("contamination.hits") == 0).drop("contamination")
    return clean.withColumnRenamed("_own", "contamination").select(*documents.columns)
