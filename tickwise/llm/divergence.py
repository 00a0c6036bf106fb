"""How far the word use of the sources of a language differs, and which words set a source apart.

Each language keeps the terms that occur in enough of its documents. A group is one
source in one language. It gives every kept term a smoothed share ``p`` in billionths,
and two shares differ by ``(p - q)^2 / (p + q)``, rounded down. All numbers are whole,
so results are exact and do not depend on the order of work.

Comparing two groups means going over the whole vocabulary. Most terms are rare, and
equal counts in a group mean equal shares. So the vocabulary is reordered until terms
with equal counts lie side by side, and each group becomes a short column of runs. For
a pair of groups the run boundaries are intersected, and the difference is worked out
once per run and multiplied by the run's length. Terms that are counted alike in every
group are one entry with a length from the start.

A language's vocabulary is dealt into chunks of bounded size, whose sums add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickwise.llm.words import separator_table, split_words
from tickwise.session import shared_dir

#: Every ASCII byte that is not a letter.
NOT_LETTERS = separator_table([(0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
SCALE = 1_000_000_000
#: Terms times groups in one chunk of a vocabulary.
CHUNK_CELLS = 2_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of some documents at a time: occurrences, and documents that have them."""
    for batch in batches:
        langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for words in split_words(batch["text"], NOT_LETTERS, lower=True):
            if not len(words.hashes):
                continue
            row = words.row + words.document()
            order = np.lexsort((group[row], words.hashes))
            term, own, row = words.hashes[order], group[row][order], row[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (term[1:] != term[:-1]) | (own[1:] != own[:-1])
            another = new.copy()
            another[1:] |= row[1:] != row[:-1]
            at = np.flatnonzero(new)
            text = words.data.copy()
            text[(text >= 0x41) & (text <= 0x5A)] += 0x20
            text, first = text.tobytes(), order[at]
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(own[at] // len(sources.dictionary))),
                "source": sources.dictionary.take(pa.array(own[at] % len(sources.dictionary))),
                "term": pa.array([text[a:z] for a, z in zip(words.start[first].tolist(), words.end[first].tolist())], pa.string()),
                "count": np.diff(np.append(at, len(order))),
                "docs": np.add.reduceat(another, at, dtype=np.int64)})


def _share(count: str, total: str, terms: str) -> F.Column:
    """The smoothed share of a count in billionths."""
    return F.expr(f"1 + (cast({SCALE} AS decimal(10, 0)) * cast({count} + 2 AS decimal(20, 0))) div cast({total} + 2 * {terms} AS decimal(20, 0))")


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _runs(column: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.concatenate([[0], np.flatnonzero(column[1:] != column[:-1]) + 1])


def _compare_groups(entries: pa.Table, groups: pa.Table) -> pa.Table:
    """For every two groups of a language, their difference over one chunk of its vocabulary."""
    groups = groups.sort_by("source")
    names = groups["source"].combine_chunks()
    sums = np.zeros((len(names), len(names)), dtype=np.int64)
    if entries.num_rows and len(names):
        counts = entries["counts"].combine_chunks()
        flat = counts.flatten()
        table = np.zeros((len(names), len(counts)), dtype=np.int64)
        table[pc.index_in(flat.field("source"), names).to_numpy(), np.repeat(np.arange(len(counts)), pc.list_value_length(counts).to_numpy())] = flat.field("count").to_numpy()
        order = np.lexsort(table[::-1])
        table = table[:, order]
        place = np.concatenate([[0], np.cumsum(entries["length"].to_numpy()[order])])
        runs = [_runs(column) for column in table]
        shares = []
        for column, starts, total, terms in zip(table, runs, groups["total"].to_pylist(), groups["terms"].to_pylist()):
            different, which = np.unique(column[starts], return_inverse=True)
            shares.append(np.array([1 + SCALE * (c + 2) // (total + 2 * terms) for c in different.tolist()], dtype=np.int64)[which])
        for i in range(len(names)):
            for j in range(i):
                starts = np.union1d(runs[i], runs[j])
                length = np.diff(place[np.append(starts, len(counts))])
                p, q = (shares[k][np.searchsorted(runs[k], starts, side="right") - 1] for k in (i, j))
                sums[i, j] = sums[j, i] = (_difference(p, q) * length).sum()
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(groups["lang"][0], len(one)) if len(names) else pa.array([], pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": sums[one, other]})


def source_divergence(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` compares the source with each other source of its language over all
    kept terms. Part ``term`` lists up to ``top_terms`` terms that the source uses more
    than its language does. Rank 1 is the largest value; ties follow the item's UTF-8
    bytes. Letters A-Z are folded to lower case. Null texts, languages and sources count
    as empty ones, and repeated rows as documents of their own. A group without terms is
    compared as well; without kept terms all values are 0. An empty table has no rows.
    Other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    read = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = read.mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
    by_group = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    by_term = by_group.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("everywhere"), F.sort_array(F.collect_list(F.struct("source", "count"))).alias("counts"))
    vocabulary = by_term.filter(F.col("docs") >= min_docs).drop("docs").checkpoint()

    uses = vocabulary.select("lang", "term", "everywhere", F.inline("counts"))
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    occurring = read.select("lang", "source").distinct()
    groups = occurring.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
    chunks = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.count("*") * F.max("terms") / CHUNK_CELLS)).cast("int").alias("chunks"))

    entries = vocabulary.groupBy("lang", "counts").agg(F.count("*").alias("length")).join(chunks, "lang")
    entries = entries.select("lang", F.pmod(F.xxhash64("counts"), "chunks").cast("int").alias("chunk"), "counts", "length")
    sides = groups.join(chunks, "lang").select("lang", "source", "total", "terms", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    compared = entries.groupBy("lang", "chunk").cogroup(sides.groupBy("lang", "chunk")).applyInArrow(_compare_groups, "lang string, source string, item string, value long")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    shares = uses.join(groups, ["lang", "source"]).withColumns({"p": _share("count", "total", "terms"), "q": _share("everywhere", "lang_total", "terms")})
    telling = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return ranked(pairs, "pair").unionByName(ranked(telling, "term").filter(F.col("rank") <= top_terms))
