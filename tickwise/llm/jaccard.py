"""Exact Jaccard join of documents by their word shingles, giving groups of near copies.

The Jaccard distance is a metric. Where documents are close, that makes an exact
join cheap: pivots divide them into regions of the nearest pivot; a document goes
into another region too when the triangle inequality lets a partner be there; and
regions are joined recursively.

Most documents of a corpus are as far apart as can be, and no pivot tells them
apart. So documents are first gathered into neighbourhoods that hold every link:

* Two linked documents share one of the shingles that come first in each of them,
  in any order of all shingles; how many come first depends on the threshold.
  Shingles that are common in a sample come last, which only saves work.
* Shingles are counted in buckets. The sum of the differences between two counts
  is also a metric and never above the number of shingles that only one of the
  two has, so it rules out unrelated documents that share a passage.

Documents with equal shingle sets are one node from the beginning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.repeats import _KNOWN, _ENTRIES, _entries, _numbers, _packed, _repeated
from tickwise.llm.words import WHITE_SPACE, mix, split_words, window_hashes

COUNTS, COUNT = 128, np.uint16
PART_BYTES = 12_000_000
#: Documents, about, in which common shingles are looked for, and how often one must occur there.
SAMPLE_ROWS, SAMPLE_TIMES = 4000, 4
LEAF, PIVOTS = 48, 8
#: Shingles, about, that are compared with one set at a time.
AT_ONCE = 1 << 17


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted different shingles of each text; a text with fewer words is one shingle, without words none."""
    for part in split_words(texts, WHITE_SPACE, lower=True):
        hashes = window_hashes(part.hashes, words)
        for a, b in zip(part.first, part.first[1:]):
            yield np.unique(hashes[a:b - words + 1]) if b - a >= words else window_hashes(part.hashes[a:b], int(b - a)) if b > a else hashes[:0]


def set_node(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def leading(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Shingles of which two linked documents share one: rare ones first, then by hash."""
    share = -(-percent * len(shingles) // 100)
    order = np.concatenate([shingles[~(late := among(shingles, common))], shingles[late]])
    return order[:len(shingles) - share + 1]


def bucket_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles are in each bucket. Cut at the type's end, two counts only come closer, so no link is ruled out."""
    counts = np.bincount((shingles % np.uint64(COUNTS)).astype(np.int64), minlength=COUNTS)
    return np.minimum(counts, np.iinfo(COUNT).max).astype(COUNT)


class Sets:
    """Some shingle sets, and exact distances from one of them to others."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sets, self.percent, self.reach = sets, percent, 1 - percent / 100
        self.size = np.array(list(map(len, sets)))
        self.group = np.arange(len(sets))

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many shingles each of the others has in common with one; a few sets at a time, as a group can be large."""
        ends = np.cumsum(self.size[others])
        cuts = np.flatnonzero(np.diff(ends // AT_ONCE)) + 1
        return np.concatenate([np.add.reduceat(among(np.concatenate([self.sets[i] for i in some]), self.sets[one]).astype(np.int64), np.cumsum(self.size[some]) - self.size[some])
                               for some in np.split(others, cuts)])

    def compare(self, one: int, others: np.ndarray) -> np.ndarray:
        """Distances; whoever is linked joins the group."""
        both = self.shared(one, others)
        either = self.size[others] + self.size[one] - both
        for group in np.unique(self.group[others[100 * both >= self.percent * either]]):
            self.group[self.group == group] = self.group[one]
        return 1 - both / either

    def join(self, members: np.ndarray) -> None:
        """Find every link between members that may connect two groups."""
        if len(np.unique(self.group[members])) < 2:
            return
        if len(members) > LEAF:
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            distance = np.stack([self.compare(p, members) for p in pivots])
            own = distance.min(axis=0)
            # if x lies with its pivot and a partner y in region q: d(x, q) <= d(x, own) + 2 * reach
            regions = [members[row <= own + 2 * self.reach + 1e-9] for row in distance]
            if max(map(len, regions)) <= 0.8 * len(members):
                for region in regions:
                    self.join(region)
                return
        for at, one in enumerate(members[:-1]):
            others = members[at + 1:]
            others = others[(self.group[others] != self.group[one]) & (100 * np.minimum(self.size[others], self.size[one]) >= self.percent * np.maximum(self.size[others], self.size[one]))]
            if len(others):
                self.compare(one, others)


def _near(nodes: np.ndarray, sizes: np.ndarray, counts: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Edges that connect all nodes of one leading shingle whose counts allow a link."""
    left = np.arange(len(nodes))
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            one = frontier.pop()
            apart = np.abs(counts[left].astype(np.int32) - counts[one]).sum(axis=1)
            # a link means: only in one of them <= (100 - percent) / (100 + percent) of both sizes
            close = (100 + percent) * apart <= (100 - percent) * (sizes[left] + sizes[one])
            for other in left[close]:
                yield int(nodes[one]), int(nodes[other])
            frontier += left[close].tolist()
            left = left[~close]


def near_copies(documents: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 80, part_bytes: int = PART_BYTES) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to, for every row.

    Two documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` or more. A-Z count as lower case. Null, empty and blank texts have
    no shingles and are linked with nothing. Repeated rows stay; rows without a
    key join a group but never name it, unless no row in it has a key.
    """
    rows = documents.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    total = rows.agg(F.count("*").alias("n"), F.sum(F.octet_length("_text")).alias("size")).first()
    parts = max(1, -(-(total.size or 0) // part_bytes))
    sample = rows.select("_text").filter(F.pmod(F.xxhash64("_text"), F.lit(max(1, total.n // SAMPLE_ROWS))) == 0).distinct()
    seen = sample.mapInArrow(lambda batches: (_packed([(0, s.tobytes()) for s in shingle_sets(b.column(0), words)], _KNOWN).to_batches()[0] for b in batches if b.num_rows), _KNOWN)
    each = seen.groupBy("part").applyInArrow(lambda t: _packed([(0, _often(_numbers(t["keys"])).tobytes())], _KNOWN), _KNOWN).first()
    common = np.frombuffer(each["keys"], np.uint64) if each else np.zeros(0, np.uint64)

    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("_key"), F.lit(parts)).cast("int"))
    grouped = dealt.select("_part", "_key", "_text").groupBy("_part")
    sets = lambda table: shingle_sets(table["_text"].combine_chunks(), words)

    def name(table: pa.Table) -> pa.Table:
        found = [(len(s), set_node(s)) for s in sets(table)]
        return pa.table([table["_part"], table["_key"], pa.array([n for n, _ in found], pa.int64()), pa.array([i for _, i in found], pa.int64())], names=["_part", "_key", "n", "node"])

    def first_shingles(table: pa.Table) -> pa.Table:
        own = {set_node(s): leading(s, percent, common).copy() for s in sets(table) if len(s)}
        keys, count = np.unique(np.concatenate(list(own.values()) or [np.zeros(0, np.uint64)]), return_counts=True)
        return _entries(table["_part"][0].as_py(), keys, count > 1, parts, keys)

    def describe(table: pa.Table, known: pa.Table) -> pa.Table:
        keys, seen, out = np.sort(_numbers(known["keys"])), set(), []
        for s in sets(table):
            if len(s) and (node := set_node(s)) not in seen:
                seen.add(node)
                if len(own := (first := leading(s, percent, common))[among(first, keys)]):
                    counts = bucket_counts(s).tobytes()
                    out += [(shingle, node, len(s), counts) for shingle in own.view(np.int64).tolist()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["shingle", "node", "n", "counts"])

    def connect(table: pa.Table) -> pa.Table:
        shingle, node, n = (table[c].to_numpy() for c in ("shingle", "node", "n"))
        counts = _numbers(table["counts"], COUNT).reshape(-1, COUNTS)
        order = np.lexsort((node, shingle))
        edges = set()
        for rows in np.split(order, np.flatnonzero(np.diff(shingle[order])) + 1):
            rows = rows[np.concatenate([[True], np.diff(node[rows]) != 0])]
            edges.update(_near(node[rows], n[rows], counts[rows], percent))
        a, b = zip(*edges) if edges else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    named = grouped.applyInArrow(name, "_part int, _key long, n long, node long")
    known = grouped.applyInArrow(first_shingles, _ENTRIES).groupBy("bucket").applyInArrow(_repeated, _KNOWN)
    described = grouped.cogroup(known.groupBy("part")).applyInArrow(describe, "shingle long, node long, n long, counts binary")
    edges = described.groupBy(F.pmod("shingle", F.lit(4 * parts))).applyInArrow(connect, "a long, b long")
    places = connected_components(edges)

    def gather(table: pa.Table, wanted: pa.Table) -> pa.Table:
        cluster = dict(zip(wanted["node"].to_pylist(), wanted["component"].to_pylist()))
        out = {i: (cluster[i], i, s.tobytes()) for s in sets(table) if (i := set_node(s)) in cluster} if cluster else {}
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out.values()) if out else [[]] * 3, (pa.int64(), pa.int64(), pa.binary()))], names=["cluster", "node", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        found = Sets([np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]], percent)
        found.join(np.arange(len(nodes)))
        return pa.table([pa.array(nodes), pa.array(nodes[found.group])], names=["node", "group"])

    homes = named.groupBy("node").agg(F.min("_part").alias("_part")).join(places, "node")
    gathered = grouped.cogroup(homes.groupBy("_part")).applyInArrow(gather, "cluster long, node long, shingles binary")
    groups = gathered.groupBy("cluster").applyInArrow(link, "node long, group long")
    placed = named.join(groups, "node", "left").withColumn("group", F.when(F.col("n") > 0, F.coalesce("group", "node")))
    least = placed.filter("n > 0").groupBy("group").agg(F.min("_key").alias("_least"))
    return placed.join(least, "group", "left").select(F.col("_key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("_least")).otherwise(F.col("_key")).alias("component_id"))


def _often(shingles: np.ndarray) -> np.ndarray:
    different, count = np.unique(shingles, return_counts=True)
    return different[count >= SAMPLE_TIMES]


def drop_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Documents without words are not linked with anything and stay, and so do rows
    without an id. Of rows that share the kept id, all stay.
    """
    found = near_copies(documents, words=words, percent=percent).filter("doc_id = component_id OR doc_id IS NULL").select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(found, documents.doc_id.eqNullSafe(found._kept), "left_semi").select(*documents.columns)
