"""Reject toxic and low-quality documents with text evidence and site-level rates.

Text evidence is a log-likelihood ratio: a logistic regression over the words of a
document and the shapes of its words (case, closing marks, repetition, each with
how common it is in the text), fitted on a bounded sample of labelled documents.

What is known about a document's site is the prior that this evidence starts
from: the labelled rate of its path (here: source and language) is shrunk towards
the rate of its site, and that towards the global rate, so sites with few labels
stay close to the average. The strength of the shrinking follows from how much the
rates of well-known sites differ.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.words import WHITE_SPACE, Words, mix, split_words

HEADS = ("toxic", "poor")
FEATURES = 1 << 18
#: Labelled documents that the text evidence is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Rows of the table of site rates up to which it is sent to every executor.
BROADCAST_ROWS = 100_000
#: Features for each head that go into the regression.
FITTED = 300

_SHAPE = np.array([0x61 if 0x61 <= b <= 0x7A else 0x41 if 0x41 <= b <= 0x5A else 0x30 if 0x30 <= b <= 0x39 else 0x75 if b >= 0x80 else b for b in range(256)], np.uint64)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of every different feature of each row of a slice."""
    row = words.document()
    if not len(row):
        return row, row
    last = _SHAPE[words.data[words.end - 1]]
    before = np.where(words.end - words.start > 1, _SHAPE[words.data[np.maximum(words.end - 2, 0)]], 0).astype(np.uint64)
    shape = _SHAPE[words.data[words.start]] << np.uint64(16) | before << np.uint64(8) | last
    again = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])])
    shape = np.concatenate([shape, np.full(int(again.sum()), 1 << 24, np.uint64)])
    shape_row = np.concatenate([row, row[again]])
    pairs, count = np.unique(shape_row.astype(np.uint64) << np.uint64(32) | shape, return_counts=True)
    pair_row = (pairs >> np.uint64(32)).astype(np.int64)
    share = np.log2(np.diff(words.first)[pair_row] / count).astype(np.uint64)  # 0: over half of the words
    shapes = mix(pairs % np.uint64(1 << 32) | np.minimum(share, np.uint64(6)) << np.uint64(40))
    both = np.concatenate([row, pair_row]) * FEATURES + (np.concatenate([words.hashes, shapes]) % np.uint64(FEATURES)).astype(np.int64)
    both = np.unique(both)
    return both // FEATURES, both % FEATURES


def _fit(given: np.ndarray, truth: np.ndarray, penalty: float = 1.0, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression, by accelerated gradient descent."""
    x = np.hstack([given, np.ones((len(given), 1), np.float32)])
    step = 1 / (0.25 * np.linalg.norm(x.T @ x, 2) + penalty)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - truth)
        slope[:-1] += penalty * ahead[:-1]
        following = ahead - step * slope
        weights, ahead = following, following + i / (i + 3) * (following - weights)
    return weights[:-1], float(weights[-1])


def fit_evidence(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each feature, and offset, for each head, from ``text`` and 0/1 columns named like the heads.

    The features that differ most between classes are chosen from counts over all
    given rows; a logistic regression then shares the evidence out among features
    that come together. The rows must be a sample of bounded size.
    """
    weights, offsets = np.zeros((len(HEADS), FEATURES), np.float32), np.zeros(len(HEADS))

    def count(batches):
        for batch in batches:
            heads = np.stack([batch[h].to_numpy(zero_copy_only=False).astype(np.int64) for h in HEADS])
            found = np.concatenate([np.stack([f, *heads[:, r + words.row]]) for words in split_words(batch["text"], WHITE_SPACE) for r, f in [features(words)]], axis=1)
            feature, at = np.unique(found[0], return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(np.bincount(at))] + [pa.array(np.bincount(at, h).astype(np.int64)) for h in found[1:]], names=["feature", "n", *HEADS])

    totals = labelled.agg(F.count("*").alias("n"), *[F.sum(h).alias(h) for h in HEADS]).first()
    counted = labelled.mapInArrow(count, "feature long, n long, " + ", ".join(f"{h} long" for h in HEADS)).groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", *HEADS)]).filter("n >= 5")
    differs = lambda h: F.abs(F.col(h) - F.col("n") * (totals[h] / totals.n)) / F.sqrt(F.col("n"))
    heads = [h for h in HEADS if 0 < (totals[h] or 0) < totals.n]
    chosen = sorted({r.feature for h in heads for r in counted.orderBy(differs(h).desc(), "feature").limit(FITTED).collect()})
    if not chosen:
        return weights, offsets

    def present(batches):
        for batch in batches:
            own = [np.zeros(0, np.int64)] * batch.num_rows
            for words in split_words(batch["text"], WHITE_SPACE):
                row, feature = features(words)
                held = np.isin(feature, chosen)
                for r, part in enumerate(np.split(feature[held], np.searchsorted(row[held], np.arange(1, words.rows)))):
                    own[words.row + r] = part
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.list_(pa.int64())), *[batch[h] for h in HEADS]], names=["own", *HEADS])

    rows = labelled.mapInArrow(present, "own array<long>, " + ", ".join(f"{h} int" for h in HEADS)).collect()
    given = np.zeros((len(rows), len(chosen)), np.float32)
    for i, row in enumerate(rows):
        given[i, np.searchsorted(chosen, row.own)] = 1
    for i, head in enumerate(HEADS):
        if head in heads:
            weights[i, chosen], offset = _fit(given, np.array([r[head] for r in rows], np.float32))
            offsets[i] = offset - math.log(totals[head] / (totals.n - totals[head]))  # without the rate, which the site gives
    return weights, offsets


def site_rates(labelled: DataFrame, site: str, path: str) -> DataFrame:
    """For every labelled site and path, the prior log-odds of each head, and those of the whole site."""
    total = labelled.agg(F.count("*").alias("n"), *[F.avg(h).alias(h) for h in HEADS]).first()
    paths = labelled.groupBy(site, path).agg(F.count("*").alias("n"), *[F.sum(h).alias(h) for h in HEADS])
    sites = paths.groupBy(site).agg(F.sum("n").alias("site_n"), *[F.sum(h).alias(f"site_{h}") for h in HEADS])
    spread = sites.filter("site_n >= 20").agg(*[F.var_samp(F.col(f"site_{h}") / F.col("site_n") ).alias(h) for h in HEADS], F.avg(1 / F.col("site_n")).alias("noise")).first()
    odds = []
    for h in HEADS:
        mean = min(max(total[h] or 0.0, 1e-3), 1 - 1e-3)
        between = max((spread[h] or 0.0) - mean * (1 - mean) * (spread.noise or 0.0), 1e-5)  # what chance does not explain
        strength = min(1e4, max(2.0, mean * (1 - mean) / between - 1))
        of_site = (F.col(f"site_{h}") + strength * mean) / (F.col("site_n") + strength)
        rate = (F.col(h) + strength * of_site) / (F.col("n") + strength)
        odds += [F.ln(rate / (1 - rate)).alias(f"_{h}_odds"), F.ln(of_site / (1 - of_site)).alias(f"_{h}_site_odds")]
    return paths.join(sites, site).select(F.col(site).alias("_site"), F.col(path).alias("_path"), *odds)


def _labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.filter("quality IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"), (1 - F.col("quality")).cast("int").alias("poor"))
    return documents.join(known.dropDuplicates(["_id"]), documents.doc_id == F.col("_id"))


def labelled_documents(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Different texts of at most ``sample_rows`` labelled documents, with a 0/1 column for each head."""
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _labelled(text, F.broadcast(chosen)).select("text", *HEADS).dropDuplicates(["text"])


def score_documents(documents: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``documents`` with the probability of each head: columns ``p_toxic`` and ``p_poor``.

    Null and empty texts have no evidence of their own and get the rate of their
    path. A path without labels gets the rate of its site; a site without labels,
    or a null one, gets the global rate. Of several
    labels for one id any one counts. Without labels every probability is even.
    """
    spark = documents.sparkSession
    fitted = spark.sparkContext.broadcast(fit_evidence(labelled_documents(documents, labels, sample_rows)))

    @F.arrow_udf(T.StructType([T.StructField(h, T.DoubleType()) for h in HEADS]))
    def evidence(texts: pa.Array) -> pa.Array:
        total, (weights, offsets) = np.zeros((len(HEADS), len(texts))), fitted.value
        for words in split_words(texts, WHITE_SPACE):
            row, feature = features(words)
            for i in range(len(HEADS)):
                total[i, words.row:words.row + words.rows] = np.bincount(row, weights[i][feature], minlength=words.rows) + offsets[i] * (np.diff(words.first) > 0)
        return pa.StructArray.from_arrays([pa.array(t) for t in total], names=list(HEADS))

    sites = documents.select("doc_id", F.col(site).alias("_s"), F.col(path).alias("_p"))
    everywhere = _labelled(sites, labels)
    rates = site_rates(everywhere, "_s", "_p")
    mean = everywhere.agg(*[F.avg(h).alias(h) for h in HEADS]).first()
    whole = rates.groupBy(F.col("_site").alias("_whole_site")).agg(*[F.first(f"_{h}_site_odds").alias(f"_{h}_whole_odds") for h in HEADS])
    if rates.count() <= BROADCAST_ROWS:
        rates, whole = F.broadcast(rates), F.broadcast(whole)
    joined = documents.withColumn("_evidence", evidence(F.coalesce("text", F.lit("")))).join(
        rates, documents[site].eqNullSafe(F.col("_site")) & documents[path].eqNullSafe(F.col("_path")), "left").join(
        whole, documents[site] == F.col("_whole_site"), "left")

    def probability(head: str) -> Column:
        rate = min(max(mean[head] if mean[head] is not None else 0.5, 1e-3), 1 - 1e-3)
        odds = F.col(f"_evidence.{head}") + F.coalesce(f"_{head}_odds", f"_{head}_whole_odds", F.lit(math.log(rate / (1 - rate))))
        return 1 / (1 + F.exp(-odds))

    own = [documents[c] for c in documents.columns if c not in ("p_toxic", "p_poor")]
    return joined.select(*own, *[probability(h).alias(f"p_{h}") for h in HEADS])


def is_good(limit: float = 0.3) -> Column:
    """Whether neither probability of a scored document is above ``limit``."""
    return (F.col("p_toxic") <= limit) & (F.col("p_poor") <= limit)


def keep_good_documents(documents: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """The documents of which neither probability is above ``limit``, with both probabilities."""
    return score_documents(documents, labels).filter(is_good(limit))
