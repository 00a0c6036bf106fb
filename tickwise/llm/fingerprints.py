"""Fingerprints of weighted texts by consistent weighted sampling.

A text is its words, each weighted by how often it occurs. For every sample, a
word with weight w draws r and c from Gamma(2, 1) and b from [0, 1), all fixed by
the word and the sample, and competes with

    t = floor(ln(w) / r + b)        a = c * exp(-r * (t - b + 1))

The word with the smallest a wins, and the sample is that word with its t. Two
texts agree in a sample with a probability of sum(min(w)) / sum(max(w)), their
generalised Jaccard similarity, so the share of equal samples estimates it.

Draws depend only on a word and its weight, so they are made once for all texts of
a slice of a few megabytes. Nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.words import WHITE_SPACE, Words, mix, split_words

SAMPLES = 96
WINNER_BITS = 24
_WINNER = np.uint64((1 << WINNER_BITS) - 1)
_HALF = np.uint64(32)


def _uniform(drawn: np.ndarray) -> np.ndarray:
    """The upper half of each 64-bit hash as a number between 0 and 1, never at either end."""
    return ((drawn >> _HALF).astype(np.float64) + 0.5) * 2.0**-32


def _gamma(drawn: np.ndarray) -> np.ndarray:
    """Gamma(2, 1) from the two halves of each hash."""
    return -np.log(_uniform(drawn) * _uniform(drawn << _HALF))


def _weighted(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of every different word of each row, in order of rows."""
    row = words.document()
    order = np.lexsort((words.hashes, row))
    row, term = row[order], words.hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])]))
    return row[first], term[first], np.diff(np.append(first, len(row)))


def _samples(words: Words, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a slice that have words, and their samples."""
    row, term, weight = _weighted(words)
    _, one, at = np.unique(mix(term) ^ weight.astype(np.uint64), return_index=True, return_inverse=True)
    term, log_weight = term[one], np.log(weight[one])
    begins = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    found = np.empty((len(begins), samples), np.int32)
    for i, seed in enumerate(mix(np.arange(samples, dtype=np.uint64))):
        of_r = mix(term ^ seed)
        of_c = mix(of_r)
        of_b = mix(of_c)
        r, b = _gamma(of_r), _uniform(of_b)
        t = np.floor(log_weight / r + b)
        a = _gamma(of_c) * np.exp(-r * (t - b + 1))
        winner = mix(term ^ mix(t.astype(np.int64).view(np.uint64))) & _WINNER
        # Positive floats are ordered like their bits, so the smallest number holds the smallest a and its winner.
        both = a.view(np.uint64) & ~_WINNER | winner
        found[:, i] = np.minimum.reduceat(both[at], begins) & _WINNER
    return row[begins], found


def fingerprint(text: Column, samples: int = SAMPLES) -> Column:
    """The samples of a text as an array of integers; null for null, empty and blank texts, which have no words."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def sample(texts: pa.Array) -> pa.Array:
        filled, parts = np.zeros(len(texts), bool), [np.zeros((0, samples), np.int32)]
        for words in split_words(texts, WHITE_SPACE):
            if len(words.hashes):
                row, found = _samples(words, samples)
                filled[words.row + row] = True
                parts.append(found)
        ends = np.concatenate([[0], np.cumsum(filled * samples)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).ravel()), mask=pa.array(~filled))

    return sample(text)


def text_fingerprints(texts: DataFrame, key: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """The key columns and ``samples`` of every row whose text has words; repeated rows stay."""
    return texts.select(*key, fingerprint(F.col(text), samples).alias("samples")).filter("samples IS NOT NULL")


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits; that of a text without words is empty."""
    return F.coalesce(F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), WINNER_BITS // 4, "0")), ""), F.lit(""))


def likeness(left: Column, right: Column) -> Column:
    """Estimated similarity from 0 to 1; two texts without words are alike, one without and one with words are not."""
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / F.size(left)
    return F.when(left.isNull() & right.isNull(), 1.0).when(left.isNull() | right.isNull(), 0.0).otherwise(equal).cast("double")
