import random
import re

import pytest
from pyspark.sql import types as T

from tickwise.llm import repeats

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n_words", T.StringType()), T.StructField("part", T.IntegerType())])


def brute(rows, size):
    seen, out = set(), []
    for doc, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, (r[1] or "").encode())):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone |= set(range(i, i + size))
            seen.add(window)
        out.append((doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def invented(size):
    pick = random.Random(size)
    words = lambda n: [pick.choice(["a", "b", "é", "漢字", "A"]) + str(pick.randint(0, 9)) for _ in range(n)]
    passages = [words(pick.randint(size - 1, 3 * size)) for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [pick.choice(passages) if pick.random() < 0.4 else words(pick.randint(0, size)) for _ in range(pick.randint(0, 6))]
        rows.append((i, pick.choice([" ", "\n", " \t "]).join(w for p in parts for w in p), None, i))
    rows += [(3, rows[3][1], "own", 1), (None, rows[5][1], None, 2), (900, None, None, 3), (901, "", None, None), (902, " x" * 3 * size, None, 5), (903, "  \x1c\x00 ", None, 6)]
    return rows


@pytest.mark.parametrize("size,first,part_bytes", [(20, 10, 12_000_000), (20, 10, 700), (20, 5, 700), (7, 3, 500), (4, 4, 500)])
def test_kept_texts_equal_brute_force(spark, size, first, part_bytes):
    rows = invented(size)
    out = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), window=size, first_level=first, part_bytes=part_bytes)
    key = lambda r: tuple(map(str, r))
    assert sorted([(r.doc_id, r.text, r.n_words, r.n_removed) for r in out.collect()], key=key) == sorted(brute(rows, size), key=key)


def test_empty_table(spark):
    assert repeats.repeats_report(spark.createDataFrame([], SCHEMA)).count() == 0
