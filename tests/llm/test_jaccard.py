import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import types as T

from tickwise.llm import jaccard
from tickwise.llm.components import connected_components

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("node", T.StringType())])


def brute(rows, size, percent):
    sets = []
    for _, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((r[0], len(s), min(x[0] for x, h in zip(rows, group) if h == g)) for r, s, g in zip(rows, sets, group))


def invented(seed):
    pick = random.Random(seed)
    words = lambda n: [pick.choice("abcDé") + str(pick.randint(0, 40)) for _ in range(n)]
    passage, first = words(60), [words(pick.randint(1, 150)) for _ in range(25)]
    rows = []
    for i in range(260):
        text = list(pick.choice(first))
        if pick.random() < 0.2:
            text = words(30) + passage + words(20)
        for _ in range(pick.choice([0, 0, 1, 1, 2, 4, 9])):
            text[pick.randrange(len(text))] = pick.choice(["new", "X", "y1"])
        rows.append((i, pick.choice([" ", "\n"]).join(text), None))
    return rows + [(900, None, "x"), (901, "", None), (902, " \t", None), (903, "one two", None), (904, "ONE  two", None), (905, "one", None)]


@pytest.mark.parametrize("size,percent,part_bytes", [(3, 90, 12_000_000), (3, 90, 9_000), (5, 80, 9_000), (3, 60, 9_000)])
def test_groups_equal_brute_force(spark, size, percent, part_bytes):
    rows = invented(size + percent)
    out = jaccard.near_copies(spark.createDataFrame(rows, SCHEMA), words=size, percent=percent, part_bytes=part_bytes).collect()
    assert sorted(map(tuple, out)) == brute(rows, size, percent)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text, "a"), (3, text + " more", None), (9, "other text", None), (None, text, None), (4, None, None), (4, None, None), (7, "", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = jaccard.drop_near_copies(df)
    assert kept.columns == df.columns and sorted(map(str, (r.doc_id for r in kept.collect()))) == ["3", "4", "4", "7", "9", "None"]
    assert jaccard.near_copies(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (900, 800), (800, 850)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(20, 60)]}, 900: 800, 800: 800, 850: 800}


def test_a_large_group_is_compared_in_little_memory():
    pick = np.random.default_rng(1)
    base = pick.integers(0, 1 << 63, 500, np.uint64)
    sets = [np.unique(np.concatenate([base[i % 40:], pick.integers(0, 1 << 63, i % 60, np.uint64)])) for i in range(3000)]
    found = jaccard.Sets(sets, 80)
    tracemalloc.start()
    try:
        both = found.shared(7, np.arange(3000))
        assert tracemalloc.get_traced_memory()[1] < 10e6
    finally:
        tracemalloc.stop()
    assert both.tolist() == [len(np.intersect1d(sets[7], s)) for s in sets]
