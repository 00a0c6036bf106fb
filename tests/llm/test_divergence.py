import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

from tickwise.llm import divergence

SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("text", "lang", "source", "term", "counts")] + [T.StructField("count", T.IntegerType())])


def brute(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(groups):
            count = {t: sum(counts[g][t] for g in groups) for t in kept}
            total = sum(count.values()) + 2 * len(kept)
            return {t: 1 + 10**9 * (n + 2) // total for t, n in count.items()}

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        own, all_groups = shares([(lang, source)]), [g for g in counts if g[0] == lang]
        whole = shares(all_groups)
        pairs = [(g[1], sum(differ(own[t], q) for t, q in shares([g]).items())) for g in all_groups if g[1] != source]
        terms = [(t, differ(own[t], whole[t])) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
            ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
            found += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)]
    return found


def invented():
    pick = random.Random(3)
    rows = []
    for i in range(300):
        lang, source = pick.choice(["en", "en", "en", "de", None]), pick.choice(["a", "a", "a", "b", "ß", "c", None])
        words = [pick.choice(["Wort", "wort", "é", "漢字", "x_y", "it's", "Ä"]) + pick.choice("abcdefgh") * pick.randint(0, 3) for _ in range(pick.randint(0, 60))]
        rows.append((pick.choice([" ", "\n", "7"]).join(words), lang, source, "x", None, i))
    return rows + [rows[0], rows[0], (None, "en", "only null", None, None, 1), ("", "fr", "x", None, None, 2), ("un deux", "fr", "y", None, None, 3), ("123 \x00", None, "digits", None, None, 4)]


@pytest.mark.parametrize("min_docs,top,cells", [(10, 10, 2_000_000), (2, 3, 20), (1, 1000, 100)])
def test_equals_brute_force(spark, monkeypatch, min_docs, top, cells):
    monkeypatch.setattr(divergence, "CHUNK_CELLS", cells)
    rows = invented()
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=min_docs, top_terms=top)
    assert sorted(map(tuple, found.collect())) == sorted(brute(rows, min_docs, top))


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
