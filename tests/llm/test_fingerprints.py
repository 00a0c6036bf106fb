import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm import fingerprints as P

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("samples", T.StringType())])


def test_equal_samples_estimate_the_weighted_similarity(spark):
    pick = random.Random(1)
    texts = [[f"w{min(pick.randint(0, 60), pick.randint(0, 400)) + i}" for _ in range(pick.randint(50, 300))] for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join(t), None) for i, t in enumerate(texts)], SCHEMA)
    found = P.text_fingerprints(docs, ["doc_id"], samples=96)
    a, b = found.toDF("i", "x"), found.toDF("j", "y")
    pairs = a.join(b, F.col("j") == F.col("i") + 1).select("i", P.likeness(F.col("x"), F.col("y")).alias("like")).collect()
    errors = []
    for i, like in pairs:
        one, two = Counter(texts[i]), Counter(texts[i + 1])
        errors.append(like - sum((one & two).values()) / sum((one | two).values()))
    assert len(pairs) == 39 and abs(sum(errors) / 39) < 0.06 and max(map(abs, errors)) < 0.25


def test_near_copies_are_estimated_closely_by_default(spark):
    texts = [[f"w{i}-{n}" for n in range(110)] for i in range(80)]
    rows = [(i, " ".join(t[:100]), " ".join(t[10:])) for i, t in enumerate(texts)]  # 90 of 110 words are in both
    docs = spark.createDataFrame(rows, "doc_id long, one string, two string")
    one, two = (P.text_fingerprints(docs, ["doc_id"], text=side).withColumnRenamed("samples", side) for side in ("one", "two"))
    errors = [r.like - 90 / 110 for r in one.join(two, "doc_id").select(P.likeness(F.col("one"), F.col("two")).alias("like")).collect()]
    assert len(errors) == 80 and (sum(e * e for e in errors) / 80) ** 0.5 < 0.05


def test_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", None), (3, " \n", None), (4, "same words same", None), (5, " words  same\tsame ", None), (None, "other", None), (None, "other", None)]
    found = {r.doc_id: r.text for r in P.text_fingerprints(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).select("doc_id", P.as_text(F.col("samples")).alias("text")).collect()}
    assert set(found) == {4, 5, None} and found[4] == found[5] != found[None] and len(found[4]) == 6 * P.SAMPLES
    like = spark.range(1).select(P.likeness(F.lit(None).cast("array<int>"), F.lit(None).cast("array<int>")), P.likeness(F.lit(None).cast("array<int>"), F.array(F.lit(1)))).first()
    assert tuple(like) == (1.0, 0.0)
    assert P.text_fingerprints(spark.createDataFrame([], SCHEMA), ["doc_id"]).count() == 0
