from collections import Counter

from pyspark.sql import types as T

from tickwise.llm import shards

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("shard", T.StringType())])


def place(spark, tree, n=6000):
    return {r.doc_id: r.shard for r in shards.with_shard(spark.range(n).withColumnRenamed("id", "doc_id"), tree).collect()}


def test_rows_follow_the_weights(spark):
    tree = [[[1.0, 3.0], [2.0]], [[2.0]]]
    counts = Counter(place(spark, tree, 40_000).values())
    assert all(abs(counts[s] / 40_000 - share) < 0.01 for s, share in enumerate([1 / 8, 3 / 8, 2 / 8, 2 / 8]))


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = shards.even_tree(2, 3, 4)
    old, new = place(spark, tree), place(spark, shards.with_new_shard(tree))
    moved = [i for i in old if old[i] != new[i]]
    assert moved and {new[i] for i in moved} == {24} and len(moved) < 6000 / 25 * 1.4


def test_movement_stays_in_subtrees_whose_weights_change(spark):
    tree = shards.even_tree(2, 2, 2)
    heavier = [[[1.0, 4.0], [1.0, 1.0]], tree[1]]
    old, new = place(spark, tree), place(spark, heavier)
    moved = {(old[i], new[i]) for i in old if old[i] != new[i]}
    assert all(b < 4 for _, b in moved)  # into the heavier region only, none between shards of the other


def test_slots_are_gapless_with_odd_rows(spark):
    rows = [(i, f"t{i}", "x") for i in range(300)] + [(None, None, None)] * 3 + [(5, "t5", "x")] * 2 + [(900, "", None)]
    out = shards.shard_plan(spark.createDataFrame(rows, SCHEMA)).collect()
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(out) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.size, r.text_crc32) for r in out if r.doc_id is None or r.doc_id == 900} == {(8, 0)}
    assert shards.shard_plan(spark.createDataFrame([], SCHEMA)).count() == 0
