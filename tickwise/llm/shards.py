"""Assign documents to shards by descending a weighted tree of regions, racks and shards.

At every node each child draws ``-ln(u) / weight``, where u comes from a hash of
the document id and the child; the smallest draw wins. So children get documents
in proportion to their weights, and a changed weight only moves documents into or
out of the subtrees whose weights changed. Nothing but the id and the tree
decides, so an assignment needs no shuffle and repeats anywhere.

A shard that is added opens a region of its own. All other draws stay as they
were, so it takes documents into itself and moves none between older shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Weights of shards, in racks, in regions; shards are numbered in this order.
Tree = list[list[list[float]]]

#: Parts in which the rows of a shard are numbered.
NUMBERING_PARTS = 1024


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, which gets the next number."""
    return [*tree, [[weight]]]


def _draw(key: Column, level: str, parent: Column, weights: list[list[float]]) -> Column:
    """The number, over all parents, of the child that wins below ``parent``."""
    table = F.array(*[F.array(*map(F.lit, row)) for row in weights])
    firsts = F.array(*[F.lit(sum(map(len, weights[:i]))) for i in range(len(weights))])
    draws = []
    for child in range(max(map(len, weights))):
        weight = F.get(F.get(table, parent), F.lit(child))
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), parent, F.lit(child)), 11).cast("double") + 0.5) / 2.0**53
        draws.append(F.when(weight > 0, F.struct((-F.ln(u) / weight).alias("draw"), F.lit(child).alias("child"))))
    return F.get(firsts, parent) + F.array_min(F.array(*draws))["child"]


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_shard(df: DataFrame, tree: Tree, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """``df`` with the shard of each row. Rows without a key all go to one shard."""
    region_weights = [[sum(map(sum, region)) for region in tree]]
    rack_weights = [[sum(rack) for rack in region] for region in tree]
    racks = [rack for region in tree for rack in region]
    child = lambda level, weights: lambda parent: _draw(F.col(key), level, parent, weights)
    found = _once(child("region", region_weights)(F.lit(0)), lambda region: _once(child("rack", rack_weights)(region), child("shard", racks)))
    return df.withColumn(shard, found)


def with_slot(df: DataFrame, shard: str = "shard", key: str = "doc_id", slot: str = "slot", parts: int = NUMBERING_PARTS) -> DataFrame:
    """``df`` with a gapless number from 0 for each row of a shard.

    A shard is numbered in parts, each from the number of rows before it. The
    table of those numbers has at most ``parts`` rows for each shard.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(parts)))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(shard, "_part").count().select(shard, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(key, *[c for c in df.columns if c not in (shard, key, "_part")])) - 1
    return df.withColumn("_within", within).join(F.broadcast(starts), [shard, "_part"]).withColumn(slot, F.col("_before") + F.col("_within")).drop("_part", "_within", "_before")


def shard_plan(documents: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Where every document goes: its size, checksum, shard and slot, and its shard once there is one more.

    Only the id and the shards decide, so equal texts may go to different shards.
    A null text counts as empty.
    """
    tree = tree or even_tree(2, 3, 4)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = with_shard(with_slot(with_shard(rows, tree)), with_new_shard(tree), shard="grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
