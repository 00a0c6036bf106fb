import random

import pytest

from tickwise.operators import ranges


def brute(numbers):
    runs = []
    for n in sorted(set(numbers)):
        if runs and runs[-1][1] == n - 1:
            runs[-1][1] = n
        else:
            runs.append([n, n])
    return [tuple(r) for r in runs]


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_ranges_equal_a_walk_over_the_numbers(spark, monkeypatch, block):
    monkeypatch.setattr(ranges, "BLOCK", block)
    pick = random.Random(2)
    loads = [[(pick.choice("ab"), pick.randrange(-20, 200)) for _ in range(120)] for _ in range(3)]
    read, seen = None, []
    for load in loads:
        rows = spark.createDataFrame(load, "topic string, n long")
        if read is not None:
            left = [tuple(r) for r in ranges.outside_ranges(rows, read, ["topic"], "n").collect()]
            assert sorted(left) == sorted(r for r in load if r not in seen)
        new = ranges.number_ranges(rows, ["topic"], "n")
        read = new if read is None else ranges.merge_ranges(read.unionByName(new), ["topic"])
        seen += load
        assert sorted(map(tuple, read.select("topic", "first", "last").collect())) == [(t, *r) for t in "ab" for r in brute(n for k, n in seen if k == t)]
        read = spark.createDataFrame(read.collect(), read.schema)
