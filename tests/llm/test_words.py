import tracemalloc

import numpy as np
import pyarrow as pa

from tickwise.llm.words import WHITE_SPACE, split_words


def resident_mb():
    with open("/proc/self/status") as file:
        return next(int(line.split()[1]) for line in file if line.startswith("VmRSS")) / 1024


def test_splitting_words_leaves_no_freed_memory_with_the_process():
    held = [np.ones(64_000, np.uint8) for _ in range(4000)]
    last = held[-1]  # at the end of the heap, so that what lies before it is not given back by itself
    full = resident_mb()
    del held
    assert [words.rows for words in split_words(pa.array(["two words"]), WHITE_SPACE)] == [1]
    assert resident_mb() < full - 150
    assert last.all()


def test_splitting_words_takes_little_memory_however_many_texts_there_are():
    texts = pa.array(["some words of a text " * 100] * 4000)
    tracemalloc.start()
    try:
        assert sum(len(words.hashes) for words in split_words(texts, WHITE_SPACE)) == 2_000_000
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
