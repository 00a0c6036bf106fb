import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickwise.llm import align
from tickwise.llm.bpe import byte_characters

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("block", T.StringType()), T.StructField("pairs", T.IntegerType())])
ODD = ["", " ", "a", "\n\n", "<|endoftext|> <s> </s> <unk>", "a▁b", "日本語のテキスト", "\U0001f600" * 20, "e" * 5000, "x\x00y", "don't  stop\t\tnow", "Ünïcödé ß", "́combining", "a\r\nb c　d"]


def invented():
    pick = random.Random(11)
    texts = ODD + ["".join(pick.choice("abcdethn ing'srl\n é漢<|>0.,-") for _ in range(pick.randint(1, 300))) for _ in range(60)]
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(900, None, None, 1), (None, texts[20], None, 2), (20, texts[20], None, 3), (20, texts[20], None, 3)]


def groups_by_walking(text, byte_coder, piece_coder):
    """Both tokenizers' groups, found by going along the bytes from left to right."""
    if not text:
        return []
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    a = [(i, bytes(byte_of[c] for c in byte_coder.id_to_token(i))) for i in byte_coder.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(piece_coder.id_to_piece(i)[3:5], 16)]) if piece_coder.is_byte(i) else piece_coder.id_to_piece(i).replace("▁", " ").encode()) for i in piece_coder.encode(text)]
    if b"".join(t for _, t in a) != (" " + text).encode() or b"".join(t for _, t in b) != (" " + text).encode():
        return []
    ends = lambda tokens: np.cumsum([len(t) for _, t in tokens]).tolist()
    shared, groups = sorted(set(ends(a)) & set(ends(b))), []
    for start, end in zip([0, *shared], shared):
        groups.append(tuple([i for (i, _), e in zip(tokens, ends(tokens)) if start < e <= end] for tokens in (a, b)))
    return groups


def expected(rows):
    byte_coder, piece_coder = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    byte_coder.encode_special_tokens = True
    found = [(row[0], groups_by_walking(row[1], byte_coder, piece_coder)) for row in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in found for a, b in groups)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = []
    for key, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((key, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                    sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return found, out


@pytest.mark.parametrize("slice_bytes,block_bytes", [(1 << 20, 8 << 20), (100, 500)])
def test_report_equals_a_walk_along_the_bytes(spark, monkeypatch, slice_bytes, block_bytes):
    monkeypatch.setattr(align, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(align, "BLOCK_BYTES", block_bytes)
    rows = invented()
    found = align.alignment_report(spark.createDataFrame(rows, SCHEMA), *PATHS).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows)[1], key=str)


def test_groups_equal_a_walk_along_the_bytes(spark):
    rows = invented()
    found = align.token_groups(spark.createDataFrame(rows, SCHEMA), *PATHS).collect()
    assert sorted([(r.doc_id, list(zip(r.a_groups, r.b_groups))) for r in found], key=str) == sorted(expected(rows)[0], key=str)


def test_shared_cuts_of_any_ends():
    pick = np.random.default_rng(1)
    for density in (0.02, 0.3, 0.9):
        first, ours, theirs = [0], [], []
        for row in range(40):
            size = int(pick.integers(0, 400))
            one, other = (np.flatnonzero(np.append(pick.random(size) < density, True)) for _ in range(2))
            ours.append(one + 1000 * row)
            theirs.append(other + 1000 * row)
            first.append(first[-1] + len(one))
        ours, theirs = np.concatenate(ours), np.concatenate(theirs)
        assert align.shared_cuts(ours, theirs, np.array(first)).tolist() == np.flatnonzero(np.isin(ours, theirs)).tolist()


def test_empty_table(spark):
    assert align.alignment_report(spark.createDataFrame([], SCHEMA), *PATHS).count() == 0
