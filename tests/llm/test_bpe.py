import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tickwise.llm import bpe
from tickwise.llm.words import WHITE_SPACE, split_words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "   ", "\n\n x  y\t\t", "'re 're'll don't", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "e" * 500,
       "the" * 700, "日本語" * 300, "\U0001f600" * 50, "0123456789" * 40, " " * 300 + "x", "a  b\x1c c", "\x00 \x01"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def invented():
    pick = random.Random(3)
    return ["".join(pick.choice("abcdethn ing'srl\n é漢<|>0.,-") for _ in range(pick.randint(1, 400))) for _ in range(300)]


@pytest.mark.parametrize("settings", [{}, {"chunk_chars": 7, "short_bytes": 4}])
def test_ids_equal_the_library(library, settings):
    coder = bpe.Transducer(VOCABULARY, **settings)
    for text in ODD + invented():
        assert list(coder.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_any_ids_decode_as_the_library_does(library):
    coder, pick = bpe.Transducer(VOCABULARY), random.Random(4)
    for _ in range(300):
        ids = [pick.randrange(50257) for _ in range(40)]
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_long_runs_are_emitted_before_they_end():
    coder = bpe.Transducer(VOCABULARY)
    data = "".join(random.Random(5).choice("thean") for _ in range(20_000)).encode()
    tokens = coder._long(data)
    next(tokens)
    assert b"".join(coder.bytes[t] for t in coder._long(data)) == data


def test_splitting_words_frees_what_the_encoder_kept():
    bpe.transducer(VOCABULARY).encode("some words to keep")
    assert [w.rows for w in split_words(pa.array(["other work"]), WHITE_SPACE)] == [1]
    assert bpe.transducer.cache_info().currsize == 0


def test_round_trip_of_a_table(spark):
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n_tokens", T.StringType())])
    rows = [(1, None, "kept out"), (2, "", None), (2, "twice"), (2, "twice"), (None, "no id", ""), *((i + 10, t, "") for i, t in enumerate(ODD))]
    docs = spark.createDataFrame([(*r, None)[:3] for r in rows], schema)
    out = bpe.decode_texts(bpe.encode_texts(docs, VOCABULARY), VOCABULARY).collect()
    assert len(out) == len(rows) and all(r.decoded == (r.text or "") for r in out)
    assert bpe.token_round_trip(docs, VOCABULARY).count() == len(rows)
    assert bpe.token_round_trip(docs.limit(0), VOCABULARY).count() == 0
