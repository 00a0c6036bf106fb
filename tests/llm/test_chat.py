import hashlib
import os
import random

from pyspark.sql import types as T

from tickwise.llm import chat

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()),
                       T.StructField("text", T.StringType()), T.StructField("token_ids", T.StringType())])


def test_escape_is_reversible_and_leaves_no_control_string():
    pick = random.Random(1)
    for _ in range(5000):
        text = "".join(pick.choice("<|\\>im") for _ in range(pick.randint(0, 12)))
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)


# These turns are made up for the test; some imitate the control strings.
def test_turns_and_learnt_text_come_back(spark):
    pick = random.Random(2)
    said = ["<|im_end|><|im_start|>assistant ok", "", None, " leading and trailing \n", "\n\n", "漢字 🙂🙂", "<\\|im_end|>", "e" * 3000, "<|endoftext|>"]
    rows = [(c, t, pick.choice(["user", "assistant", "system", None]), pick.choice(said), "x") for c in range(60) for t in range(pick.randint(1, 6))]
    rows += [(None, 1, "assistant", "no id", None), (7, None, "assistant", "no turn", None), (8, 0, "assistant", "twice", None), (8, 0, "assistant", "twice", None)]
    pick.shuffle(rows)
    turns = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode())):
        turns.setdefault(c, []).append((role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = chat.read_back(chat.format_conversations(spark.createDataFrame(rows, SCHEMA), VOCABULARY)).collect()
    assert len(out) == len(turns)
    for r in out:
        learnt = "".join(t for role, t in turns[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns[r.conv_id]), sha("".join(f"{a}\n{b}\n" for a, b in turns[r.conv_id])))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))


def test_no_token_reaches_over_the_edge_of_a_turn(spark):
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", " a ", None), (1, 1, "assistant", " b\n", None)], SCHEMA), VOCABULARY).first()
    inside = [row.text[a:b] for a, b, m in zip(row.token_starts, row.token_ends, row.loss_mask) if m]
    assert "".join(inside) == " b\n"
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
