"""Format conversations for training and mark what the model should learn to say.

A conversation is rendered as one text, each turn between control strings:

    <|im_start|>role<|im_sep|>text<|im_end|>

It is encoded once, as a whole, with the place of each token. The tokens to learn
are those of assistant texts: both the spans of turns and those of tokens are
sorted, so the tokens of a turn are found by binary search. The control strings
are tokens of their own, so no token reaches over the edge of a turn's text.

Roles and texts may contain control strings. A backslash is put between ``<`` and
``|`` wherever only backslashes, or nothing, stand between them; taking one away
gives the original back.

A conversation is one training text and is handled as a unit: rows are sorted by
conversation and turn and read one conversation at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNT_ROLE = "assistant"

_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)

FORMATTED = "conv_id long, text string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@lru_cache(maxsize=2)
def chat_tokenizer(vocabulary: str) -> Tokenizer:
    """The vocabulary with the control strings as further tokens, reporting the full place of every token."""
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(s, normalized=False, special=True) for s in (START, SEPARATOR, END)])
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The whole conversation, and start and end of every text that is to be learnt."""
    parts, at, spans = [], 0, []
    for role, text in turns:
        head, body = START + escape(role) + SEPARATOR, escape(text)
        if role == LEARNT_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, dtype=np.int64).reshape(-1, 2)


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in a span; tokens and spans are sorted, and spans do not overlap."""
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, np.searchsorted(ends, spans[:, 0], side="right"), 1)
    np.add.at(change, np.searchsorted(starts, spans[:, 1], side="left"), -1)
    return np.cumsum(change[:-1]) > 0


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns)))


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conversation: its rendered text, tokens, their places and the loss mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    come in order of ``turn`` (null first; equal ones by role and text), repeated
    rows stay repeated turns, and a null role or text is empty. Rows without a
    conv_id form one conversation. Places are in code points, end exclusive.
    """
    kept = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(vocabulary)
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            text, spans = render([(role, said) for _, _, role, said in rows])
            encoded = tokenizer.encode(text, add_special_tokens=False)
            places = np.array(encoded.offsets, dtype=np.int32).reshape(-1, 2)
            mask = loss_mask(places[:, 0], places[:, 1], spans)
            yield pa.RecordBatch.from_arrays([
                pa.array([conv_id], pa.int64()), pa.array([text], pa.string()), pa.array([encoded.ids], pa.list_(pa.int32())),
                pa.array([places[:, 0]], pa.list_(pa.int32())), pa.array([places[:, 1]], pa.list_(pa.int32())), pa.array([mask], pa.list_(pa.bool_())),
            ], ["conv_id", "text", "token_ids", "token_starts", "token_ends", "loss_mask"])

    return kept.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def learnt_text(text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """All text under the loss mask. Tokens that share a character cover it once."""
    starts, ends = starts[mask], ends[mask]
    if not len(starts):
        return ""
    reach = np.maximum.accumulate(ends)
    first = np.concatenate([[True], starts[1:] > reach[:-1]])  # where a run of tokens without a gap begins
    last = np.concatenate([np.flatnonzero(first)[1:] - 1, [len(starts) - 1]])
    return "".join(unescape(text[a:b]) for a, b in zip(starts[first], reach[last]))


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: turns, a digest of them, and length and digest of the text to learn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                conv_id, text = batch["conv_id"][i].as_py(), batch["text"][i].as_py()
                starts, ends, mask = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("token_starts", "token_ends", "loss_mask"))
                turns, learnt = read_turns(text), learnt_text(text, starts, ends, mask)
                out.append((conv_id, len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(learnt), digest(learnt), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)], names)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
