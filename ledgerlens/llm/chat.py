"""Chat training data as packed prefix trees.

Conversations that begin with the same turns share them: a pack is a token
sequence that lists the tree of its conversations depth first, so each shared
turn stands there once. Every token has the position it has in its conversation,
and every segment (one turn) the intervals of its ancestors, which with itself
are all it may attend to. Only what assistants say counts for the loss.

Conversations are sorted by their turns across the cluster and packed in that
order, so a task holds one pack and one path of the tree, and a first turn or a
whole conversation that very many share is spread over many packs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import BytePairs
from ledgerlens.sources.storage import materialise

START, END = "<|im_start|>", "<|im_end|>\n"
PACK_TOKENS = 32_768  # a pack is closed when it has so many; a longer conversation has a pack of its own
READ_TOKENS = 32 * PACK_TOKENS  # or when its conversations have so many, shared turns counted in each
ROW_GROUP_BYTES = 8 << 20  # some sixty packs, which a reader decodes together
TRAINED_ROLE = "assistant"
# Strings that chat templates use as marks; inside a text a backslash breaks them up.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_control = re.compile("|".join(map(re.escape, CONTROL)))
_turn = re.compile(r"<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*?)<\|im_end\|>\n", re.S)

PACK = (
    "token_ids array<int>, position_ids array<int>, loss array<boolean>, "
    "segments array<struct<start:int,end:int,ancestors:array<struct<start:int,end:int>>>>, "
    "conversations array<struct<conv_id:long,segment:int>>"
)
READ = "conv_id long, roles array<string>, texts array<string>, trained string, formatted_chars long"


def escape(text: str | None) -> str:
    """The text with its backslashes doubled and a backslash inside every control string."""
    return _control.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", (text or "").replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def _head(role: str | None) -> str:
    return START + escape(role).replace("\n", "\\\n") + "\n"


class _Pack:
    """A pack in the making: its tokens and the path of segments to the last conversation's end."""

    def __init__(self) -> None:
        self.tokens, self.positions, self.loss, self.segments, self.ends = [], [], [], [], []
        self.size, self.read, self.path = 0, 0, []

    @property
    def full(self) -> bool:
        return self.size >= PACK_TOKENS or self.read >= READ_TOKENS

    def add(self, conv_id: int | None, turns: list[tuple], ids: dict[str, np.ndarray]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parts = ids[_head(role)], ids[escape(text)], ids[END]
            size = sum(map(len, parts))
            ancestors, position = [], 0
            if self.path:
                _, parent, start, end, position = self.path[-1]
                ancestors = list(self.segments[parent]["ancestors"])
                if ancestors and ancestors[-1]["end"] == start:  # a first child follows its parent directly
                    start = ancestors.pop()["start"]
                ancestors.append({"start": start, "end": end})
            self.tokens += parts
            self.positions.append(np.arange(position, position + size, dtype=np.int32))
            self.loss += [np.full(len(part), i == 1 and role == TRAINED_ROLE) for i, part in enumerate(parts)]
            self.segments.append({"start": self.size, "end": self.size + size, "ancestors": ancestors})
            self.path.append(((role, text), len(self.segments) - 1, self.size, self.size + size, position + size))
            self.size += size
        self.read += self.path[-1][4] if self.path else 0
        self.ends.append({"conv_id": conv_id, "segment": self.path[-1][1] if self.path else None})

    def row(self) -> dict:
        joined = lambda arrays, kind: np.concatenate([*arrays, np.empty(0, kind)]).astype(kind)
        return {
            "token_ids": joined(self.tokens, np.int32), "position_ids": joined(self.positions, np.int32), "loss": joined(self.loss, bool),
            "segments": self.segments, "conversations": self.ends,
        }


def pack_conversations(conversations: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Packs of all conversations, given as rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are ordered by ``turn`` (nulls first), then role and text; repeated rows
    are turns of their own. Null roles and texts are empty. Rows without a
    ``conv_id`` form one conversation. Other columns are ignored. A conversation's
    turns must fit a task, since they are one training example.
    """
    whole = (
        conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select(
            "conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"),
            F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"),
        )
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs: BytePairs = vocabulary.value
        current = _Pack()
        for batch in batches:
            for lo in range(0, len(batch), 500):
                rows = batch.iloc[lo : lo + 500]
                turns = [list(zip(roles, texts)) for roles, texts in zip(rows["roles"], rows["texts"])]
                parts = sorted({END, *(part for own in turns for role, text in own for part in (_head(role), escape(text)))})
                ids = dict(zip(parts, pairs.encode(parts)))
                for conv_id, own in zip(rows["conv_id"], turns):
                    if current.full:
                        yield pd.DataFrame([current.row()])
                        current = _Pack()
                    current.add(None if pd.isna(conv_id) else int(conv_id), own, ids)
        if current.ends:
            yield pd.DataFrame([current.row()])

    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").drop("path")
    return ordered.mapInPandas(pack, PACK)


def read_conversations(packs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The conversations that packs hold, each read along its path through the tree.

    Returns their roles and texts, ``trained``, all text that counts for the loss,
    and ``formatted_chars``, their length with the template's marks.
    """
    names = ["conv_id", "roles", "texts", "trained", "formatted_chars"]
    kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: BytePairs = vocabulary.value
        for batch in batches:
            for token_ids, trained_ids, tree, ends in zip(*batch.columns):  # one pack at a time
                tokens, loss = token_ids.values.to_numpy(), trained_ids.values.to_numpy(zero_copy_only=False)
                segments, found = tree.as_py(), []
                for conversation in ends.as_py():
                    segment = segments[conversation["segment"]]
                    spans = [(a["start"], a["end"]) for a in segment["ancestors"]] + [(segment["start"], segment["end"])]
                    at = np.concatenate([np.arange(a, b) for a, b in spans])
                    formatted = pairs.decode(tokens[at]).decode()
                    turns = [(unescape(role), unescape(text)) for role, text in _turn.findall(formatted)]
                    trained = unescape(pairs.decode(tokens[at[loss[at]]]).decode())
                    found.append((conversation["conv_id"], [r for r, _ in turns], [t for _, t in turns], trained, len(formatted)))
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found), kinds)], names)

    return packs.select("token_ids", "loss", "segments", "conversations").mapInArrow(read, READ)


def conversation_digests(conversations: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Packs conversations, writes the packs, reads them back and sums up what each conversation says."""
    packs = materialise(pack_conversations(conversations, vocabulary), "chat_packs", row_group_bytes=ROW_GROUP_BYTES)
    line = F.concat_ws("", F.transform(F.arrays_zip("roles", "texts"), lambda t: F.concat(t["roles"], F.lit("\n"), t["texts"], F.lit("\n"))))
    return read_conversations(packs, vocabulary).select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(line.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
