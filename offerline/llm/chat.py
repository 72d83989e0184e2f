"""Conversations as prefix trees of formatted turns.

Conversations are put in order of their turns, so those that share initial
turns stand together, and written as packs of about ``PACK_TOKENS`` tokens. In
a pack every distinct run of initial turns is one path of a tree, and each
turn's tokens appear once, depth first. A node carries the position of its
first token along its own path and the intervals of its ancestors' tokens,
which is what attention may see besides the node itself. A tree larger than a
pack continues in the next one, which repeats the shared turns once, so even a
first turn that most conversations share is spread over many packs and tasks.

Turns are marked as ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and
texts every ``<``, backslashes and ``|`` get one more backslash, which keeps
control strings out and is undone exactly; line breaks in roles are escaped too.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerline.llm.tokens import token_ids

PACK_TOKENS = 8192
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
NODE = (
    "struct<parent:int,start:int,text_start:int,text_end:int,end:int,position:int,"
    "trained:boolean,ancestors:array<struct<start:int,end:int>>>"
)
PACK_SCHEMA = f"ids array<int>, nodes array<{NODE}>, leaves array<struct<conv_id:bigint,node:int>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Pack:
    """A tree under construction."""

    def __init__(self, encode):
        self.encode = encode
        self.ids: list[bytes] = []
        self.size = 0
        self.nodes: list[dict] = []
        self.leaves: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parent = self.path[-1][1] if self.path else -1
            above = self.nodes[parent] if self.path else None
            parts = [self.encode(x) for x in (f"{OPEN}{escape_role(role)}\n", escape(text), f"{CLOSE}\n")]
            marks = (self.size + np.cumsum([0, *(len(p) // 4 for p in parts)])).tolist()
            self.ids += parts
            self.size = marks[3]
            self.nodes.append({
                "parent": parent, "start": marks[0], "text_start": marks[1], "text_end": marks[2], "end": marks[3],
                "position": above["position"] + above["end"] - above["start"] if above else 0,
                "trained": role == "assistant",
                "ancestors": above["ancestors"] + [{"start": above["start"], "end": above["end"]}] if above else [],
            })
            self.path.append(((role, text), len(self.nodes) - 1))
        self.leaves.append({"conv_id": conv, "node": self.path[-1][1] if self.path else -1})

    def row(self) -> dict:
        return {"ids": np.frombuffer(b"".join(self.ids), "<u4").astype(np.int32), "nodes": self.nodes, "leaves": self.leaves}


def format_conversations(turns: DataFrame, tokenizer_path: str, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Packs of prefix trees from rows of (conv_id, turn, role, text).

    Rows follow ``turn``, ties by role and text, and repeated rows stay. Null
    roles and texts count as empty; rows of a null conv_id are one conversation.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    whole = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("turn").alias("turn"), text("role").alias("role"), text("text").alias("text")))).alias("turns")
    )
    # Neighbours in this order share initial turns; the id spreads equal conversations.
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = whole.select("conv_id", "turns", path.alias("path")).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_ids(tokenizer_path).encode
        pack = Pack(encode)
        for frame in frames:
            for conv, said in zip(frame["conv_id"], frame["turns"]):
                pack.add(None if pd.isna(conv) else int(conv), [(t["role"], t["text"]) for t in said])
                if pack.size + len(pack.leaves) >= pack_tokens:
                    yield pd.DataFrame([pack.row()])
                    pack = Pack(encode)
        if pack.leaves:
            yield pd.DataFrame([pack.row()])

    return ordered.select("conv_id", "turns").mapInPandas(build, PACK_SCHEMA)


def read_back(packs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Recover every conversation from its pack alone: (conv_id, turns, trained
    text, length of the formatted text), as digests."""
    turn = re.compile(re.escape(OPEN) + r"(.*?)\n(.*?)" + re.escape(CLOSE) + "\n", re.DOTALL)

    def recover(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = Tokenizer.from_file(tokenizer_path).decode
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        for frame in frames:
            rows = []
            for ids, nodes, leaves in zip(frame["ids"], frame["nodes"], frame["leaves"]):
                text = lambda a, b: decode(ids[a:b], skip_special_tokens=False)
                piece = [text(n["start"], n["end"]) for n in nodes]
                taught = [unescape(text(n["text_start"], n["text_end"])) if n["trained"] else "" for n in nodes]
                at = {n["start"]: i for i, n in enumerate(nodes)}
                known: dict[int, tuple] = {-1: (0, digest(""), 0, digest(""), 0)}
                for leaf in leaves:
                    node = leaf["node"]
                    if node not in known:
                        path = [at[a["start"]] for a in nodes[node]["ancestors"]] + [node]
                        whole = "".join(piece[i] for i in path)
                        said = [(unescape_role(r), unescape(t)) for r, t in turn.findall(whole)]
                        loss = "".join(taught[i] for i in path)
                        known[node] = (
                            len(said), digest("".join(f"{r}\n{t}\n" for r, t in said)), len(loss), digest(loss), len(whole),
                        )
                    rows.append((leaf["conv_id"], *known[node]))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return packs.mapInPandas(
        recover, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def conversation_digests(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Format conversations, and report what can be read back from the packs.

    The tokenizer defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_back(format_conversations(turns, path), path)
