"""Formatting conversations for training, with a loss mask aligned by offsets.

A whole conversation is rendered and encoded once. The tokenizer tells the
characters of each token; the spans of the assistant's texts are looked up among
them by binary search, which gives the tokens that count for the loss.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn is TURN role TEXT text END. The three are single tokens, so no token reaches over a text's edge.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
# What follows the first character of strings that chat templates, this one and common others, use for control.
_CONTROL = r"(?=\||s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\])"
_ESCAPE, _UNESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string, so that none is left."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation, and start and end of each text to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def load_tokenizer(tokenizer_json: str):
    """The tokenizer with the template's marks as special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``; default: the byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def format_conversations(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """``conv_id, formatted, ids, loss_mask`` of every conversation.

    Rows of a conversation are put in order of turn (null first), then role and
    text, so ties and repeated rows have a fixed order; each row is a turn. Null
    roles and texts count as empty. Rows without conv_id form one conversation.
    An empty table gives no rows; other columns are not used.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in part.column("turns").to_pylist()]
                ids, masks = [], []
                for text, spans in rendered:
                    encoded = tokenizer.encode(text, add_special_tokens=False)
                    offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
                    first, last = np.searchsorted(offsets[:, 1], spans[:, 0], "right"), np.searchsorted(offsets[:, 0], spans[:, 1], "left")
                    mask = np.zeros(len(offsets), bool)
                    for a, b in zip(first, last):
                        mask[a:b] = True
                    ids.append(encoded.ids), masks.append(mask)
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([t for t, _ in rendered]), pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "ids", "loss_mask"],
                )

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(encode, f"conv_id {id_type}, formatted string, ids array<int>, loss_mask array<boolean>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [tuple(unescape(x) for x in turn.removesuffix(END).split(TEXT)) for turn in formatted.split(TURN)[1:]]


def read_learned(tokenizer, ids: np.ndarray, mask: np.ndarray) -> str:
    """The text under the loss mask, decoded run by run."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))).reshape(-1, 2)
    return "".join(unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in edges)


def describe_formatted(formatted: DataFrame, tokenizer_json: str) -> DataFrame:
    """Read formatted conversations back and digest what they hold.

    Per conversation: number of turns, SHA-256 of role, newline, text, newline of each turn, length
    and SHA-256 of the text under the loss mask, and length of the formatted text, in code points.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, ids, mask in zip(*(batch.column(c) for c in ("formatted", "ids", "loss_mask"))):
                turns, text = read_turns(text.as_py()), text.as_py()
                learned = read_learned(tokenizer, ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)))
            columns = [pa.array(c) for c in zip(*rows)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), *columns], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                )

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(describe, schema)
