"""Render conversations for training, with a loss mask over the assistant's words.

A conversation is rendered whole and encoded once.  The bytes that each token stands for
give its offset in the rendered text.  The assistant's turns are spans of that text; a
binary search over the offsets finds the tokens inside each span.  The tokenizer's
end-of-text string marks every turn.  It is always a token of its own, so no token
reaches across the edge of a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.tokens import byte_tokenizer, id_lists

MARK = "<|endoftext|>"
SCHEMA = "conv_id bigint, text string, ids array<int>, loss_from array<int>, loss_to array<int>"


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], loss_role: str) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns and the spans, in UTF-8 bytes, of the turns that ``loss_role`` speaks."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{MARK}{escape(role)}{MARK}", escape(text)
        start = at + len(head.encode())
        at = start + len(body.encode())
        if role == loss_role:
            spans.append((start, at))
        parts += [head, body]
    return "".join([*parts, MARK]), spans


def tokens_within(edges: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """For each span the range of tokens that lie inside it.

    Token ``k`` reaches from ``edges[k]`` to ``edges[k + 1]``; edges and spans are in rising order.
    """
    first = np.searchsorted(edges[:-1], [a for a, _ in spans], "left")
    last = np.searchsorted(edges[1:], [b for _, b in spans], "right")
    return first, np.maximum(first, last)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return id_lists([np.asarray(x, "<i4").tobytes() for x in arrays])


def format_conversations(turns: DataFrame, tokenizer: str, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: its rendered text, its ids and the token ranges under the loss.

    ``turns`` has ``conv_id, turn, role, text``; more columns are left out.  Turns are
    ordered by ``turn`` (NULL first), then role and text; repeated rows are repeated
    turns.  A NULL role or text is empty; turns with a NULL ``conv_id`` are one
    conversation.  ``tokenizer`` is a rank file of a byte-level vocabulary, see
    :func:`~cabwise.llm.tokens.byte_tokenizer`.  A conversation is one training example,
    so its turns meet in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", "turns.role", "turns.text")

    def formatted(batches):
        encode = byte_tokenizer(tokenizer, MARK)
        for batch in batches:
            texts, ids, first, last = [], [], [], []
            for k in range(batch.num_rows):
                text, spans = render(list(zip(batch["role"][k].as_py(), batch["text"][k].as_py())), loss_role)
                found, edges = encode(text)
                texts.append(text)
                ids.append(found)
                for out, at in zip((first, last), tokens_within(edges, spans)):
                    out.append(at)
            yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], "text": pa.array(texts, pa.string()), "ids": _lists(ids), "loss_from": _lists(first), "loss_to": _lists(last)})

    return whole.mapInArrow(formatted, SCHEMA)


def read_turns(ids: list[int], decode: Callable[[list[int]], str]) -> list[tuple[str, str]]:
    """The (role, text) turns that the ids of one conversation stand for."""
    parts = decode(ids).split(MARK)[1:-1]
    return [(unescape(role), unescape(text)) for role, text in zip(parts[::2], parts[1::2])]


def read_loss_texts(ids: list[int], loss_from: list[int], loss_to: list[int], decode: Callable[[list[int]], str]) -> list[str]:
    """The text of each token range under the loss."""
    return [unescape(decode(ids[a:b])) for a, b in zip(loss_from, loss_to)]


def summarize(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read conversations back from their ids and sum up what they say and what is trained on."""

    def read(batches):
        decode = byte_tokenizer(tokenizer, MARK).decode
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                ids, first, last = (batch[c][k].values.to_pylist() for c in ("ids", "loss_from", "loss_to"))
                turns, loss = read_turns(ids, decode), "".join(read_loss_texts(ids, first, last, decode))
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(ids), sum(last) - sum(first)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "n_tokens", "loss_tokens"]
            columns = dict(zip(names, zip(*rows))) if rows else {name: [] for name in names}
            yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], "formatted_chars": batch["formatted_chars"]} | columns, schema=arrow)

    long, text = pa.int64(), pa.string()
    arrow = pa.schema([("conv_id", long), ("n_turns", long), ("turns_sha256", text), ("loss_chars", long), ("loss_sha256", text), ("formatted_chars", long), ("n_tokens", long), ("loss_tokens", long)])
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, n_tokens bigint, loss_tokens bigint"
    sized = formatted.select("conv_id", "ids", "loss_from", "loss_to", F.length("text").cast("bigint").alias("formatted_chars"))
    return sized.mapInArrow(read, schema)
