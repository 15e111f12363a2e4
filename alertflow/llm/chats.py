"""Conversations as training windows with a loss mask.

A window is text in this template::

    <s>[INST]role[/INST]text</s>[INST]role[/INST]text</s>...

Control strings that occur inside a role or text get a backslash after their
bracket, which reading removes again. Windows hold whole turns only. Running sums
of turn tokens decide where a window ends: it takes turns while they fit the token
budget together with the conversation's system turn and a limited stretch of
earlier turns, which are repeated so that the first new turn has context. The
loss mask covers the text of assistant turns, each in the one window where it is
new. A turn that alone exceeds the budget gets a window of its own.

Turns stream through a task in order, one window in memory at a time, so a very
long conversation needs no more memory than a short one.

Results for unusual input: null roles and texts count as empty; rows with equal
turn numbers are ordered by role and text, null turns come first; repeated rows
stay repeated turns; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from alertflow.llm.tokens import TokenizerFile

_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)

WINDOWS = ("window int, first_turn long, text string, new_from int, "
           "loss array<struct<begin: int, end: int>>")
_OUTPUT_ROWS = 500


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class _Conversation:
    """Cuts one conversation's turns into windows as they arrive."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: tuple | None = None
        self.kept: list[tuple] = []  # earlier turns that may be repeated, then this window's turns
        self.sums = [0]  # running token sums of kept
        self.new = 0  # where this window's turns begin in kept
        self.window = self.seen = 0

    def add(self, role: str, text: str, tokens: int) -> dict | None:
        """Take the next turn; returns a window if it had to be closed first."""
        closed = None
        fixed = self.system[2] if self.system and self.window else 0
        if len(self.kept) > self.new and fixed + self.sums[-1] + tokens > self.budget:
            closed = self.close()
            room = self.budget - tokens - (self.system[2] if self.system else 0)
            self._repeat(min(self.history, room))
        if not self.seen and role == "system":
            self.system = (role, text, tokens)
        self.kept.append((role, text, tokens))
        self.sums.append(self.sums[-1] + tokens)
        self.seen += 1
        return closed

    def _repeat(self, room: int) -> None:
        """Keep the last turns that fit, without the system turn, which every window has."""
        first = bisect_left(self.sums, self.sums[-1] - max(0, room)) if room > 0 else len(self.kept)
        if self.window == 1 and self.system:
            first = max(first, 1)
        self.kept = self.kept[first:]
        self.sums = [s - self.sums[first] for s in self.sums[first:]]
        self.new = len(self.kept)

    def close(self) -> dict:
        system = [self.system] if self.system and self.window else []
        parts, loss, length = ["<s>"], [], 3
        new_from = length
        for i, (role, text, _) in enumerate(system + self.kept):
            if i == len(system) + self.new:
                new_from = length
            head, body = f"[INST]{escape(role)}[/INST]", escape(text)
            if i >= len(system) + self.new and role == "assistant":
                loss.append({"begin": length + len(head), "end": length + len(head) + len(body)})
            parts += [head, body, "</s>"]
            length += len(head) + len(body) + 4
        row = {"window": self.window, "first_turn": self.seen - len(self.kept) + self.new, "text": "".join(parts),
               "new_from": new_from, "loss": loss}
        self.window += 1
        return row


def chat_windows(turns: DataFrame, tokenizer: TokenizerFile, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of all conversations; needs conv_id, turn, role and text.

    ``new_from`` is the character where turns begin that no earlier window has;
    ``loss`` holds the character spans to learn from.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        schema = pa.schema([("conv_id", id_type := pa.int64() if kind == "bigint" else pa.string()), ("window", pa.int32()), ("first_turn", pa.int64()),
                            ("text", pa.string()), ("new_from", pa.int32()),
                            ("loss", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])
        rows, current, state = [], None, None
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            roles = batch.column("role").fill_null("").to_pylist()
            ids = batch.column("conv_id").cast(id_type).to_pylist()
            for conv_id, role, text, tokens in zip(ids, roles, texts, map(len, encode(texts))):
                if state is None or conv_id != current:
                    if state:
                        rows.append({"conv_id": current, **state.close()})
                    current, state = conv_id, _Conversation(budget, history)
                if closed := state.add(role, text, tokens):
                    rows.append({"conv_id": current, **closed})
                if len(rows) >= _OUTPUT_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows = []
        if state:
            rows.append({"conv_id": current, **state.close()})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(cut, f"conv_id {kind if kind == 'bigint' else 'string'}, {WINDOWS}")


def read_turns(text: str, begin: int = 0) -> list[tuple[str, str]]:
    """Role and text of each turn of a window, from character ``begin`` on."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text, begin)]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows: turns, learned text and size, per conversation."""
    kind = windows.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        rows, current = [], None

        def finished():
            return {"conv_id": current[0], "n_turns": current[1], "turns_sha256": current[2].hexdigest(),
                    "loss_chars": current[3], "loss_sha256": current[4].hexdigest(), "formatted_chars": current[5]}

        schema = pa.schema([(n, pa.string() if "sha" in n or n == "conv_id" and kind != "bigint" else pa.int64()) for n in names])
        for batch in batches:
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current[0]:
                    if current:
                        rows.append(finished())
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"], row["new_from"]):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    text = unescape(row["text"][span["begin"]:span["end"]])
                    current[3] += len(text)
                    current[4].update(text.encode())
                current[5] += len(row["text"])
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows = []
        yield pa.RecordBatch.from_pylist([finished()] if current else [], schema=schema)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
