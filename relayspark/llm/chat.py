"""Render conversations for chat training so that they can be read back exactly.

Every turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. A deterministic parser reads the result back. Where it does not
return the source, the text holds a control string or looks like an escaped
one, so it is escaped and checked again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayspark.llm.text import spare_name

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat models read as control tokens; none may stand bare inside a text.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
BARE = re.compile("|".join(map(re.escape, CONTROL)))
#: A control string with any number of backslashes after its first character.
MARKED = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash after the first character of each control string."""
    return MARKED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return MARKED.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def parse(rendered: str) -> list[tuple[str, str]] | None:
    """The turns of a rendered text, or None if it does not follow the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        turn = TURN.match(rendered, at)
        if not turn or BARE.search(turn[1]) or BARE.search(turn[2]):
            return None
        turns.append((unescape(turn[1]).replace("\\n", "\n").replace("\\b", "\\"), unescape(turn[2])))
        at = turn.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn, and where its text begins and ends."""
    head, body = role, text
    while parse(rendered := f"{START}{head}\n{body}{END}\n") != [(role, text)]:
        if (head, body) != (role, text):
            raise ValueError("a turn cannot be read back")
        head, body = escape(role.replace("\\", "\\b").replace("\n", "\\n")), escape(text)
    begin = len(START) + len(head) + 1
    return rendered, begin, begin + len(body)


def format_turns(turns: DataFrame, role: str = "role", text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """``turns`` with ``formatted, loss_start, loss_end``.

    The formatted turns of a conversation, joined in order, are its training
    text. The loss covers code points ``loss_start`` to ``loss_end`` of each
    turn: the text of the role to learn from, and nothing of other turns. Null
    roles and texts count as empty.
    """

    @F.pandas_udf("formatted string, loss_start long, loss_end long")
    def of(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for name, value in zip(roles, texts):
            rendered, begin, end = render(name or "", value or "")
            rows.append((rendered, begin, end if name == learn_from else begin))
        return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end"])

    rendered_turn = spare_name(turns, "rendered")
    return turns.withColumn(rendered_turn, of(role, text)).select(
        *[c for c in turns.columns if c not in ("formatted", "loss_start", "loss_end")], f"{rendered_turn}.*")


def digest_conversations(formatted: DataFrame, conv_id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Read formatted conversations back and digest what they say.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``,
    one row per conversation. Turns are ordered by number, equal numbers by
    their formatted text. A digest needs all turns in order, so a conversation
    is read by one task, but as a stream: no task holds more than a batch.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None

        def row() -> pd.DataFrame:
            n, said, chars, learned, length = state
            return pd.DataFrame({"conv_id": [now[0]], "n_turns": n, "turns_sha256": said.hexdigest(), "loss_chars": chars,
                                 "loss_sha256": learned.hexdigest(), "formatted_chars": length})

        for batch in batches:
            for conv, rendered, begin, end in zip(batch["conv_id"], batch["formatted"], batch["loss_start"], batch["loss_end"]):
                if now != (conv,):
                    if now:
                        yield row()
                    now, state = (conv,), [0, sha256(), 0, sha256(), 0]
                for role, text in parse(rendered):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(rendered[begin:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(rendered)
        if now:
            yield row()

    rows = formatted.select(F.col(conv_id).cast("string").alias("conv_id"), F.col(turn).alias("turn"), "formatted",
                            "loss_start", "loss_end")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInPandas(digest, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")
            .withColumn("conv_id", F.col("conv_id").cast(formatted.schema[conv_id].dataType)))
