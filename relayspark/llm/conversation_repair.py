"""Repair the turn order of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Each turn can be kept (K), given another role (R) or
deleted (D), and empty turns can be inserted (I).

A turn's role and fault make a symbol, and a matrix of costs says what it takes
to get from one state of the conversation to another across it. The matrix of
two neighbours is the min-plus product of theirs. Re-Pair replaces frequent
pairs of symbols by rules, so a matrix that many conversations need is computed
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relayspark.llm.text import row_key
from relayspark.session import Scratch

WHITE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Role initials of whole turns, the same of truncated ones, and turns that must go.
SYMBOLS = "suaoSUAOd"
#: States: nothing said yet, system spoke, user spoke, assistant spoke; and what follows an inserted turn.
STATES, INSERTED = range(4), (2, 2, 3, 2)
#: Turns to insert after the last one; the first and last state are sound as they are.
CLOSING = (0, 2, 1, 0)

# An audit is a rope: None, one letter, or (length, left, right). Ropes share their parts.
Rope = None | str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def _join(left: Rope, right: Rope) -> Rope:
    if left is None or right is None:
        return right if left is None else left
    return _length(left) + _length(right), left, right


def _length(rope: Rope) -> int:
    return 0 if rope is None else 1 if isinstance(rope, str) else rope[0]


def _before(a: Rope, b: Rope) -> bool:
    """Whether ``a`` reads as less than ``b``; parts that both share are passed over unread."""
    left, right = [a] if a else [], [b] if b else []
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            return x < y
        if _length(x) >= _length(y):
            left += [x[2], x[1]]
            right.append(y)
        else:
            left.append(x)
            right += [y[2], y[1]]
    return not left and bool(right)


def read(rope: Rope) -> str:
    letters, rest = [], [rope] if rope else []
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            rest += [part[2], part[1]]
    return "".join(letters)


def _better(entry: tuple[int, Rope], best: tuple[int, Rope] | None) -> bool:
    return best is None or entry[0] < best[0] or entry[0] == best[0] and _before(entry[1], best[1])


def turn_matrix(symbol: str) -> Matrix:
    """The cheapest edits of one turn between any two states, with insertions before it.

    As insertions stand before a turn, the audits of the same turns never begin
    with one another, so the least whole audit is made of least parts.
    """
    matrix: Matrix = [[None] * 4 for _ in STATES]
    for state in STATES:
        at, cost, audit = state, 0, None
        for _ in range(3):
            moves = [(at, DELETE, "D")]
            if symbol != "d":
                late = TRUNCATED * symbol.isupper()
                moves.append((INSERTED[at], RELABEL + late, "R"))
                if symbol.lower() == "s" and at == 0:
                    moves.append((1, late, "K"))
                if symbol.lower() == "ua"[INSERTED[at] - 2]:
                    moves.append((INSERTED[at], late, "K"))
            for to, extra, letter in moves:
                entry = cost + extra, _join(audit, letter)
                if _better(entry, matrix[state][to]):
                    matrix[state][to] = entry
            at, cost, audit = INSERTED[at], cost + INSERT, _join(audit, "I")
    return matrix


def times(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product: the cheapest way through both, and of equals the one whose audit reads least."""
    out: Matrix = []
    for row in a:
        best: list[tuple[int, Rope] | None] = [None] * 4
        for middle, first in enumerate(row):
            for to, second in enumerate(b[middle]) if first else ():
                if second and (best[to] is None or first[0] + second[0] <= best[to][0]):
                    entry = first[0] + second[0], _join(first[1], second[1])
                    if _better(entry, best[to]):
                        best[to] = entry
        out.append(best)
    return out


def compress(sequences: list[str]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: rules for frequent pairs of symbols, and the sequences written with them.

    Symbols are numbered as in ``SYMBOLS``, rules after them. Pairs that would
    shorten the whole by less than a thousandth stay as they are.
    """
    data = np.array([SYMBOLS.find(c) for s in sequences for c in s + " "], dtype=np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        pairs = np.where((data[:-1] >= 0) & (data[1:] >= 0), data[:-1] << 32 | data[1:], -1)
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(counts) or counts.max() < max(2, len(data) // 1000):
            break
        pair = found[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        if pair >> 32 == pair & 0xFFFFFFFF:  # in a run of equal symbols, every other place begins a pair
            start = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), at, 0))
            at = at[(at - start) % 2 == 0]
        data[at] = len(SYMBOLS) + len(rules)
        data = np.delete(data, at + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    return rules, [part[part >= 0] for part in np.split(data, np.flatnonzero(data < 0) + 1)[:-1]]


def cheapest_edits(sequences: list[str]) -> dict[str, tuple[int, str]]:
    """Cost and audit of each distinct sequence of symbols."""
    distinct = sorted(set(sequences))
    rules, written = compress(distinct)
    matrices = [turn_matrix(s) for s in SYMBOLS]
    for left, right in rules:
        matrices.append(times(matrices[left], matrices[right]))
    out = {}
    for sequence, symbols in zip(distinct, written):
        way: Matrix = [[(0, None), None, None, None]]
        for symbol in symbols:
            way = times(way, matrices[symbol])
        best = None
        for state, entry in enumerate(way[0]):
            if entry:
                for _ in range(CLOSING[state]):
                    entry = entry[0] + INSERT, _join(entry[1], "I")
                best = entry if _better(entry, best) else best
        out[sequence] = best[0], read(best[1])
    return out


def _ordered(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> tuple[DataFrame, list[str]]:
    """The turns with the columns that bring a conversation into order.

    Turns go by number, null first; equal numbers by role and text, of which 64
    characters and a hash stand for the whole.
    """
    role, text = F.coalesce(role, F.lit(" ")), F.coalesce(text, F.lit(" "))
    rows = turns.select(F.col(conv_id).cast("string").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"))
    return (rows.withColumn("head", F.left("text", F.lit(64))).withColumn("key", row_key("role", "text")),
            ["turn", "role", "head", "key"])


AUDIT = ("conv_id string, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "audit string")


def audit(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest repair of each conversation, with ``conv_id`` as text.

    Null roles and texts count as one space. A turn without text is ``blank``,
    one whose role and text came before in the conversation is a ``duplicate``,
    one that does not end with a full stop, question or exclamation mark is
    ``truncated``; its first fault counts. ``gaps`` counts missing numbers,
    ``illegal`` neighbours whose roles may not follow each other. ``audit``
    holds the letters of the edits in order; of equally cheap ones, the least.

    Texts stay behind; a conversation is read by one task as a stream that keeps
    one symbol for each turn.
    """
    rows, order = _ordered(turns, conv_id, turn, role, text)
    core = F.btrim("text", F.lit(WHITE))
    nth = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy("turn"))
    rows = rows.select("conv_id", *order, F.left("role", F.lit(1)).alias("initial"), (core == "").alias("blank"),
                       (~F.right(core, F.lit(1)).isin(".", "!", "?")).alias("cut")).withColumn("nth", nth)
    fault = F.when(F.col("blank"), "b").when(F.col("nth") > 1, "d").when(F.col("cut"), "t").otherwise("")
    rows = rows.select("conv_id", *order, "nth", "initial", fault.alias("fault"), F.col("turn").isNull().alias("unnumbered"),
                       F.coalesce("turn", F.lit(0)).alias("number"))

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: list[list] = []
        now, length = None, 0
        for batch in batches:
            for conv, initial, fault, unnumbered, number in zip(*(batch[c] for c in ("conv_id", "initial", "fault", "unnumbered", "number"))):
                if now != (conv,):
                    if len(done) >= 20_000 or length > 1_000_000:
                        yield solved(done)
                        done, length = [], 0
                    now, last_initial, last_number = (conv,), None, None
                    done.append(row := [conv, 0, 0, 0, 0, 0, 0, bytearray()])
                row[1] += 1
                row[3] += fault == "b"
                row[4] += fault == "d"
                row[5] += fault == "t"
                row[6] += last_initial is not None and last_initial + initial not in ("su", "ua", "au")
                if not unnumbered:
                    row[2] += 0 if last_number is None else max(0, number - last_number - 1)
                    last_number = number
                last_initial = initial
                role = initial if initial in ("s", "u", "a") else "o"
                row[7] += ("d" if fault in ("b", "d") else role.upper() if fault else role).encode()
                length += 1
        if done:
            yield solved(done)

    def solved(done: list[list]) -> pd.DataFrame:
        sequences = [row[7].decode() for row in done]
        edits = cheapest_edits(sequences)
        return pd.DataFrame([(*row[:7], *edits[s]) for row, s in zip(done, sequences)], columns=[c.split()[0] for c in AUDIT.split(", ")])

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order, "nth").mapInPandas(repaired, AUDIT)


def repair(turns: DataFrame, audits: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The repaired turns, ``conv_id, position, role, text``: what is left after the edits of ``audits``.

    Inserted turns have an empty text. Each conversation's audit leads its turns
    in one sorted stream, so neither is held as a whole beside a batch.
    """
    rows, order = _ordered(turns, conv_id, turn, role, text)
    rows = audits.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)

    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, edits, at, last, position, out = None, "", 0, "", 0, []

        def put(role: str, text: str) -> None:
            nonlocal last, position
            out.append((now, position, role, text))
            last, position = role[0], position + 1

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                put(following(), "")
                at += 1

        def following() -> str:
            return "assistant" if last == "u" else "user"

        for batch in batches:
            for conv, edit, role, text in zip(*(batch[c] for c in ("conv_id", "audit", "role", "text"))):
                if edit is not None:
                    insert()
                    now, edits, at, last, position = conv, edit, 0, "", 0
                    continue
                insert()
                if edits[at] != "D":
                    put(role if edits[at] == "K" else following(), text)
                at += 1
            yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"], dtype=object)
            out.clear()
        insert()
        yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"], dtype=object)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
            .select("conv_id", "audit", "role", "text")
            .mapInPandas(edited, "conv_id string, position long, role string, text string"))


def digest(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` over the lines ``role:text`` of repaired turns."""

    def said(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state, out = None, None, []
        for batch in batches:
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if now != (conv,):
                    if now:
                        out.append((now[0], state.hexdigest()))
                    now, state = (conv,), sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pd.DataFrame(out, columns=["conv_id", "sha256"], dtype=object)
            out = []
        if now:
            yield pd.DataFrame([(now[0], state.hexdigest())], columns=["conv_id", "sha256"], dtype=object)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInPandas(said, "conv_id string, sha256 string"))


def report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct ``conv_id`` of ``conversations``: its faults, edits and the digest of the repaired text.

    A conversation without turns has no faults and an empty text.
    """
    audits = Scratch(turns.sparkSession, "conversation_repair").store(audit(turns))
    ids = conversations.select("conv_id").distinct().withColumn("_id", F.col("conv_id").cast("string"))

    def with_columns(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("conv_id", "_other")
        return left.join(right, F.col("_id").eqNullSafe(F.col("_other")), "left").drop("_other")

    joined = with_columns(with_columns(ids, audits), digest(repair(turns, audits)))
    counts: list[Column] = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
