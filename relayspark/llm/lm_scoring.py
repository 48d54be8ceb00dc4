"""Score texts with prediction by partial matching over bytes.

Every byte is predicted from the longest context that has been seen:

* for the first two bytes of a word, the last three of the word before;
* all bytes of the word so far, from its beginning;
* the last five bytes, then four, and so on down to none.

A context gives a byte that followed it its share of the count. It keeps back half
a count for each kind of follower: that is the probability of an escape to the
next shorter context, which then leaves out what the longer one could have
predicted. So the probabilities of all next bytes add up to one.

For a fixed model a word's probability is the same wherever it stands, save for
its first two bytes. So each distinct word is scored once, and so is each joint
between the end of a word and the beginning of the next. Contexts, words and
joints are tables that grow with the corpus. Tasks that read the texts look up
the frequent ones, of which there can only be so many; the others are joined,
so no join key is frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark.llm.text import slices, words
from relayspark.session import Scratch

#: Bytes of the longest context that does not start with its word. With the byte it
#: predicts it is packed in one 64-bit code, with their number above bit 56.
ORDER = 5
#: Words and joints at least this frequent are looked up in the tasks: at most 1 / FREQUENT of each can exist.
FREQUENT = 1e-6
#: Words that are spelled together.
BLOCK_WORDS = 200_000
#: Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 500_000
END, SPACE = b"", 32
#: Values of the bytes in the hash of a word's beginning, drawn once from a fixed seed, and the hash's multiplier.
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
STEP = 0x9E3779B97F4A7C15


def _packed(gram: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Codes of the last ``length`` bytes of each gram."""
    bits = np.asarray(length, dtype=np.uint64) * np.uint64(8)
    return (gram & ((np.uint64(1) << bits) - np.uint64(1))) | (np.asarray(length, dtype=np.uint64) << np.uint64(56))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))).view(np.int64)


def nodes(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every beginning of every word, the space after it included, in order.

    Gives each one's hash, the hash of the beginning one byte shorter (0 for
    none), the code of its last bytes back to the space before the word, and the
    places where the words end.
    """
    text = np.frombuffer(b" " + b" ".join(tokens) + b" ", dtype=np.uint8)
    sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1
    ends = np.cumsum(sizes)
    begin = np.repeat(ends - sizes, sizes)  # the space before the word of each byte after the first
    at = np.arange(1, len(text))
    gram = np.zeros(len(text), dtype=np.uint64)
    for back in range(min(ORDER + 1, len(text))):
        gram[back:] |= text[:len(text) - back].astype(np.uint64) << np.uint64(8 * back)
    codes = _packed(gram[1:], np.minimum(at - begin, ORDER) + 1)
    power = np.cumprod(np.append(np.uint64(1), np.full(len(text) - 1, STEP, dtype=np.uint64)))
    back_power = np.cumprod(np.append(np.uint64(1), np.full(len(text) - 1, pow(STEP, -1, 2**64), dtype=np.uint64)))
    sums = np.cumsum(BYTES[text] * power)
    own = _mixed((sums[1:] - sums[begin]) * back_power[begin])
    parent = np.append(0, own[:-1])
    parent[begin + 1 == at] = 0
    return own, parent, codes, ends - 1


def _lookup(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=bool)
    place = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return place, table[place] == codes


def _shares(context: np.ndarray, count: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each counted follower, and per context the factor of all others after an escape."""
    total, kinds = np.bincount(context, count), np.bincount(context)
    escape = kinds / (2 * total)
    rest = np.maximum(1 - np.bincount(context, shorter), 1e-12)
    return (1 - escape[context]) * count / total[context], escape / rest


def short_contexts(pairs: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A 256 x 256 table: the probability of each byte after each byte. ``pairs`` are two bytes in one number."""
    alone = np.full(256, 1 / 256)
    if not len(pairs):
        return np.tile(alone, (256, 1))
    followers, place = np.unique(pairs & 255, return_inverse=True)
    p, others = _shares(np.zeros(len(followers), dtype=np.int64), np.bincount(place, count), alone[followers])
    alone = alone * others[0]
    alone[followers] = p
    table = np.tile(alone, (256, 1))
    before, context = np.unique(pairs >> 8, return_inverse=True)
    p, others = _shares(context, count, alone[pairs & 255])
    table[before] *= others[:, None]
    table[pairs >> 8, pairs & 255] = p
    return table


def last_bytes(codes: np.ndarray, n: np.ndarray, short: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each code after those before it.

    The codes agree in the two bytes before the last. Those with a count make the
    trie; each also counts for all of its endings. ``short`` has the answers of
    contexts of one byte.
    """
    learned = n > 0
    size = (codes >> np.uint64(56)).astype(np.int64)
    counted, levels = (codes[learned][:0], np.zeros(0)), {}
    for length in range(ORDER + 1, 2, -1):
        own = learned & (size == length)
        grams, place = np.unique(np.append(codes[own], counted[0]), return_inverse=True)
        levels[length] = grams, np.bincount(place, np.append(n[own], counted[1]), len(grams))
        counted = _packed(grams, length - 1), levels[length][1]
    total, open_ = np.zeros(len(codes)), np.arange(len(codes))
    known, lower = {}, None
    for length in range(3, ORDER + 2):
        grams, count = levels[length]
        if not len(grams):
            break
        shorter = (short[(grams >> np.uint64(8) & np.uint64(255)).astype(int), (grams & np.uint64(255)).astype(int)] if lower is None
                   else lower[1][np.searchsorted(lower[0], _packed(grams, length - 1))])
        held = grams & ((np.uint64(1) << np.uint64(56)) - np.uint64(1))
        contexts, context = np.unique(held >> np.uint64(8), return_inverse=True)
        p, others = _shares(context, count, shorter)
        known[length], lower = (grams, np.log10(p), contexts, np.log10(others)), (grams, p)
    for length in range(ORDER + 1, 2, -1):
        if length in known:
            grams, p, contexts, others = known[length]
            here = open_[size[open_] >= length]
            place, found = _lookup(grams, _packed(codes[here], length))
            total[here[found]] += p[place[found]]
            missed = here[~found]
            held = _packed(codes[missed], length) & ((np.uint64(1) << np.uint64(56)) - np.uint64(1))
            place, seen = _lookup(contexts, held >> np.uint64(8))
            total[missed[seen]] += others[place[seen]]
            open_ = np.concatenate((open_[size[open_] < length], missed))
    left = codes[open_]
    total[open_] += np.log10(short[(left >> np.uint64(8) & np.uint64(255)).astype(int), (left & np.uint64(255)).astype(int)])
    return total


def joints(texts: list[list[bytes]]) -> tuple[list[bytes], np.ndarray]:
    """All words of some texts, and per word a code: the last bytes of the word before, then its own first two.

    The first word of a text has nothing before it. The end of a text begins with
    a space and has no second byte.
    """
    tokens = [t for text in texts for t in text]
    sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
    text = np.frombuffer(b"   " + b" ".join(tokens) + b"  ", dtype=np.uint8)
    starts = 3 + np.cumsum(sizes + 1) - sizes - 1
    known = np.minimum(np.append(0, sizes[:-1]), 3)
    known[np.cumsum([0, *map(len, texts[:-1])])] = 0
    code = known.copy()
    for back in (3, 2, 1):
        code = code << 8 | np.where(known >= back, text[starts - 1 - back], 0)
    return tokens, code << 16 | np.where(sizes > 0, text[starts].astype(np.int64) << 8 | text[starts + 1], SPACE << 8)


def count_words(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """``word, joint, n``: every distinct word of ``docs``, and every joint between two words, each with null for the other.

    Only rows where ``learn`` holds add to ``n``.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bool, Counter] = {True: Counter(), False: Counter()}
        between: Counter = Counter()

        def flush() -> Iterator[pd.DataFrame]:
            for learned, counter in held.items():
                yield pd.DataFrame({"word": list(counter), "joint": None,
                                    "n": list(counter.values()) if learned else 0})
                counter.clear()
            yield pd.DataFrame({"word": None, "joint": list(between), "n": list(between.values())})
            between.clear()

        for batch in batches:
            for part in slices(batch["text"]):
                learned = batch["learn"].loc[part.index].to_numpy(dtype=bool)
                texts = [[*words(t), END] for t in part]
                for yes in (True, False):
                    chosen = [t for t, own in zip(texts, learned) if own == yes]
                    if chosen:
                        tokens, codes = joints(chosen)
                        held[yes].update(tokens)
                        codes, n = np.unique(codes, return_counts=True)
                        between.update(dict(zip(codes.tolist(), (n * yes).tolist())))
                if sum(map(len, held.values())) + len(between) > HELD_WORDS:
                    yield from flush()
        yield from flush()

    return (docs.select(F.col(text).alias("text"), learn.alias("learn"))
            .mapInPandas(count, "word binary, joint long, n long")
            .groupBy("word", "joint").agg(F.sum("n").alias("n")))


def _escapes(rows: DataFrame, context: list[str], p: str, n: str = "n") -> DataFrame:
    """Per context its ``total``, the probability ``escape`` and the factor ``others`` of bytes that never followed it."""
    escape = F.count(F.lit(1)) / (2 * F.sum(n))
    return rows.where(F.col(n) > 0).groupBy(*context).agg(
        F.sum(n).alias("total"), escape.alias("escape"),
        F.log10(escape / F.greatest(1 - F.sum(F.pow(F.lit(10.0), p)), F.lit(1e-12))).alias("others"))


def _predicted(n: str, p: Column) -> Column:
    """log10 probability of a byte in its context, or with an escape to the shorter one that gives it ``p``."""
    return (F.when(F.col(n) > 0, F.log10((1 - F.col("escape")) * F.col(n) / F.col("total")))
            .otherwise(F.coalesce("others", F.lit(0.0)) + p))


def spell(counted: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """The log10 probability of each distinct word, and of the first and second bytes of words.

    ``counted`` has each ``word`` and how often it was learned, ``n``. Returns
    ``item, word, n, score`` with the hash of the word, and ``code, p`` for the
    beginnings of one and two bytes.

    Words are dealt into blocks in alphabetical order, so words with a common
    beginning lie together and a block knows nearly all followers of its
    contexts. Only the beginnings of its first and last word can go on in
    another block: their followers are counted over all blocks before.
    """
    size = -(-counted.count() // BLOCK_WORDS) or 1
    blocks = scratch.store(counted.repartitionByRange(size, "word").sortWithinPartitions("word")
                           .withColumn("block", F.spark_partition_id()))
    ends_of = blocks.groupBy("block").agg(F.min("word").alias("first"), F.max("word").alias("last")).collect()
    # Every word begins with one of 256 bytes; these beginnings and none at all are open, too.
    edge = [bytes([b]) for b in range(256) if b != SPACE] + [bytes(w) for r in ends_of for w in (r["first"], r["last"])]
    open_contexts = np.unique(np.append(0, nodes(edge)[0]))

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, parent, codes, ends = nodes(batch["word"].tolist())
            sizes = np.diff(ends, prepend=-1)
            rows = pd.DataFrame({"block": np.repeat(batch["block"].to_numpy(), sizes), "code": codes.view(np.int64),
                                 "n": np.repeat(batch["n"].to_numpy(), sizes)})
            yield rows.groupby(["block", "code"], as_index=False).sum().assign(context=pd.Series(dtype="Int64"))
            _, shared = _lookup(open_contexts, parent)
            rows = rows[shared].assign(context=parent[shared], block=-1)
            yield rows.groupby(["block", "code", "context"], as_index=False).sum().astype({"context": "Int64"})

    found = scratch.store(blocks.mapInPandas(grams, "block int, code long, n long, context long")
                          .groupBy("block", "code", "context").agg(F.sum("n").alias("n")))
    codes = found.where("context IS NULL").groupBy("code").agg(F.sum("n").alias("n"))
    pair = F.col("code").bitwiseAND(0xFFFF)
    pairs = codes.where("n > 0").groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).toPandas()  # 65,536 at most
    short = short_contexts(pairs["pair"].to_numpy(), pairs["n"].to_numpy())

    def ending(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"code": rows["code"], "p": last_bytes(rows["code"].to_numpy().view(np.uint64), rows["n"].to_numpy(), short)})

    before = F.shiftright("code", 8).bitwiseAND(0xFFFF)
    shorter = codes.withColumn("before", before).groupBy("before").applyInPandas(ending, "code long, p double")
    told = scratch.store(found.join(shorter, "code"))
    shared = told.where("context IS NOT NULL")
    contexts = _escapes(shared, ["context"], "p")
    edges = contexts.toPandas().sort_values("context")  # as many as the first and last words of all blocks have bytes
    heads = (shared.where(F.shiftright("code", 56) <= 3).join(contexts, "context", "left")  # one or two bytes after the space
             .select("code", _predicted("n", F.col("p")).alias("p")))

    def whole(rows: pd.DataFrame, endings: pd.DataFrame) -> pd.DataFrame:
        own, parent, codes, ends = nodes(rows["word"].tolist())
        n = np.repeat(rows["n"].to_numpy(), np.diff(ends, prepend=-1))
        own, first, place = np.unique(own, return_index=True, return_inverse=True)
        n, parent, item = np.bincount(place, n), parent[first], own[place[ends]]
        at, shared = _lookup(edges["context"].to_numpy(), own)  # beginnings that other blocks have, too
        n[shared] = edges["total"].to_numpy()[at[shared]]
        endings = endings.sort_values("code")
        p = endings["p"].to_numpy()[np.searchsorted(endings["code"].to_numpy(), codes[first].view(np.int64))]
        known, context = np.unique(parent, return_inverse=True)
        learned = n > 0
        count, kinds, seen = (np.bincount(context[learned], w, len(known)) for w in (n[learned], None, 10 ** p[learned]))
        at, shared = _lookup(edges["context"].to_numpy(), known)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = kinds / (2 * count)
            others = np.log10(escape / np.maximum(1 - seen, 1e-12))
            for values, column in ((count, "total"), (escape, "escape"), (others, "others")):
                values[shared] = edges[column].to_numpy()[at[shared]]
            p = np.where(learned, np.log10((1 - escape[context]) * n / count[context]), p + np.where(count > 0, others, 0.0)[context])
        return pd.DataFrame({"item": item, "word": rows["word"], "n": rows["n"],
                             "score": np.add.reduceat(p[place], np.append(0, ends[:-1] + 1))})

    spelled = (blocks.groupBy("block").cogroup(told.where("context IS NULL").select("block", "code", "p").groupBy("block"))
               .applyInPandas(whole, "item long, word binary, n long, score double"))
    return spelled, heads


def join_words(between: DataFrame, heads: DataFrame) -> DataFrame:
    """``joint, n, score``: the log10 factor by which the word before changes the probability of a word's first two bytes."""
    first, second = F.shiftright("joint", 8).bitwiseAND(255), F.col("joint").bitwiseAND(255)
    rows = between.select("joint", "n", F.shiftright("joint", 16).alias("tail"), first.alias("first"), second.alias("second"))
    size, last = F.shiftright("code", 56), F.col("code").bitwiseAND(255)
    one = F.broadcast(heads.where(size == 2).select(last.alias("first"), F.col("p").alias("p1")))
    two = F.broadcast(heads.where(size == 3).select(F.shiftright("code", 8).bitwiseAND(255).alias("first"), last.alias("second"),
                                                    F.col("p").alias("p2")))
    begun = rows.groupBy("tail", "first").agg(F.sum("n").alias("n")).join(one, "first")
    begun = begun.join(_escapes(begun, ["tail"], "p1"), "tail", "left").select(
        "tail", "first", (_predicted("n", F.col("p1")) - F.col("p1")).alias("factor1"))
    rest = rows.where(F.col("first") != SPACE).join(two, ["first", "second"])
    rest = rest.join(_escapes(rest, ["tail", "first"], "p2"), ["tail", "first"], "left").select(
        "joint", (_predicted("n", F.col("p2")) - F.col("p2")).alias("factor2"))
    return rows.join(begun, ["tail", "first"]).join(rest, "joint", "left").select(
        "joint", "n", (F.col("factor1") + F.coalesce("factor2", F.lit(0.0))).alias("score"))


def score(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs`` with a model learned from the rows where ``learn`` holds.

    Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are the words, A-Z in lower case, and one end per text.
    ``base_score`` sums the smoothed log10 frequencies of the tokens, ``score``
    is the log10 probability of the text in the model. Null texts count as empty, repeated
    rows are scored each, and with nothing to learn from all bytes are equally
    likely.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "scoring")
    both = scratch.store(count_words(docs, learn, text))
    counted, between = both.where("word IS NOT NULL").select("word", "n"), both.where("word IS NULL").select("joint", "n")
    train_tokens, known = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    mass = train_tokens + 0.5 * (known + 1)
    spelled, heads = spell(counted, scratch)

    table = scratch.store(spelled.withColumn("base", F.log10((F.col("n") + 0.5) / mass)))
    joined = scratch.store(join_words(between, heads))
    floor = FREQUENT * train_tokens
    frequent = table.where(F.col("n") > floor).select("word", "base", "score").toPandas()
    lookup = spark.sparkContext.broadcast((dict(zip(frequent["word"].map(bytes), range(len(frequent)))),
                                           frequent["base"].to_numpy(), frequent["score"].to_numpy()))
    frequent = joined.where(F.col("n") > floor).select("joint", "score").toPandas().sort_values("joint")
    near = spark.sparkContext.broadcast((frequent["joint"].to_numpy(), frequent["score"].to_numpy()))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, base, logp = lookup.value
        pairs, factor = near.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch["text"]):
                texts = [[*words(t), END] for t in part]
                sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
                tokens, codes = joints(texts)
                doc = np.repeat(np.arange(len(texts)), sizes)
                at = np.fromiter(map(places.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
                own, rare = at >= 0, np.flatnonzero(at < 0)
                base_sum, score_sum = (np.bincount(doc[own], weights=x[at[own]], minlength=len(texts)) for x in (base, logp))
                place, found = _lookup(pairs, codes)
                score_sum += np.bincount(doc[found], weights=factor[place[found]], minlength=len(texts))
                rows = batch.loc[part.index]
                yield pd.DataFrame({"row": row + np.arange(len(texts)), "doc_id": rows["doc_id"].to_numpy(),
                                    "learned": rows["learned"].to_numpy(), "n_tokens": sizes, "base": base_sum,
                                    "score": score_sum, "n_known": np.bincount(doc[own], minlength=len(texts)),
                                    "item": None, "joint": None, "times": 0})
                left = Counter(zip(doc[rare].tolist(), map(tokens.__getitem__, rare.tolist())))
                item, _, _, ends = nodes([w for _, w in left]) if left else (np.zeros(0, dtype=np.int64), 0, 0, slice(0))
                loose = Counter(zip(doc[~found].tolist(), codes[~found].tolist()))
                for name, values, counts in (("item", item[ends], left), ("joint", [c for _, c in loose], loose)):
                    yield pd.DataFrame({"row": row + np.fromiter((d for d, _ in counts), dtype=np.int64, count=len(counts)),
                                        "doc_id": None, "learned": None, "n_tokens": 0, "base": 0.0, "score": 0.0, "n_known": 0,
                                        "item": None, "joint": None, "times": list(counts.values())} | {name: values})
                row += len(texts)

    sums = scratch.store(
        docs.select(F.col(doc_id).cast("string").alias("doc_id"), learn.alias("learned"), F.col(text).alias("text"))
        .mapInPandas(add_up, "row long, doc_id string, learned boolean, n_tokens long, base double, score double, "
                             "n_known long, item long, joint long, times long")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType)))
    times, zero = F.col("times"), F.lit(0)
    of_words = sums.where("item IS NOT NULL").select("row", "item", "times").join(table, "item").select(
        "row", (times * F.col("base")).alias("base"), (times * F.col("score")).alias("score"), F.when(F.col("n") > 0, times).otherwise(0).alias("n"))
    of_joints = sums.where("joint IS NOT NULL").select("row", "joint", "times").join(joined, "joint").select(
        "row", F.lit(0.0).alias("base"), (times * F.col("score")).alias("score"), F.lit(0).cast("long").alias("n"))
    rare = of_words.unionByName(of_joints).groupBy("row").agg(
        F.sum("base").alias("rare_base"), F.sum("score").alias("rare_score"), F.sum("n").alias("rare_known"))
    return (sums.where("item IS NULL AND joint IS NULL").join(rare, "row", "left")
            .select("doc_id", "learned", "n_tokens",
                    (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_score", zero)).alias("score")))
