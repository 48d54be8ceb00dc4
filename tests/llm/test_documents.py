"""Document operators on small made-up rows against brute force, exact round trips and planted cases."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from relayspark.llm import decontamination, language, lm_scoring, packing, personal_data, simhash_dedup
from relayspark.llm.text import vocabulary, words

SCHEMA = "doc_id long, text string, fp string, _key int"  # the last two clash with names the operators use


def frame(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def prose():
    rnd = random.Random(4)
    vocabulary_ = ["".join(rnd.choices("abcdefghilmnoprstu", k=rnd.randint(2, 9))) for _ in range(800)]
    return lambda n: " ".join(rnd.choices(vocabulary_, k=n))


def test_language_of_mixed_odd_and_empty_texts(spark):
    en, de = "the house and the garden with this thing ", "das haus und der garten mit diesem ding "
    train = spark.createDataFrame([(en * 20, "en"), (de * 20, "de"), (None, "en"), ("text", None)], "text string, lang string")
    model = language.train(train)
    rows = frame(spark, [en, de, None, "", "123 !?", en * 3000, en * 9 + de * 9]).select(
        "doc_id", language.identify(model, F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang for r in rows[:6]] == ["en", "de", "und", "und", "und", "en"]
    assert [r.p.score for r in rows[2:5]] == [0, 0, 0]
    assert "en=" in rows[6].p.mixture and "de=" in rows[6].p.mixture
    assert "," not in rows[0].p.mixture
    untrained = language.train(train.where("false"))
    assert {r.p.lang for r in frame(spark, [en, None]).select(language.identify(untrained, F.col("text")).alias("p")).collect()} == {"und"}


def slow_fingerprint(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    tokens = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in tokens]
    shingles = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups_match_brute_force(spark, prose):
    base = prose(900)
    texts = [None, "", " \t", "One", "one", "É a", base] + [base + " " + prose(1) for _ in range(30)] + [prose(60) for _ in range(20)]
    texts += [base.upper(), prose(30_000)]
    ids = [None, *range(100, 99 + len(texts))]
    prints = [slow_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    label[i] = label[j] = min(label[i], label[j])
    low = {k: min((i for i, x in zip(ids, label) if x == k and i is not None)) for k in set(label)}
    expected = Counter((i, p, low[k]) for i, p, k in zip(ids, prints, label))
    docs = frame(spark, texts, ids)
    got = simhash_dedup.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == expected
    kept = simhash_dedup.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(low.values())


def test_long_and_short_posting_lists_agree():
    rnd = np.random.default_rng(1)
    values = np.unique(rnd.integers(0, 1 << 11, 700).astype(np.uint64))
    fast = simhash_dedup.smallest_reachable(values, 2, list(range(16)))
    label = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    for _ in values:
        label = np.where(near, label[None, :], len(values)).min(axis=1)
    assert np.array_equal(fast, values[label])


def test_empty_tables(spark, prose):
    empty = frame(spark, ["x"]).where("false")
    items = spark.createDataFrame([(1, prose(30))], "item_id long, text string")
    assert simhash_dedup.near_duplicates(empty).count() == 0
    assert simhash_dedup.drop_near_duplicates(empty).count() == 0
    assert decontamination.find_benchmark_passages(empty, items).count() == 0
    assert decontamination.drop_contaminated(frame(spark, ["x y"]), items.where("false")).count() == 1
    assert packing.pack(empty, vocabulary("byte_bpe_50k.tiktoken")).count() == 0
    assert lm_scoring.score(empty, F.lit(True)).count() == 0
    assert personal_data.train(empty).trees == []


def test_benchmark_passages_exact_changed_and_clean(spark, prose):
    item, other, short = prose(50), prose(14), "only four words here"
    changed = item.split()
    changed[3] = "replaced"
    broken = [w if k % 4 else "other" for k, w in enumerate(item.split())]
    docs = frame(spark, [f"{prose(30)} {item.upper()}! {prose(9)}", f"{prose(7)} {' '.join(changed)} {prose(80)}",
                         " ".join(broken), prose(500), None, "", short, other, f"{prose(20_000)} {other}, {item}", other],
                 [0, 1, 2, 3, 4, 5, 6, 7, 8, 7])
    items = spark.createDataFrame([(1, item), (2, other), (3, short), (4, None), (None, prose(20))], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (7, 2), (8, 1), (8, 2)}
    assert all((r.similarity == 1) == (r.doc_id != 1) for r in found)
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5, 6]


def slow_similarity(text, item, size=5):
    """The best weighted-shingle similarity of the item to any window of its length."""
    def shingles(tokens):
        return Counter(tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1))

    tokens, wanted = text.split(), item.split()
    own = shingles(wanted)
    windows = [shingles(tokens[i:i + len(wanted)]) for i in range(max(1, len(tokens) - len(wanted) + 1))]
    return max((w & own).total() / (w | own).total() for w in windows)


def test_benchmark_passages_match_brute_force(spark, prose):
    rnd = random.Random(8)
    items = [prose(n) for n in (12, 25, 40, 60, 90)]
    items += [" ".join([*items[3].split()[:55], *prose(5).split()]), "one two " * 12]
    texts = []
    for _ in range(120):  # made up: items with some words replaced, dropped or repeated
        tokens = rnd.choice(items).split()
        for _ in range(rnd.randint(0, 4)):
            at = rnd.randrange(len(tokens))
            tokens[at:at + 1] = rnd.choice([["changed"], [], tokens[at:at + 1] * 2])
        texts.append(f"{prose(rnd.randint(1, 40))} {' '.join(tokens)} {prose(rnd.randint(1, 40))}")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_benchmark_passages(frame(spark, texts), table).collect()}
    best = {(d, i): slow_similarity(text, item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    # A changed length moves the window, which is placed by a shared shingle: the best place may lie between two of them.
    assert all(0.8 <= s <= best[pair] + 1e-9 for pair, s in found.items())
    assert {pair for pair, s in best.items() if s >= 0.8} == set(found)


def test_stride_hits_every_similar_window():
    for shortest in (1, 2, 5, 9, 10, 30):
        step = decontamination.stride_for(shortest, 0.8)
        assert all(n // step > n * 0.2 / 1.8 - 1e-9 or n // step > int(n * 0.2 / 1.8) for n in range(shortest, 99))


def slow_spans(text):
    """The four formats with plain regular expressions."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def luhn(d):
        return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0

    found = [(0, m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) < 256 for p in m[0].split("."))]
    found += [(2, m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(3, m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return [(k, m.start(), m.end()) for k, m in found]


def test_checked_spans_match_plain_expressions():
    rnd = random.Random(2)
    for _ in range(20_000):
        text = "".join(rnd.choices("a@.1+ -(0259é", k=rnd.randint(0, 40)))  # made up
        assert personal_data.checked_spans(text) == slow_spans(text), text
    assert personal_data.checked_spans("1" * 200_000 + "@" * 50_000) == []


def test_boosted_trees_add_unusual_formats_and_spare_order_numbers(spark, prose):
    # All numbers are made up; the cards pass the check digit, the order numbers do not.
    rnd, cards = random.Random(3), []
    while len(cards) < 400:
        number = "".join(rnd.choices("0123456789", k=16))
        cards.append(number)
    docs = frame(spark, [f"{prose(5)} {c} {prose(5)}" for c in cards])
    model = personal_data.train(docs)
    good = next(c for c in cards if personal_data.checked_spans(c))
    bad = next(c for c in cards if not personal_data.checked_spans(c))
    dotted = ".".join(good[k:k + 4] for k in range(0, 16, 4))
    out = frame(spark, [f"a {good} b", f"a {bad} b", f"a {dotted} b", None, ""]).select(
        "doc_id", personal_data.redact(model, F.col("text")).alias("clean"),
        personal_data.detect(model, F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [r.clean for r in out] == ["a [card] b", f"a {bad} b", "a [card] b", None, ""]
    assert [r.p.n_card for r in out] == [1, 0, 0, 0, 0]
    assert out[2].p.spans == "card:2:21"
    assert out[0].p.base_sha256 == hashlib.sha256(b"card:2:18").hexdigest()


def test_numbers_side_by_side_are_found_and_lists_of_numbers_spared(spark, prose):
    # All numbers are made up.
    rnd = random.Random(5)

    def card(valid):
        while True:
            number = "".join(rnd.choices("0123456789", k=16))
            if bool(personal_data.checked_spans(number)) == valid:
                return number

    def listed():
        return " ".join(str(rnd.randint(100, 99_999)) for _ in range(40))

    docs = frame(spark, [f"{prose(5)} {card(k % 2 == 0)} {prose(5)}" for k in range(400)]
                 + [f"{prose(5)} {listed()} {prose(5)}" for _ in range(40)])
    model = personal_data.train(docs)
    one, two, bad, numbers = card(True), card(True), card(False), listed()
    texts = [f"a {one} {two} b", f"a {bad} {two} b", f"a {one}-{bad} b", f"a {numbers} b"]
    out = frame(spark, texts).select("doc_id", personal_data.redact(model, F.col("text")).alias("clean")).orderBy("doc_id").collect()
    assert [r.clean for r in out] == ["a [card] [card] b", f"a {bad} [card] b", f"a [card]-{bad} b", texts[3]]


def test_added_spans_match_a_pairwise_check(spark, prose):
    # All numbers are made up.
    rnd = random.Random(7)

    def number():
        return rnd.choice(["", "+", "("]) + rnd.choice(" .-").join("".join(rnd.choices("0123456789", k=rnd.randint(2, 6))) for _ in range(4))

    model = personal_data.train(frame(spark, [f"{prose(4)} {number()} {prose(4)} a.b@c.de" for _ in range(600)]), precision=0.5)
    for _ in range(300):
        text = " ".join(rnd.choice([number(), "x@y.zz", "word"]) for _ in range(12))
        known, spans = personal_data.find(model, text)
        wanted, proposed = list(known), personal_data.proposals(text)
        p = personal_data.boosting.probability(model.trees, personal_data.features(text, proposed))
        for k in np.argsort(-p, kind="stable"):
            kind, start, end = proposed[k]
            if p[k] >= model.thresholds[kind] and all(end <= a or b <= start for _, a, b in wanted):
                wanted.append(proposed[k])
        assert known == slow_spans(text) and spans == sorted(wanted)


def test_repeated_texts_count_once_in_training(spark, prose):
    # All numbers are made up.
    rnd = random.Random(6)
    texts = [f"{prose(5)} {''.join(rnd.choices('0123456789', k=16))} {prose(5)}" for _ in range(200)]
    assert personal_data.train(frame(spark, texts + texts[:1] * 300)) == personal_data.train(frame(spark, texts))


def test_every_number_of_a_text_counts_in_training(spark):
    # All numbers are made up.
    rnd = random.Random(8)
    lines = [f"pay {''.join(rnd.choices('0123456789', k=rnd.choice([13, 16])))} now" for _ in range(900)]
    assert personal_data.train(frame(spark, ["\n".join(lines)])) == personal_data.train(frame(spark, lines))


def test_trees_of_counted_rows_equal_those_of_repeated_rows():
    rnd = np.random.default_rng(4)
    x, n = rnd.integers(0, 40, (300, 3)).astype(float), rnd.integers(1, 6, 300)
    y = (x[:, 0] + x[:, 1] > 40).astype(float)
    once, each = np.ones(n.sum(), dtype=int), [np.repeat(v, n, axis=0) for v in (x, y)]
    p, q = (personal_data.boosting.probability(personal_data.boosting.fit(*rows), x) for rows in ((x, y, n), (*each, once)))
    assert np.allclose(p, q)
    assert personal_data.boosting.threshold(p, y, n, 0.9) == personal_data.boosting.threshold(np.repeat(p, n), each[1], once, 0.9)


def test_packing_round_trip(spark, prose):
    texts = [None, "", " ", "a  b", "a \n b ", "<|endoftext|> x", "a  <|endoftext|>\n b<|endoftext|>", "日本 語", "x" * 3000, " " * 3000, prose(9000), "🙂 é"] + [prose(40)] * 30
    docs = frame(spark, texts, [None, *range(1, len(texts) - 1), 1]).repartition(3)
    pieces = packing.pack(docs, vocabulary("byte_bpe_50k.tiktoken")).toPandas().sort_values(["sequence_id", "offset"])
    stream = b"".join(pieces["ids"])
    encoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter(np.array([*encoder.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes() for t in texts)
    got, at = Counter(), 0
    for n in pieces.loc[pieces["start"] == 0, "doc_tokens"]:
        got[stream[4 * at:4 * (at + n)]] += 1
        at += n
    assert got == expected and 4 * at == len(stream)
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert (sizes.iloc[:-1] == 1024).all() and (pieces["ids"].str.len() == 4 * pieces["length"]).all()


def test_scores(spark, prose):
    texts = [prose(200) for _ in range(60)] + [None, "", "Zz", prose(200)]
    docs = frame(spark, texts, [*range(60), None, 60, 61, 62])
    learn = F.coalesce(F.col("doc_id") < 60, F.lit(False))
    got = {r.doc_id: r for r in lm_scoring.score(docs, learn).collect()}
    counts = Counter(w for t in texts[:60] for w in [*words(t), b""])
    total = sum(counts.values())
    for doc, text in zip([*range(60), None, 60, 61, 62], texts):
        tokens = [*words(text), b""]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert abs(got[doc].base_score - base) < 1e-6 and got[doc].n_tokens == len(tokens)
        assert got[doc].n_known == sum(w in counts for w in tokens) and got[doc].train_tokens == total
    assert got[61].score < got[60].score <= 0


class SlowModel:
    """The same contexts as plain dictionaries, byte by byte."""

    def __init__(self, texts):
        self.seen = {}
        for text in texts:
            before = b""
            for word in [*words(text), b""]:
                spelled = b" " + word + b" "
                for i in range(1, len(spelled)):
                    for context in self.contexts(before, spelled, i):
                        self.seen.setdefault(context, Counter())[spelled[i]] += 1
                before = word

    @staticmethod
    def contexts(before, spelled, i):
        """From the longest to the shortest."""
        if i < 3 and (i == 1 or spelled[1:2] != b" "):
            yield "between", before[-3:], spelled[:i]
        yield "beginning", spelled[:i]
        for k in range(min(i, 5), -1, -1):
            yield "last", spelled[i - k:i]

    def probability(self, contexts, byte):
        if not contexts:
            return 1 / 256
        followers = self.seen.get(contexts[0])
        shorter = self.probability(contexts[1:], byte)
        if not followers:
            return shorter
        escape = len(followers) / (2 * followers.total())
        if byte in followers:
            return (1 - escape) * followers[byte] / followers.total()
        return escape * shorter / (1 - sum(self.probability(contexts[1:], b) for b in followers))

    def score(self, before, word):
        spelled = b" " + word + b" "
        return sum(np.log10(self.probability(list(self.contexts(before, spelled, i)), spelled[i])) for i in range(1, len(spelled)))


def test_scores_match_a_byte_by_byte_model(spark, monkeypatch):
    rnd = random.Random(6)
    vocabulary_ = ["".join(rnd.choices("abcé", k=rnd.randint(1, 8))) for _ in range(40)]
    texts = [" ".join(rnd.choices(vocabulary_, k=rnd.randint(0, 12))) for _ in range(25)]
    new = ["", "abc abd", "zebra a a", "é" * 9, "abca" * 6, " ".join(vocabulary_), texts[0] + " Ab"]
    model = SlowModel(texts)
    docs = frame(spark, texts + new)
    # With a larger share most words and joints are joined, and small blocks end within common beginnings.
    for frequent, block in ((lm_scoring.FREQUENT, lm_scoring.BLOCK_WORDS), (0.05, 7)):
        monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
        monkeypatch.setattr(lm_scoring, "BLOCK_WORDS", block)
        got = {r.doc_id: r.score for r in lm_scoring.score(docs, F.col("doc_id") < 25).collect()}
        for i, text in enumerate(texts + new):
            tokens = [*words(text), b""]
            assert abs(got[i] - sum(model.score(a, b) for a, b in zip([b"", *tokens], tokens))) < 1e-6


def test_probabilities_of_all_next_words_add_up_to_one():
    model = SlowModel(["ab a", "a b ab abab", "ba"])

    def reached(before, word, left):
        """What the words that start with ``word`` get, as far as ``left`` more bytes tell."""
        total = 0.0
        for byte in b"abz ":
            spelled = b" " + word + bytes([byte])
            p = model.probability(list(model.contexts(before, spelled, len(spelled) - 1)), byte)
            total += p * (reached(before, word + bytes([byte]), left - 1) if byte != 32 and left else 1)
        return total

    for before in (b"", b"a", b"abab", b"z"):
        assert 0.5 < reached(before, b"", 5) <= 1 + 1e-9
