"""Toxic texts, broken conversations and misspelled words on small made-up rows, against plain Python."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from relayspark.llm import conversation_repair, spelling, toxicity
from relayspark.llm.conversation_repair import cheapest_edits, compress

# --- toxicity: the offensive words are invented ------------------------------


@pytest.fixture(scope="module")
def gossip(spark):
    rnd = random.Random(5)
    plain = ["".join(rnd.choices("aeioulnrst", k=rnd.randint(2, 7))) for _ in range(300)]

    def text(bad):
        sentences = [" ".join(rnd.choices(plain, k=8)) for _ in range(rnd.randint(1, 9))]
        if bad:
            sentences[rnd.randrange(len(sentences))] += rnd.choice([" zorgle", " Zorgling", " vexump"]) + " you"
        return ". ".join(sentences) + "."

    toxic = [rnd.random() < 0.3 for _ in range(900)]
    return [(i, text(bad), int(bad), "x") for i, bad in enumerate(toxic)]


def test_toxicity_learns_sentences_from_labels_of_texts(spark, gossip):
    rows = spark.createDataFrame(gossip, "doc_id long, text string, toxic int, p string")
    model = toxicity.train(rows.where("doc_id < 600").drop("toxic"), rows.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(-1, None, 0, "x"), (-2, "", 0, "x"), (-3, "Aren't we all. " * 20_000 + "zorgle", 1, "x")], rows.schema)
    found = rows.where("doc_id >= 600").unionByName(odd).withColumn("found", toxicity.detect(model, rows["text"])).collect()
    assert all((r.found.score >= 0.5) == (r.toxic == 1) for r in found) and {r.p for r in found} == {"x"}
    for r in found:
        named = [r.text[int(a):int(b)] for a, b in (x.split(":") for x in r.found.sentences.split(",") if x)]
        assert len(named) == r.toxic and all("zorgl" in s.lower() or "vexump" in s for s in named)


def test_toxicity_without_examples_gives_the_share_of_toxic_texts(spark, gossip):
    rows = spark.createDataFrame(gossip[:4], "doc_id long, text string, toxic int, p string")
    for labels, score in ((rows.where("false"), 0.0), (rows.selectExpr("doc_id", "1 AS toxic"), 1.0)):
        model = toxicity.train(rows, labels)
        assert {r[0].score for r in rows.select(toxicity.detect(model, rows["text"])).collect()} == {score}


def test_repeated_texts_count_once_with_the_label_of_most_copies(spark):
    docs = spark.createDataFrame([(i, "same") for i in range(50)] + [(99, "other"), (None, "x"), (100, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(50)] + [(99, 1), (100, 1), (7, None)], "doc_id long, toxic int")
    rows = toxicity.sample(docs, labels, 1000, "doc_id", "text", "toxic").collect()
    assert sorted(map(tuple, rows)) == [("other", 1), ("same", 0)]


# --- conversations -------------------------------------------------------------

AFTER = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def slow_edits(symbols):
    """Every state after every turn, from the last turn back, with whole audits."""
    best = {"": (0, ""), "a": (0, ""), "s": (10, "II"), "u": (5, "I")}
    for x in reversed(symbols):
        base = {}
        for state in AFTER:
            to = AFTER[state][0]
            ways = [(2 + best[state][0], "D" + best[state][1])]
            if x != "d":
                late = 5 * x.isupper()
                ways.append((1 + late + best[to][0], "R" + best[to][1]))
                if x.lower() == to or x.lower() == "s" and state == "":
                    ways.append((late + best[x.lower()][0], "K" + best[x.lower()][1]))
            base[state] = min(ways)
        for _ in range(3):
            base = {s: min(base[s], (5 + base[AFTER[s][0]][0], "I" + base[AFTER[s][0]][1])) for s in base}
        best = base
    return best[""]


def test_edits_are_cheapest_and_first_in_order():
    rnd = random.Random(1)
    sequences = ["", "ua" * 700 + "a" + "ua" * 500, "u" * 999, "suaoSUAOd"]
    sequences += ["".join(rnd.choices(rnd.choice(["suaoSUAOd", "uaaUAd"]), k=rnd.randint(1, 60))) for _ in range(1500)]
    assert cheapest_edits(sequences) == {s: slow_edits(s) for s in sequences}


def test_rules_write_the_same_sequences():
    sequences = ["uaua" * 9, "uuuuu", "", "sua", "uauau"]
    rules, written = compress(sequences)

    def spelled(symbol):
        base = len(conversation_repair.SYMBOLS)
        return conversation_repair.SYMBOLS[symbol] if symbol < base else "".join(map(spelled, rules[symbol - base]))

    assert rules and ["".join(map(spelled, w)) for w in written] == sequences


def test_repair_of_odd_conversations(spark):
    # Made-up turns: in order, out of order, blank, repeated, cut short, and without numbers or roles.
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (2, 5, "assistant", "b."), (2, 2, "user", "a."), (2, 5, "assistant", "b."),
             (3, 0, "user", " \t"), (3, 1, "assistant", None), (4, 0, "user", "cut"), (4, 1, "assistant", "Right."), (5, None, None, "Who?"),
             (5, 3, "assistant", "Me."), (None, 0, "user", "Alone.")]
    rows = spark.createDataFrame([(*t, "kept") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, None, 1)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.report(rows.drop("audit"), ids).collect()}
    said = {1: "user:Hi.\nassistant:Yes?", 2: "user:a.\nassistant:b.", 3: "", 4: "user:cut\nassistant:Right.",
            5: "user:Who?\nassistant:Me.", 6: "", None: ""}
    facts = {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 0, 1, 2, "KKD"), 3: (0, 2, 0, 0, 0, 4, "DD"), 4: (0, 0, 0, 1, 0, 4, "DD"),
             5: (0, 0, 0, 0, 1, 1, "RK"), 6: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "D")}
    said[4] = ""  # deleting both turns is cheaper than keeping one that is cut short
    assert got == {i: (*facts[i], sha256(said[i].encode()).hexdigest()) for i in said}


# --- spelling --------------------------------------------------------------------


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    drop = [b[:i] + b[i + 1:] for i in range(len(b))]
    return a in drop if len(a) < len(b) else sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b) else False


@pytest.mark.parametrize("block", [spelling.BLOCK, 20_000])  # the smaller one deals common beginnings into many blocks
def test_variants_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rnd = random.Random(3)
    words = Counter()
    for _ in range(60):
        word = "".join(rnd.choices("abéß", k=rnd.randint(7, 12)))
        words[word] += 5000
        for _ in range(12):
            k = rnd.randrange(len(word))
            edit = rnd.choice([word[:k] + word[k + 1:], word[:k] + "b" + word[k:], word[:k] + "a" + word[k + 1:]])
            words[edit] += rnd.choice([3, 40, 400])
    words.update({"gewöhnlich": 5000, "gewöhnlic": 400, "gewöhnli": 9})
    words["a" * 3000] += 2000
    words["a" * 2999] += 9
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(rows).collect()}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: f if f and words[f] >= 10 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert any(form[f] for f in form.values() if f)
    assert got == {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Häuser-HÄUSER häuser2Straße", None, "", "ŁódźŁódź abcdef", "x" * 3_000_000]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.count_words(rows, min_length=6).collect()}
    assert got == {"häuser": 2, "hÄuser": 1, "straße": 1, "abcdef": 1, "x" * 3_000_000: 1}
    assert spelling.group_variants(spelling.count_words(rows.where("false"))).count() == 0
