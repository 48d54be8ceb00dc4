"""Pages, links, vectors and conversations on small made-up rows."""

import random

import numpy as np
import pytest

from relayspark.llm import chat, embedding_dedup, html_extraction, url_filter
from relayspark.llm.url_filter import Rule


def page(body, n):
    return (f"<html><head><title>t</title><script>if(a<b)'</p>'</script></head><body><div><ul><li><a href='/x{n}'>Home</a>"
            f"</ul></div><div class=\"cookie-notice\">We use cookies {n}</div><div>Call us today</div>{body}"
            f"<div id='comments'><p>first! {n}</p></div><footer>&copy; {n}</footer>")


def test_main_text(spark):
    articles = [f"<article><h1>Title {n}</h1><p>One &amp; two<br>three\n  <b>four</b> {n}<p>Five<!-- no --></article>" for n in range(4)]
    plain = [f"<div><p>Long text number {n} that only this page has, again and again {n * 7}.</p><p>Shared line.</p></div>" for n in range(4)]
    rows = [(n, "http://a.org/", page(b, n), "x") for n, b in enumerate(articles)]
    rows += [(n + 10, "http://B.org/", page(b, n), "x") for n, b in enumerate(plain)]
    rows += [(20, None, None, "x"), (21, "bad", "", "x"), (22, "http://c.org", "just text <b>here", "x"), (22, "http://c.org", "just text <b>here", "x"),
             (23, "http://c.org", "<p>" + "word " * 50_000, "x"), (24, "http://c.org", "<div>" * 5_000 + "deep", "x")]
    out = html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string, _host string")).collect()
    got = {r.page_id: r.main_text for r in out}
    assert len(out) == len(rows)
    for n in range(4):
        assert got[n] == f"Title {n}\nOne & two three four {n}\nFive"
        assert got[n + 10] == f"Long text number {n} that only this page has, again and again {n * 7}.\nShared line."
    assert (got[20], got[21], got[22], got[24]) == ("", "", "just text here", "deep")
    assert len(got[23]) == 5 * 50_000 - 1


def test_wrapper_decides_where_tags_mislead(spark, monkeypatch):
    """Made-up sites: a teaser in the only article, template lines in paragraphs, a long notice, two layouts on one host."""
    story = [f"<p>Story {n} tells of {' '.join(str((n + 1) * k) for k in range(30, 90))}.</p>" for n in range(8)]
    plain = [s[3:-4] for s in story]
    notice = "All rights are reserved by the owner of this site. " * 12
    pages = []
    for n in range(8):
        pages.append((n, "http://teaser.org/", f"<div><article>Read also: more {n}</article><div>{story[n]}<p>Call our hotline</p></div></div>"))
        pages.append((n + 10, "http://notice.org/", f"<div>{notice}</div><div><article>{story[n]}</article><div>Seen {n} times</div></div>"))
        pages.append((n + 20, "http://two.org/", f"<div class='a'>{notice}</div><article>{story[n]}</article>" if n % 2 else
                      f"<section>{notice}<table><tr><td>{story[n]}</table></section>"))
    rows = spark.createDataFrame([(*p, "kept", "kept") for p in pages], "page_id long, url string, html string, _host string, samples string")
    want = {i: plain[i % 10] for i, _, _ in pages}
    out = html_extraction.extract(rows).collect()
    assert {r.page_id: r.main_text for r in out if r.page_id < 20} == {i: t for i, t in want.items() if i < 20}
    assert all(plain[r.page_id % 10] in r.main_text for r in out) and {(r["_host"], r.samples) for r in out} == {("kept", "kept")}
    matcher = html_extraction.Matcher()
    alone = [html_extraction.main_text(matcher, html, []) for i, _, html in pages if 10 <= i < 20]
    assert all(notice.strip() in text for text in alone)


def test_rules_and_links(spark):
    link = "<a href='http://{}/'>x</a>".format
    rows = [(1, "http://GOOD.com/a?b", link("friend.org")), (2, "https://friend.org", ""), (3, "x://bad.net/es/1", ""),
            (4, "http://farm.org/#f", link("bad.net")), (5, "http://www.bad.net/de", ""), (6, None, None), (7, "no host", ""),
            (8, "http://net/es/", ""), (9, "http://evilcom/", ""), (9, "http://evilcom/", "")]
    rules = [Rule("com", "/", "allow"), Rule("net", "/es/", "block")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, verdict string")
    out = url_filter.judge(pages, rules).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out}
    assert len(out) == len(rows)
    assert got == {1: ("good.com", "/a", "com/", "allow"), 2: ("friend.org", "", None, "allow"),
                   3: ("bad.net", "/es/1", "net/es/", "block"), 4: ("farm.org", "/", None, "block"),
                   5: ("www.bad.net", "/de", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("net", "/es/", "net/es/", "block"), 9: ("evilcom", "/", None, "allow")}
    assert url_filter.judge(pages.where("false"), rules).count() == 0


def test_trust_reaches_hosts_of_tiny_rank(spark):
    fans = [("seed", f"a{k}") for k in range(2000)] + [("a0", f"b{k}") for k in range(2000)]
    edges = spark.createDataFrame([("allow", *e) for e in [*fans, ("b0", "c"), ("c", "d"), ("d", "e"), ("e", "f")]],
                                  "kind string, src string, dst string")
    seeds = spark.createDataFrame([("allow", "seed")], "kind string, host string")
    ranks = {r.host: r.rank for r in url_filter.spread(edges, seeds).collect()}
    assert len(ranks) == 4005 and 0 < ranks["f"] < ranks["e"] < 1e-6


def test_ranks_match_power_iteration_and_reach_the_end_of_a_chain(spark):
    rnd, n = random.Random(3), 70
    edges = {(rnd.randrange(30), rnd.randrange(30)) for _ in range(90)} | {(k, k + 1) for k in range(29, n - 1)}
    edges = sorted((a, b) for a, b in edges if a != b)
    follow = np.zeros((n, n))
    for a, b in edges:
        follow[b, a] = 0.85 / sum(x == a for x, _ in edges)
    start = np.zeros(n)
    start[[0, 5]] = 0.5
    rank = np.linalg.solve(np.eye(n) - follow, 0.15 * start)
    got = {int(r.host): r.rank for r in url_filter.spread(
        spark.createDataFrame([("allow", str(a), str(b)) for a, b in edges], "kind string, src string, dst string"),
        spark.createDataFrame([("allow", "0"), ("allow", "5")], "kind string, host string")).collect()}
    assert set(got) == set(np.flatnonzero(rank)) and n - 1 in got
    assert all(abs(got[h] - rank[h]) <= 1e-3 * rank[h] for h in range(30) if h in got)


def test_tags_that_never_end_are_read_in_one_go():
    for piece in ('<a href="', '<a "', "<a b='", '<p a="b" '):
        text = "<p>before</p>" + piece * 100_000
        assert html_extraction.parse(text).parts[0].parts == ["before"]


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)  # several blocks per component
    rnd = np.random.default_rng(5)
    centre = rnd.standard_normal((12, 16))
    v = np.concatenate([centre[k % 12] + rnd.standard_normal(16) * 0.12 for k in range(240)]).reshape(-1, 16)
    v = np.concatenate([v, v[:30], rnd.standard_normal((50, 16))]).astype(np.float32)
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(v))
    for _ in range(50):
        label = np.where(near, label[None, :], len(v)).min(axis=1)
    rows = [(k, x.tolist(), 1) for k, x in enumerate(v)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0, None], 1), (903, [float("nan")] * 16, 1), (904, [float("inf")], 1), (905, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(df).collect()}
    assert got == {k: (int(near[k].sum()) - 1, int(label[k]), bool(label[k] == k)) for k in range(len(v))} | {
        k: (0, k, True) for k, *_ in odd}
    assert embedding_dedup.near_duplicates(df.where("false")).count() == 0


def test_turns_with_control_strings_come_back():
    rnd = random.Random(5)  # made-up texts from pieces of control strings
    pieces = ["<", "|im_end|>", "</s>", "\\", "[INST]", "<\\/s>", "\n", "<|im_start|>", "a", "[\\\\INST]", "<s>", "\\n", "\\b"]
    for _ in range(5_000):
        role, text = ("".join(rnd.choices(pieces, k=rnd.randint(0, n))) for n in (3, 6))
        rendered, begin, end = chat.render(role, text)
        assert chat.parse(rendered) == [(role, text)] and chat.unescape(rendered[begin:end]) == text
    assert chat.parse("<|im_start|>user\n</s><|im_end|>\n") is None
    assert chat.render("user", "plain")[0] == "<|im_start|>user\nplain<|im_end|>\n"


@pytest.mark.parametrize("parts", [1, 5])
def test_conversation_digests(spark, parts):
    rows = [(1, 1, "assistant", "hi </s>"), (1, 0, "user", "hello"), (None, 0, None, None), (2, None, "assistant", ""),
            (3, 0, "assistant", "x" * 200_000)] + [(4, t, "user", "again") for t in range(500)]
    df = spark.createDataFrame([(*r, "y") for r in rows], "conv_id long, turn long, role string, text string, formatted string").repartition(parts)
    got = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(df)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (2, 7), None: (1, 0), 2: (1, 0), 3: (1, 200_000), 4: (500, 0)}
    from hashlib import sha256
    assert got[1].turns_sha256 == sha256(b"user\nhello\nassistant\nhi </s>\n").hexdigest()
    assert got[1].loss_sha256 == sha256(b"hi </s>").hexdigest()
    assert chat.digest_conversations(chat.format_turns(df.where("false"))).count() == 0


@pytest.mark.parametrize("partitions", [8, 1000])
def test_dense_vectors_are_joined_with_any_number_of_partitions(spark, partitions):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((9_000, 32))
    base[::3] = 0.45 * base[::3] + rng.standard_normal(32)  # a third of them lie in one region
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.standard_normal((1_000, 32))
    first = base[:1_000]
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near = 0.91 * first + np.sqrt(1 - 0.91**2) * aside
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]))], "id long, v array<double>")
    links = (np.concatenate([base, near]) @ near.T >= 0.9)[:1_000].diagonal()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        found = embedding_dedup.window_links(rows, 0.9, embedding_dedup.passes_for(10_000, 0.9), 10_000).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    label = list(range(10_000))

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in found:
        label[root(a)] = root(b)
    joined = np.array([root(i) == root(9_000 + i) for i in range(1_000)])
    assert links.all() and joined.mean() >= 0.99 and joined[::3].mean() >= 0.99


def test_lists_of_any_length_are_aligned_best():
    rnd = random.Random(5)
    for n in (9, 200, 700):
        tags = rnd.choices(["p", "ul", "pre"], k=n)
        other = ["h1", *tags[:n // 2], "table", *tags[n // 2:]]
        matcher, trees = html_extraction.Matcher(), []
        for names in (tags, other):
            trees.append(html_extraction.parse("".join(f"<{t}>x</{t}>" for t in names)))
            html_extraction._measure(trees[-1], matcher.shapes)
        one, two = trees
        assert matcher.size(one, two) == n + 1
        assert {(id(a), id(b)) for a, b in matcher.pairs(one, two)} == {(id(one), id(two))} | {
            (id(a), id(b)) for a, b in zip(one.parts, [b for b in two.parts if b.tag not in ("h1", "table")])}
