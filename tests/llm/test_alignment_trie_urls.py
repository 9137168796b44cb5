"""Token alignment, prefix trie and URL filter against plain Python."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from station_profiles.llm import prefix_trie, queries, token_alignment, url_filter
from station_profiles.llm.word_pieces import byte_letters
from tests.llm.corpus import documents, empty

STRANGE = ["a▁b", "<s>it's</s> <|endoftext|>", "  two  spaces ", "nul\x00 \n\t x", "é e\u0301 ½ ﬁ 　", "🙂👩\u200d👧 漢字かな", "<0x41>", "ÀÿŁƟȺɏ 'S 12ab"]


def tables(spark, folder, **named):
    for name, df in named.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def aligned(text, a, b):
    """Groups and links of a text, found by comparing all token ends."""
    byte = {c: i for i, c in byte_letters().items()}
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
    parts_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
    if not text or not b"".join(parts_a) == b"".join(parts_b) == b" " + text.encode():
        return 0, 0, "", []
    end = lambda parts: [len(b"".join(parts[:i + 1])) for i in range(len(parts))]
    ends_a, ends_b = end(parts_a), end(parts_b)
    groups, before = [], 0
    for e in ends_a:
        if e in ends_b:
            inside = lambda ids, ends: ",".join(str(i) for i, x in zip(ids, ends) if before < x <= e)
            groups.append(inside(ids_a, ends_a) + "|" + inside(ids_b, ends_b))
            before = e
    links = [(i, j) for i, x in zip(ids_a, ends_a) for j, y in zip(ids_b, ends_b) if x == y]
    return len(ids_a), len(ids_b), ";".join(groups), links


def test_aligned_tokens(spark, scratch, monkeypatch):
    rows = [r for r in documents(spark).collect() if r.doc_id != 1003]
    rows += [(2000 + i, t, None, None) for i, t in enumerate(STRANGE)] + rows[:2]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix string").repartition(5)
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = [(r[0], *aligned(r[1] or "", a, b)) for r in rows]
    counts = Counter(link for f in found for link in f[4])
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    expected = sorted(
        (doc, n_a, n_b, groups.count("|"), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "") for doc, n_a, n_b, groups, links in found)
    folder = tables(spark, scratch, documents=docs)
    assert sorted(map(tuple, queries.aligned_tokens(spark, folder).collect())) == expected
    rate = token_alignment.rate_links  # most links outside the common pairs
    monkeypatch.setattr(token_alignment, "rate_links", lambda aligned: rate(aligned, frequent=20))
    assert sorted(map(tuple, queries.aligned_tokens(spark, folder).collect())) == expected


def test_alignment_of_no_texts_and_long_ones(spark, scratch):
    assert queries.aligned_tokens(spark, tables(spark, scratch + "/none", documents=empty(spark))).count() == 0
    long = spark.createDataFrame([(1, "long text " * 100_000)], "doc_id long, text string")
    row, = queries.aligned_tokens(spark, tables(spark, scratch + "/long", documents=long)).collect()
    assert row.n_a == row.n_b == row.n_groups == row.n_links == 200_001


def turns():
    """Invented conversations: common openings, copies, ties and repeats."""
    rng = random.Random(3)
    rows = []
    for conv in range(300):
        length = rng.choice([1, 2, 2, 3, 9]) if conv % 3 else 2
        for turn in range(length):
            text = "hello" if conv % 3 == 0 or turn == 0 and rng.random() < 0.5 else rng.choice(["yes", "no", "naïve", None])
            rows.append((conv, turn or None, ("user", "bot", None)[turn % 3], text, "x"))
    return rows + [(5, 50, "user", "again", "x"), (5, 50, "user", "again", "x"), (None, 1, "user", "lost", "x")]


@pytest.mark.parametrize("width", [1 << 16, 1 << 20])
def test_prefix_trie(spark, width, monkeypatch):
    monkeypatch.setattr(prefix_trie, "sketch_width", lambda prefixes, most: width)
    table = spark.createDataFrame(turns(), "conv_id long, turn int, role string, text string, depth string").repartition(6)
    silent = spark.createDataFrame([(-7,), (1000,), (5,)], "conv_id long")
    ordered = defaultdict(list, {-7: [], 1000: []})
    for conv, turn, role, text, _ in sorted((r for r in turns() if r[0] is not None), key=lambda r: (r[0], r[1] or 0)):
        ordered[conv].append((role or "", text or ""))
    nodes = defaultdict(list)
    for conv in sorted(ordered):
        for depth in range(len(ordered[conv]) + 1):
            nodes[tuple(ordered[conv][:depth])].append(conv)
    below = lambda node: [n for n in nodes if n[:len(node)] == node]
    children = lambda node: [n for n in nodes if len(n) == len(node) + 1 and n[:-1] == node]
    expected = sorted(
        (m[0], len(n), nodes[n[:-1]][0] if n else -1000, len(m), len(children(n)), sum(not children(x) for x in below(n)),
         sum((len(nodes[x]) - 1) * len(x[-1][1].encode()) for x in below(n) if x),
         hashlib.sha256(",".join(str(c) for c in m if len(ordered[c]) == len(n)).encode()).hexdigest()) for n, m in nodes.items())
    found = prefix_trie.build_prefix_trie(table, silent).fillna(-1000, ["parent_conv_id"])
    assert sorted(map(tuple, found.collect())) == expected


def test_trie_of_nothing_and_of_one_long_conversation(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie.build_prefix_trie(spark.createDataFrame([], schema)).count() == 0
    one = spark.createDataFrame([(1, i, "user", "again " * 1000) for i in range(500)], schema)
    found = prefix_trie.build_prefix_trie(one).collect()
    assert sorted(r.depth for r in found) == list(range(501)) and {(r.n_convs, r.n_leaves, r.saved_tokens) for r in found} == {(1, 1, 0)}


def pages(spark, urls, html="<p>buy cheap watches online and free news for the best city</p>"):
    rows = [(i, u, f"<script>casinox</script>{html}") for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_rules_and_parts_of_addresses(spark, scratch):
    urls = ["http://Example.ORG/es/x?q#f", "https://a.example.org/en/12", "https://example.org/en/2", "x://b.com/de/?/fr/", "http://com/fr/é#a://b.org/",
            "http://badexample.org/es/", "http://org", "http://example.net/de/", "HTTP://È.com/", "no address", "", None, "://only", "http://example.org/en/1\n2"]
    found = {r.page_id: r for r in queries.judged_urls(spark, tables(spark, scratch, pages=pages(spark, urls))).collect()}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        rest = rest.split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [r for r in queries.URL_RULES
                if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and (slash + path).startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert (found[i].host, found[i].path, found[i].rule) == (host, slash + path, rule)
        assert found[i].verdict == queries.URL_RULES.get(rule, "allow")


def test_words_are_cut_where_their_frequencies_say():
    split = url_filter.word_splitter({"cheap": 50, "watches": 20, "essex": 5, "he": 900, "the": 2000, "ap": 1, "rapist": 1, "therapist": 9})
    for word, parts in {"cheapwatches": ["cheap", "watches"], "essex": ["essex"], "therapist": ["therapist"], "casinocheap": ["casino", "cheap"], "": []}.items():
        assert list(split(word)) == parts


def test_unseen_sites_are_judged_by_their_words(spark):
    rng = random.Random(4)
    wanted, company = ["city", "news", "the", "best", "and"], ["free", "cheap", "online", "watches"]
    bad = [f"http://{rng.choice(['casino', 'poker', 'pills'])}{rng.choice(company)}{i}.net/{rng.choice(company)}" for i in range(60)]
    good = [f"http://{rng.choice(wanted)}{rng.choice(wanted)}{i}.net/{rng.choice(wanted)}" for i in range(300)] + ["http://citynews.net/a"] * 500
    model = url_filter.fit_url_model(pages(spark, bad + good))
    unseen = [f"http://{a}{b}.net/{c}" for a in company for b in company for c in company if a != b]  # never with a word of the list
    clean = [f"http://{a}{b}.net/{c}" for a in wanted for b in wanted for c in wanted]
    verdicts = lambda urls: Counter(r.verdict for r in url_filter.judge_urls(pages(spark, urls), model, {}).collect())
    assert verdicts(unseen) == {"block": len(unseen)} and verdicts(clean) == {"allow": len(clean)}
    assert url_filter.judge_urls(pages(spark, []), url_filter.fit_url_model(pages(spark, [])), {}).count() == 0
