"""The queries on whole tables against plain Python: every column, folds and digests included."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from station_profiles.llm import queries
from station_profiles.session import new_work_dir
from tests.llm.corpus import PASSAGE, SCHEMA, documents

# Invented credentials.
CREDENTIALS = ["é API_KEY: \"abcdefghijkl12\" AKIAABCDEFGHIJKLMN " + "0123456789abcdef" * 2, "password=0123456789abcdef0 token=short passwd = 'aaaaaaaaaaaa"]
ITEMS = [(2, PASSAGE), (10, PASSAGE.upper() + "!"), (3, "one two"), (4, ""), (5, None), (6, "words that no text holds")]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def fold(i):
    return zlib.crc32(str(i).encode()) % 5


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_dir(spark, "corpus")
    secrets = spark.createDataFrame([(2000 + i, t, "web", None) for i, t in enumerate(CREDENTIALS)], SCHEMA)
    documents(spark).union(secrets).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows(table, *columns):
    """The named columns by the first one; no row may come twice."""
    found = table.select(*columns).collect()
    by_id = {r[0]: tuple(r[1:]) for r in found}
    assert len(by_id) == len(found)
    return by_id


def test_benchmark_leaks(spark, folder, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows = defaultdict(set)
    for item, text in ITEMS:
        w = split(text)
        for i in range(max(len(w) - 9, min(len(w), 1))):
            windows[tuple(w[i : i + 10])].add(str(item))
    want = {}
    for i, text in texts.items():
        w, hit, items = split(text), set(), set()
        for size in {len(k) for k in windows}:
            for a in range(len(w) - size + 1):
                if found := windows.get(tuple(w[a : a + size])):
                    hit.update(range(a, a + size))
                    items |= found
        want[i] = (len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert rows(queries.benchmark_leaks(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
    assert {n for _, _, n, _, _ in want.values()} == {0, 1, 3}


def test_near_duplicate_documents(spark, folder, texts):
    sets = {i: {tuple(w[a : a + 3]) for a in range(max(len(w) - 2, 1))} if (w := words(t)) else set() for i, t in texts.items()}
    part = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            part[a] = part[b] = min(part[a], part[b])
    got = rows(queries.near_duplicate_documents(spark, folder), "doc_id", "n_shingles", "component_id", "kept")
    assert got == {i: (len(s), part[i], part[i] == i) for i, s in sets.items()}


def test_source_mix(spark, folder, texts):
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sizes = {i: len(words(t)) for i, t in texts.items()}
    order = sorted(set(sources.values()), key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = {s: sum(n for i, n in sizes.items() if sources[i] == s) for s in order}
    target, open_ = {}, set(order)
    while open_:
        rest = sum(full.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * full[s]}
        target |= {s: 3 * full[s] for s in over} if over else share
        open_ = open_ - over if over else set()
    got = rows(queries.source_mix(spark, folder), "doc_id", "size", "source_size", "target", "taken")
    assert got == rows(queries.source_mix(spark, folder), "doc_id", "size", "source_size", "target", "taken")
    assert got.keys() == texts.keys()
    taken = Counter()
    for i, (size, source_size, wanted, words_taken) in got.items():
        assert (size, source_size) == (sizes[i], full[sources[i]]) and wanted == pytest.approx(target[sources[i]])
        assert words_taken <= 3 * size and (words_taken % size == 0 if size else not words_taken)
        taken[sources[i]] += words_taken
    for s in order:
        assert abs(taken[s] - target[s]) <= max(n for i, n in sizes.items() if sources[i] == s)


def test_token_queries(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: library.encode(texts[i], add_special_tokens=False).ids for i in sorted(texts)}
    start, records = 0, {}
    for i, own in ids.items():
        records[i] = (start, len(own) + 1, zlib.crc32(np.array([*own, 1], "<u4").tobytes()))
        start += len(own) + 1
    assert rows(queries.document_token_records(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == records
    counts = rows(queries.document_token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit")
    assert counts == {i: (len(texts[i].encode()), len(own), len(own) > 2048) for i, own in ids.items()}


def test_document_secrets(spark, folder, texts):
    kinds = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
             "access": ("AKIA[A-Z0-9]+", 0, 0, 18), "hex": ("[0-9a-f]+", 0, 0, 16)}
    want = {}
    for i, text in texts.items():
        spans = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, flags, group, least)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text, flags) if len(m[group]) >= least)
        want[i] = (*(sum(n == k for _, n, _ in spans) for k in range(3)), sha(",".join(s for *_, s in spans)))
    assert rows(queries.document_secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want
    assert want[2000][:3] == (1, 1, 1) and want[2001][:3] == (2, 0, 1)


def test_document_log_probabilities(spark, folder, texts):
    tokens = {i: [*words(t), ""] for i, t in texts.items()}
    known = Counter(w for i, own in tokens.items() if fold(i) != 1 for w in own)
    total = sum(known.values())
    got = rows(queries.document_log_probabilities(spark, folder), "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert got.keys() == texts.keys()
    for i, own in tokens.items():
        *counts, base, score = got[i]
        assert counts == [fold(i) == 1, len(own), sum(w in known for w in own), total]
        assert base == pytest.approx(sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in own))
        assert -math.inf < score < 0


def test_document_toxicity(spark):
    # Invented texts; "zorgwit" stands for an insult.
    path = new_work_dir(spark, "labelled")
    made = [(i, f"word{i} you are a {('nice', 'zorgwit')[i % 3 == 0]} thing{i * 7}, and other{i * 3} too.") for i in range(300)] + [(900, None), (901, "")]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    # Labels of the held-out fold are wrong on purpose: nothing may be learned from them.
    labels = [(i, int((i % 3 == 0) != (fold(i) == 0))) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    got = rows(queries.document_toxicity(spark, path), "doc_id", "held_out", "score", "predicted")
    assert got.keys() == {i for i, _ in made}
    for i, (held_out, score, predicted) in got.items():
        assert held_out == (fold(i) == 0) and 0 <= score <= 1 and predicted == (score >= 0.5) == (i < 300 and i % 3 == 0)


def test_page_and_vector_queries(spark):
    path = new_work_dir(spark, "pages")
    pages = [(i, f"http://a.example/{i}", f"<body><nav>menu</nav><article><h1>Tïtle 😀 {i}</h1><p>a&amp;b\n c</article>") for i in range(9)] + [(9, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    got = rows(queries.page_main_text(spark, path), "page_id", "url", "text", "n_chars")
    assert got == {i: (url, text := f"Tïtle 😀 {i}\na&b c" if html else "", len(text)) for i, url, html in pages}
    vectors = [(5, 1, [1.0, 0.0]), (3, 1, [2.0, 0.1]), (4, 2, [1.0, 0.0]), (8, 1, [1.0, 0.0]), (9, 1, None)]
    spark.createDataFrame(vectors, "vec_id long, label int, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    got = rows(queries.near_duplicate_embeddings(spark, path), "vec_id", "n_links", "component_id", "kept")
    assert got == {3: (2, 3, True), 5: (2, 3, False), 8: (2, 3, False), 4: (0, 4, True), 9: (0, 9, True)}
