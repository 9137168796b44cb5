"""Operators on documents against brute force over a small corpus with odd rows."""

import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from station_profiles.llm import language_model, mixing, near_duplicates, phrase_index, secret_scan, token_counts, token_records, toxicity
from tests.llm.corpus import PASSAGE, documents, empty


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).persist()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_token_counts_equal_the_library(spark, docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, vocabulary).collect()}
    want = {i: (len(t.encode()), n := len(library.encode(t, add_special_tokens=False).ids), n > 2048) for i, t in plain(docs).items()}
    assert got == want
    assert token_counts.count_tokens(empty(spark), vocabulary).count() == 0


def test_token_records_come_back_in_order(spark, docs, vocabulary, scratch):
    library = Tokenizer.from_file(vocabulary)
    index = token_records.write_token_records(docs, scratch, vocabulary, end_id=1)
    read = {r.doc_id: r for r in token_records.read_token_records(index, scratch).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_records.summarize_token_records(index, scratch).collect()}
    start = 0
    for i, text in sorted(plain(docs).items()):
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        assert (read[i].start, read[i].ids) == (start, ids)
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_records.write_token_records(empty(spark), f"{scratch}-none", vocabulary).count() == 0


def test_a_damaged_record_is_noticed():
    record = token_records.frame(b"payload")
    assert token_records.unframe(record) == b"payload"
    for i in range(len(record)):
        with pytest.raises(Exception):
            token_records.unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix_sources(docs, weights=(5, 2, 1), max_epochs=3).collect()  # "mix" is taken, so the new column is "mix_"
    words = {i: len(t.encode().split()) for i, t in plain(docs).items()}
    assert {r.doc_id: r.mix_["size"] for r in rows} == words
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.mix_["size"]
        taken[r.source] += r.mix_["size"] * r.mix_["copies"]
        targets[r.source] = r.mix_["target"]
        assert 0 <= r.mix_["copies"] <= 3
    weights = dict(zip(sorted((s for s in sizes if s), key=str.encode) + [None], (5, 2, 1, 5)))
    left, want = dict(sizes), {}
    while left:  # clamp and share out again, step by step
        level = (sum(sizes.values()) - sum(want.values())) / sum(weights[s] for s in left)
        full = [s for s in left if weights[s] * level > 3 * sizes[s]] or list(left)
        want |= {s: min(3 * sizes[s], weights[s] * level) for s in full}
        left = {s: n for s, n in left.items() if s not in full}
    assert targets == pytest.approx(want)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(words[r.doc_id] for r in rows if r.source == source) / 2 + 1
    assert mixing.mix_sources(empty(spark)).count() == 0


def brute_components(sets, linked):
    part = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if part[i] < part[j] and linked(sets[i], sets[j]):
                    part[j], changed = part[i], True
    return part


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups(spark, docs, size, percent):
    def shingles(text):
        w = text.encode().lower().split()
        return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()

    sets = {i: shingles(t) for i, t in plain(docs).items()}
    want = brute_components(sets, lambda a, b: bool(a and b) and 100 * len(a & b) >= percent * len(a | b))
    got = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(empty(spark)).count() == 0


def test_texts_at_the_edge_of_a_large_group_of_copies(spark):
    """Copies with changes from a small pool: some are linked only by changes they share."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = {0: " ".join(base)}
    for i in range(1, 400):
        words = list(base)
        for change in rng.sample(range(0, 120, 4), rng.choice([1, 1, 1, 2, 4, 5, 6, 7])):
            words[change] = f"c{change}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[k:k + 3]) for k in range(118)} for i, t in texts.items()}
    linked = lambda a, b: 100 * len(a & b) >= 85 * len(a | b)
    want = brute_components(sets, linked)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table, 3, 85).collect()} == want

    around = spark.createDataFrame([(0, 0, i, i) for i in texts if i], "a long, home long, b long, part long")
    found = {(r.a, r.b) for r in near_duplicates.pairs_by_differences(around, table, 3, 85).collect()}
    apart = {i for i in texts if not linked(sets[0], sets[i])}
    possible = {(a, b) for a in texts for b in texts if 0 < a < b and (a in apart or b in apart)}
    links = {(a, b) for a, b in possible if linked(sets[a], sets[b]) and sets[a] != sets[b]}
    assert links and links <= found and len(found) < len(possible) / 2


def test_passages(spark, docs):
    passages = spark.createDataFrame([(1, PASSAGE), (2, "ONE two"), (3, None), (4, "..."), (10, PASSAGE + " thirteen")], "item_id long, text string")
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(t.encode().lower())
    items = {r.item_id: split(r.text or "") for r in passages.collect()}
    index = phrase_index.index_phrases(docs)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in phrase_index.passage_hits(index, passages).collect()}
    for i, text in plain(docs).items():
        words, hit, found = split(text), set(), set()
        for item, codes in items.items():
            n = min(10, len(codes))
            for a in range(len(codes) - n + 1) if n else ():
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == codes[a:a + n]:
                        hit.update(range(b, b + n))
                        found.add(str(item))
        assert got[i] == (len(words), len(hit), sorted(found))
    shuffled = spark.createDataFrame([(5, "three two one")], "item_id long, text string")
    assert phrase_index.find_passages(index, shuffled).isEmpty()
    assert not phrase_index.find_passages(index, shuffled, slack=1).isEmpty()
    assert phrase_index.passage_hits(phrase_index.index_phrases(empty(spark)), passages).count() == 0


def test_secrets(spark):
    # Invented credentials.
    strong = "Zk3vQ9xT7bLm2WcR8nYp4HsD6fGj1KtA"
    texts = [None, "", f"é token = 'abcdefghijkl12' AKIAABCDEFGHIJKLMN {'0123456789abcdef' * 2}", f"use {strong} now",
             "internationalization_of_everything-else Some_Long_Identifier_Name", "password=short AKIASHORT deadbeef"]
    rows = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], texts[r.doc_id][s.start:s.stop]) for s in r.spans] for r in rows}
    assert found[2] == [("assign", "token = 'abcdefghijkl12"), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef" * 2)]
    assert found[3] == [("random", strong)]
    assert not (found[0] or found[1] or found[4] or found[5])


def test_secrets_among_many_ordinary_runs(spark):
    # Invented credentials of 24 characters, one in a thousand runs; the others are joined words.
    rng = random.Random(3)
    words = ("station temperature humidity reading profile cluster monthly yearly average median window stream report quality missing "
             "network airport weather record archive update backup server folder header parser handler request response").split()
    alphabets = (string.ascii_letters + string.digits, string.ascii_lowercase, string.ascii_uppercase + string.digits)
    secrets = {i: "".join(rng.choices(alphabets[i // 1000 % 3], k=24)) for i in range(0, 12_000, 1000)}
    joined = (lambda w: "_".join(w), lambda w: "".join(x.title() for x in w), lambda w: "/".join(w) + str(rng.randrange(100)), "".join, lambda w: "-".join(w).upper())
    ordinary = ["0123456789abcdefghijklmnopqrstuvwxyz", "x" * 30, "-" * 24, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"]
    runs = [secrets.get(i) or (ordinary[i] if 0 < i < 4 else joined[i % 5](rng.choices(words, k=4))) for i in range(12_000)]
    docs = spark.createDataFrame([(i, f"the {rng.choice(words)} is {run} here") for i, run in enumerate(runs)], "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.find_secrets(docs).where("size(spans) > 0").collect()}
    assert found == set(secrets)


def test_toxicity_finds_unseen_texts(spark):
    # Invented texts; "zorgwit" and "plimfut" stand for insults.
    rows = [(i, f"word{i} the {w} thing{i * 7} is here, and other{i * 3} too.", int(w != "nice"))
            for i, w in ((i, ("nice", "nice", "nice", "zorgwit", "plimfut")[i % 5]) for i in range(400))]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "you are a zorgwit!"), (902, "plain words")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (900, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.p for r in toxicity.score_toxicity(docs, model, "p").collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows)
    assert scores[901] >= 0.5 > max(scores[900], scores[902])
    plain_insult, negated = toxicity.clause_weight([(toxicity.INSULT, 3.0)]), toxicity.clause_weight([(toxicity.NEGATION, 0), (toxicity.INSULT, 3.0)])
    assert toxicity.clause_weight([(toxicity.INSULT, 3.0), (toxicity.TARGET, 0)]) > plain_insult > negated > 0


def test_toxicity_learns_rare_insults(spark):
    # Invented texts; "plimfut" and "zorgwit" stand for insults, the second one in under 1% of the toxic texts.
    insult = lambda i: "nice" if i % 5 else "zorgwit" if i % 1000 == 0 else "plimfut"
    rows = [(i, f"w{i} the {insult(i)} thing{i}", int(i % 5 == 0)) for i in range(10_000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    scores = {r.doc_id: r.p for r in toxicity.score_toxicity(docs, model, "p").collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows)


def test_language_model_beats_word_counts(spark, docs):
    marked = docs.selectExpr("*", "doc_id % 5 <> 1 trains")
    model = language_model.fit_language_model(marked, "trains")
    got = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    split = lambda t: [*t.encode().lower().split(), b""]
    counts = Counter(w for i, t in plain(docs).items() if i % 5 != 1 for w in split(t))
    total, types = counts.total(), len(counts)
    for i, text in plain(docs).items():
        words = split(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words))
        assert got[i].score < 0
    assert model.tokens == total
    none = empty(spark).selectExpr("*", "true trains")
    assert language_model.score_texts(none, language_model.fit_language_model(none, "trains")).count() == 0


def test_language_model_knows_word_order(spark):
    # Invented sentences; the held-out texts hold the same words in order and shuffled.
    rng = random.Random(3)
    chains = [" ".join(f"w{(start * 7 + i * i) % 90}" for i in range(12)) for start in range(40)]
    texts = [" ".join(rng.sample(chains, 5)) for _ in range(200)]
    shuffled = [" ".join(rng.sample(t.split(), 60)) for t in texts[:50]]
    rows = [(i, t, i >= 50) for i, t in enumerate(texts)] + [(1000 + i, t, False) for i, t in enumerate(shuffled)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trains boolean")
    got = {r.doc_id: r for r in language_model.score_texts(docs, language_model.fit_language_model(docs, "trains")).collect()}
    for i in range(50):
        assert got[i].base_score == pytest.approx(got[1000 + i].base_score)
        assert got[i].score > got[1000 + i].score + 10


def test_copies_with_changes_of_their_own_are_few_candidates(spark):
    """Copies that all miss the threshold share places they changed, not what they wrote there."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(70)]
    texts = {0: base}
    for i in range(1, 300):
        texts[i] = list(base)
        for change in rng.sample(range(70), rng.randint(1, 8)):
            texts[i][change] = f"c{i}-{change}"
        del texts[i][(start := rng.randrange(66)) : start + rng.choice([0, 0, 2, 4])]
    texts[300] = [*texts[299][:-1], "end"]
    sets = {i: {tuple(t[k:k + 3]) for k in range(len(t) - 2)} for i, t in texts.items()}
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    far = {i for i in texts if not linked(0, i)}
    want = {(a, b) for a in texts for b in texts if 0 < a < b and (a in far or b in far) and linked(a, b)}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    around = spark.createDataFrame([(0, 0, i, i if i in far else 0) for i in texts if i], "a long, home long, b long, part long")
    got = {(r.a, r.b) for r in near_duplicates.pairs_by_differences(around, table, 3, 85).collect()}
    assert len(far) > 200 and (299, 300) in want and want <= got
    assert len(got) < 2 * len(texts)
