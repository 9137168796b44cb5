"""Page text from templates, and near-duplicate vectors against brute force."""

import math
import time

import numpy as np

from station_profiles.llm import embedding_duplicates, page_text


def test_page_text(spark):
    # Invented pages of two layouts: one marks its article, one has plain containers.
    head = '<html><head><title>No</title><script>"<p>no</p>"</script></head><body><nav><a href=/>menu</a></nav>'
    article = head + '<div class="ad">buy</div><article><h1>T &amp; {0}</h1><p>a <b>b</b>c<br>d\n e &lt;{0}&gt;<p>3 < 4<div class="comments"><p>no</p></div></article><footer>f'
    plain = '<body><div id="top">Welcome to our site</div><div class="x"><p>Long story number {0} ' + "with words " * 20 + "</p></div></body>"
    rows = [(i, f"http://a.example/{i}", article.format(i)) for i in range(10)] + [(20 + i, f"https://b.example:80/{i}", plain.format(i)) for i in range(10)]
    rows += [(90, None, None), (91, "x", ""), (92, "http://a.example/z", "<nav>only menu</nav>")]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"T & {i}\na bc d e <{i}>\n3 < 4" for i in range(10))
    assert all(got[20 + i] == f"Long story number {i} " + " ".join(["with words"] * 20) for i in range(10))
    assert got[90] == got[91] == got[92] == ""


def test_page_text_in_containers_with_misleading_names(spark):
    # Invented pages; class and id name neighbours of the article.
    story = "Long story number {0} " + "with words " * 20
    layouts = {
        "a": '<div class="content has-sidebar"><article><h1>T{0}</h1><p>' + story + '</article><div class="sidebar">about us</div></div>',
        "b": '<div id="page-with-header"><div class="header"><h1>My site</h1></div><div class="post"><div class="post-header"><h1>T{0}</h1>by me</div>'
             '<div class="text"><p>' + story + '</div></div><div class="comments"><p>me too</div></div>',
        "c": '<form id="f"><article><div class="post-header"><h1>T{0}</h1></div><p>' + story + '<div class="comments"><p>no</div></article></form>',
    }
    rows = [(i * 10 + ord(k), f"http://{k}.example/{i}", f"<html><head><body>{page.format(i)}") for k, page in layouts.items() for i in range(5)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 15
    for r in got:
        i = r.url[-1]
        assert r.text == f"T{i}\n{story.format(i).strip()}"


def test_subjects_and_quotes_in_tags():
    """Invented pages: names that only sound like a sidebar's, and quotes that aren't closed."""
    prose = "A long enough first paragraph of the article. " * 3
    text = lambda inner: page_text.slot_text(f"<body><article><p>{prose}</p>{inner}</article></body>", None, ())[len(prose):]
    assert text('<div class="social-policy"><p>Short section.</p></div>') == "Short section."
    assert text('<div class="social share"><p>Tell your friends</p></div><div class="ad-banner">Buy</div>') == ""
    assert text("<p title=it's>Don't stop</p>") == "Don't stop"
    assert text('<p title="abc>one</p>') == "one"
    assert text('<p title="a > b" id = \'x>y\'>two</p>') == "two"
    start = time.perf_counter()
    long = text("<b " * 300_000 + '"' + "<p title=\"x" * 1000)
    assert time.perf_counter() - start < 5 and not long


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    rows = [(i, int(i % 2), (centres[i % 40] + rng.normal(size=24) * (0.0, 0.05, 0.14)[i % 3]).tolist()) for i in range(600)]
    odd = [(600, None, rows[0][2]), (601, 0, None), (602, 0, [0.0] * 24), (603, 0, [math.nan] * 24), (604, 0, [None] * 24), (605, 0, [math.inf] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    unit = np.array([r[2] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[1] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    part = np.arange(600)
    while not np.array_equal(part, new := np.array([part[row].min() for row in linked])):
        part = new
    want = {i: (int(linked[i].sum()) - 1, int(part[i])) for i in range(600)} | {r[0]: (0, r[0]) for r in odd}
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.near_duplicate_vectors(table).collect()}
    assert got == want and max(n for n, _ in want.values()) > 3
    assert embedding_duplicates.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_several_lengths_and_a_common_one(spark, monkeypatch):
    """Made-up vectors: one occurs 3,000 times, others are near it, some are shorter."""
    rng = np.random.default_rng(2)
    common = rng.normal(size=16)
    values = [common] * 3000 + [common + rng.normal(size=16) * 0.02 for _ in range(20)] + [common[:8]] * 3 + [common[:1]] * 2 + [-common]
    rows = [(int(i), 7, values[j].tolist()) for i, j in enumerate(rng.permutation(len(values)))]
    table = spark.createDataFrame(rows + rows[:5], "vec_id long, label int, embedding array<double>")
    kinds = {i: (len(v), v[0] > 0) for i, _, v in rows}
    alike = {k: [i for i in kinds if kinds[i] == k] for k in set(kinds.values())}
    saved, tables = embedding_duplicates.saved, {}
    monkeypatch.setattr(embedding_duplicates, "saved", lambda table, name: tables.setdefault(name, saved(table, name)))
    got = embedding_duplicates.near_duplicate_vectors(table).collect()
    assert len(got) == len(rows) + 5
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (len(alike[k]) - 1, min(alike[k])) for i, k in kinds.items()}
    # 24 different vectors, however often they occur.
    assert tables["visits"].count() == 24 * 4 * embedding_duplicates.TABLES
