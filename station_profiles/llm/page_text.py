"""Main text of web pages by templates deduced from the pages of each host.

Pages of a host come from one template.  Its parts show in how often they occur:
tokens that belong together have the same occurrence vector, the list of their
counts over all pages.  Here a token is a container element with its way down from
the page's root, or a block of text at its place.  Tokens with equal vectors form
an equivalence class.  The class that every page has once is the frame of the
template; classes nest as their containers do.  What the template leaves open are
slots, and the slot that holds most of the host's prose holds the articles.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from station_profiles.llm.tables import saved

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|noscript|template|svg|iframe|title|select|button|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    # A quote delimits a value right after the equals sign only; a value left open ends with its tag.
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)", re.I | re.S)
CONTAINERS = frozenset("body main article section div nav header footer aside form ul ol table figure blockquote dl menu dialog head".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li tr dt dd pre hr address figcaption caption html details summary fieldset".split())
SPACES = frozenset(("br", "td", "th"))
ARTICLES = frozenset(("article", "main"))
#: Elements that never hold article text, and names in class, id and role that hint at the same for others.
OTHERS = frozenset("nav footer aside menu dialog head".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored banner sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer header masthead notice cookie cookies consent comment comments disqus share sharing social related newsletter "
    "subscribe popup modal login search pagination complementary contentinfo".split())
#: Readers' comments can be longer than the article.
COMMENTS = frozenset("comment comments disqus".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PARTS = re.compile(r"[^a-z]+")


class Hint:
    """A container that may hold other things than the article, and the next one around it."""

    __slots__ = ("around", "never", "header", "comments", "prose", "article", "titled")

    def __init__(self, around: Hint | None, never: bool, header: bool, comments: bool):
        self.around, self.never, self.header, self.comments = around, never, header, comments
        self.prose, self.article, self.titled = 0, False, False

    def chain(self) -> Iterator[Hint]:
        hint = self
        while hint:
            yield hint
            hint = hint.around

    def misleads(self, prose: int) -> bool:
        """Whether the container holds the article all the same: its element, or
        most of the page's prose."""
        if self.never or self.article:
            return not self.never
        return 0 < prose <= 2 * self.prose and (not self.comments or self.titled or 9 * prose <= 10 * self.prose)


class Block:
    __slots__ = ("path", "text", "linked", "article", "hint", "title")

    def __init__(self, path: str, text: str, linked: int, article: bool, hint: Hint | None, title: bool):
        self.path, self.text, self.linked, self.article, self.hint, self.title = path, text, linked, article, hint, title

    @property
    def prose(self) -> int:
        return max(len(self.text) - 2 * self.linked, 0)


def _hint(tag: str, names: list[str], article: bool, around: Hint | None) -> Hint | None:
    if tag == "body":
        return None
    found = set() if tag in ARTICLES else set(names) & OTHER_NAMES
    if tag == "header":
        found.add(tag)
    if article:
        found.discard("header")  # it's the article's own
    if tag in OTHERS or tag == "form" or found:
        return Hint(around, tag in OTHERS, found == {"header"}, not COMMENTS.isdisjoint(found))
    return around


def _without_others(blocks: list[Block]) -> list[Block]:
    """Blocks outside of containers that are rightly said to hold other things;
    of a header, the main heading stays as a title."""
    for b in blocks:
        for hint in b.hint.chain() if b.hint else ():
            hint.prose += b.prose
    prose = sum(b.prose for b in blocks)
    kept = []
    for b in blocks:
        others = [h for h in b.hint.chain() if not h.misleads(prose)] if b.hint else []
        b.title = b.title and bool(others)
        if not others or b.title and all(h.header for h in others):
            kept.append(b)
    return kept


def _names(rest: str) -> list[list[str]]:
    """The parts of each name in class, id and role."""
    names = [name for m in NAMES.finditer(rest) for name in (m[1] or m[2] or m[3] or "").lower().split()]
    return [[part for part in NAME_PARTS.split(name) if part] for name in names]


def page_blocks(page: str | None) -> list[Block]:
    """Blocks of text in page order, without those of menus, forms, adverts and
    the like.  Each has the path of its containers, the characters inside links,
    whether an article element holds it, and whether it is a title from a header."""
    blocks: list[Block] = []
    stack: list[tuple[str, str, Hint | None, bool]] = [("", "", None, False)]  # tag, path, hint, article
    parts: list[str] = []
    links: list[str] = []
    in_link = in_title = False

    def close_block() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            _, path, hint, article = stack[-1]
            blocks.append(Block(path, text, len("".join(links)), article, hint, in_title))
        parts.clear()
        links.clear()

    page, at = page or "", 0
    for m in TAG.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            if in_link:
                links.append(parts[-1])
        at = m.end()
        if not (tag := (m["tag"] or "").lower()):
            continue
        if tag in SPACES:
            parts.append(" ")
        elif tag == "a":
            in_link = not m["end"]
        elif tag in BLOCKS:
            close_block()
            in_title = tag == "h1" and not m["end"]
            if in_title and stack[-1][2]:
                for hint in stack[-1][2].chain():
                    hint.titled = True
            if tag in CONTAINERS and m["end"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
                if depth:
                    del stack[depth:]
            elif tag in CONTAINERS:
                _, path, hint, article = stack[-1]
                named = _names(m["rest"]) if m["rest"] else []
                names = [part for name in named for part in name]
                # Inside an article a name counts only as a whole: "social-policy" may be its subject.
                hints = [part for name in named if OTHER_NAMES.issuperset(name) for part in name] if article else names
                if hint and (tag == "main" or tag == "article" and all(t != tag for t, *_ in stack)):
                    for h in hint.chain():
                        h.article = True
                stack.append((tag, f"{path}/{'.'.join((tag, *names))}", _hint(tag, hints, article, hint), article or tag in ARTICLES))
    if at < len(page):
        parts.append(page[at:])
    close_block()
    return _without_others(blocks)


def host(url: Column) -> Column:
    """Host of an address in lower case, without port; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def text_token(block: Block) -> str:
    """Short name of a text at its place; containers' names begin with a slash,
    those of titles from headers with a number sign."""
    return "#" * block.title + xxhash.xxh3_128_hexdigest(f"{block.path}\n{block.text}")


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each page with their counts and the prose they hold."""
    for batch in batches:
        rows = []
        for where, code, page in zip(*(c.to_pylist() for c in batch.columns)):
            seen: dict[str, list[int]] = {"": [1, 0]}
            for b in page_blocks(page):
                steps = b.path.split("/")
                for token in ["/".join(steps[: i + 1]) for i in range(len(steps))]:
                    seen.setdefault(token, [1, 0])[1] += b.prose
                if not b.article:
                    seen.setdefault(text_token(b), [0, 0])[0] += 1
            rows += [(where, code, token, n, prose) for token, (n, prose) in seen.items()]
        types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)],
                                         names=["host", "page", "token", "n", "prose"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host, main, fixed``: the container that holds the host's articles and the
    texts that belong to its template, from all pages (``page_id, url, html``).

    Occurrence vectors are compared by their number of pages and a sum of codes,
    one for each page and count.  The frame is the class of the page's root.
    Articles lie in the innermost container that is in the frame, or else in half
    of the pages, and holds half of the host's prose; an article element comes
    first.  A text outside article elements is fixed if at least half of the pages,
    and eight, have it at the same place; for a title from a header, which may be
    the site's name, two are enough."""
    tokens = (pages.select(host(F.col("url")).alias("host"), F.xxhash64("page_id", "url").alias("page"), "html")
              .mapInArrow(_tokens, "host string, page long, token string, n long, prose long")
              .groupBy("host", "token")
              .agg(F.count("*").alias("pages"), F.sum(F.pmod(F.xxhash64("page", "n"), F.lit(2**31))).alias("vector"),
                   F.sum("prose").alias("prose")))
    tokens = saved(tokens.where("pages > 1 or token = '' or token like '/%'"), "page-tokens")
    root = tokens.where("token = ''").select("host", *(F.col(c).alias(f"root_{c}") for c in ("pages", "vector", "prose")))
    in_frame = (F.col("pages") == F.col("root_pages")) & (F.col("vector") == F.col("root_vector"))
    is_text = (F.col("token") != "") & ~F.col("token").startswith("/")
    half = F.col("pages") * 2 >= F.col("root_pages")
    tag = F.regexp_extract("token", r"([^/.]*)[^/]*$", 1)
    rank = F.struct(tag.isin(*ARTICLES), in_frame, F.length("token"), "token")
    return (tokens.join(root, "host").groupBy("host")
            .agg(F.max_by("token", F.when(~is_text & half & (F.col("prose") * 2 >= F.col("root_prose")), rank)).alias("main"),
                 F.collect_list(F.when(is_text & half & ((F.col("pages") >= 8) | F.col("token").startswith("#")), F.col("token"))).alias("fixed")))


def slot_text(page: str | None, main: str | None, fixed: Collection[str]) -> str:
    """What a page puts into the article slot of its host's template, with a title
    from a header beside the slot unless an article element fills it.  A page without that slot gives its article elements, or else all its free texts."""
    blocks = page_blocks(page)
    free = [b for b in blocks if b.article or not fixed or text_token(b) not in fixed] or blocks
    inside = [b for b in free if main and (b.path == main or b.path.startswith(main + "/"))]
    if inside and not inside[0].article:
        around, slot = main.rpartition("/")[0] + "/", set(inside)
        inside = [b for b in free if b in slot or b.title and b.path.startswith(around)]
    return "\n".join(b.text for b in inside or [b for b in free if b.article] or free)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space inside a block is one space, and
    blocks are joined by line ends.  A missing or empty page, or one without free
    text, has an empty text.  Pages without address share one template."""
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in (2, 3, 4)]
            texts = [slot_text(page, main, frozenset(fixed or ())) for page, main, fixed in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    templates = saved(deduce_templates(pages), "page-templates")
    return (pages.select("page_id", "url", "html", host(F.col("url")).alias("host")).join(templates, "host", "left")
            .select("page_id", "url", "html", "main", "fixed").mapInArrow(extract, "page_id long, url string, text string"))
