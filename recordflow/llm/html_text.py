"""Main text of web pages by site style trees.

Pages of one host are merged into a style tree: its nodes are the elements that
look alike (same tags and classes from the root down).  A node whose children
and text are the same on nearly every page is part of the site's template; one
whose text differs from page to page carries content.  Both are measured as
entropy over the host's pages, and branches of low importance are cut from
every page, but never out of a marked article.  What HTML itself declares to be no article - menus, footers,
forms, adverts - is left out on any page, however small its site.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.lookups import broadcast_if_small
from recordflow.llm.names import unused
from recordflow.llm.texts import by_text
from recordflow.session import checkpointed
from recordflow.tasks import ship_by_value

ship_by_value(__name__)

#: A node's importance is this share content entropy, the rest presentation entropy.
CONTENT_SHARE = 0.9
#: Branches below this share of their site's overall importance are cut.
LOW_IMPORTANCE = 0.2
#: Pages' worth of doubt in every branch: what few pages show, or few of a site's pages, counts for little.
DOUBT = 0.5
#: Elements nested deeper than this count as children of the one at this depth, as in browsers.
DEEPEST = 256

HIDDEN = "script style noscript template iframe object svg textarea select title"
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
MATH = set(
    "annotation annotation-xml maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
    "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none "
    "semantics".split()
)
INLINE |= MATH
CHROME_TAGS = set("head nav header footer aside form button dialog menu".split())
CHROME_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Articles in elements of these names answer or advertise: they are the page's own only if it has no other text.
OTHERS = set("ad ads comment comments related replies respond sponsored".split())
MAIN_TAGS = {"article", "main"}
#: Their text in a main part stays even if every page has it.
TEXT_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
#: An opened one of these ends an open one of the same set.
ENDS = {t: {t} for t in ("li", "option", "tr", "p")} | {t: {"dt", "dd"} for t in ("dt", "dd")} | {t: {"td", "th"} for t in ("td", "th")}
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)

#: A quote opens a value only right after an equals sign.
_ATTRIBUTES = r"(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
#: Tags that never close match without their last sign, so that no place is read twice.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    rf"|<({HIDDEN.replace(' ', '|')})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s<>/]*+)({_ATTRIBUTES})(>?)|<[!?/][^>]*+(>?)",
    re.I | re.S,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class _Element:
    """An open element; ``names`` are its whole class, id and role names in lower case."""

    __slots__ = ("tag", "path", "above", "by_tag", "named", "main", "in_main", "article", "whole")

    def __init__(self, tag: str, names: list[str], above: _Element | None):
        self.tag = tag
        self.above = above
        # Numbers and signs in names differ from page to page.
        looks = [part for name in names for part in re.split(r"[^a-z]+", name) if part]
        self.path = f"{above.path}/{'.'.join([tag, *looks])}" if above else ""
        self.main = tag in MAIN_TAGS or bool(above and above.main)
        self.in_main = tag == "main" or bool(above and above.in_main)
        self.article = self if tag == "article" else above and above.article
        self.whole = bool(self.article or self.main and tag in TEXT_TAGS or above and above.whole)
        own = tag in CHROME_TAGS and not (tag == "header" and above and above.main)
        self.by_tag = own or bool(above and above.by_tag)
        # An article inside another one is a comment or a teaser; any other is no chrome, whatever its name.
        may_be = tag not in ("html", "body", "main") and not (tag == "article" and not above.article)
        self.named = CHROME_NAMES.intersection(names) if may_be else set()
        if tag == "main":
            self.free()

    def free(self):
        """Let no name make chrome of this element or one around it."""
        element = self
        while element:
            element.named = set()
            element = element.above

    def inside(self, names: set[str]) -> bool:
        element = self
        while element and element.named.isdisjoint(names):
            element = element.above
        return element is not None

    @property
    def chrome(self) -> bool:
        return self.by_tag or self.inside(CHROME_NAMES)


def _free_articles(found: list[tuple[_Element, str]]):
    """Keep names around the page's article from hiding it.

    The page's articles are those outside elements named as chrome; if all lie
    inside such elements, it is these.  Articles beside a main part are others'.
    """
    marked = [e for e, _ in found if e.main and not e.by_tag]
    if any(e.in_main for e in marked):
        marked = [e for e in marked if e.in_main]
    articles = [e.article for e in marked if e.article]
    if any(not e.chrome for e in marked):
        articles = [a for a in articles if not a.inside(OTHERS)]
    if all(a.chrome for a in articles):
        for article in articles:
            article.free()


def blocks(html: str | None) -> list[tuple[_Element, str]]:
    """The page's text blocks in order, each with its innermost block element.

    Character references are decoded and white space becomes single spaces.
    Unclosed and misplaced tags are tolerated; cut-off markup is text.
    """
    stack, found, pieces, at = [_Element("", [], None)], [], [], 0

    def end_block():
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                found.append((stack[-1], text))
            pieces.clear()

    def close(tags: set[str]):
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return

    html = html or ""
    for m in _MARKUP.finditer(html):
        if "" in (m[5], m[6]):
            continue  # cut off, so no tag but text
        if m.start() > at:
            pieces.append(html[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in ("br", "annotation", "mtd"):
            pieces.append(" ")
            continue
        if tag == "mn" and not m[2] and pieces and pieces[-1][-1:].isdigit():
            pieces.append(" ")  # the halves of a fraction are two numbers
        if (tag in MATH or "-" in tag) and m[4].endswith("/"):
            continue
        names = []
        if not m[2] and m[4]:
            names = [n for groups in _NAMES.findall(m[4]) for n in "".join(groups).lower().split()]
        if tag in INLINE and CHROME_NAMES.isdisjoint(names) and not (m[2] and stack[-1].tag == tag):
            continue
        end_block()
        if m[2]:
            close({tag})
            continue
        if tag in ENDS_PARAGRAPH and any(e.tag == "p" for e in stack[-3:]):
            close({"p"})
        if tag in ENDS and stack[-1].tag in ENDS[tag]:
            stack.pop()
        if tag not in VOID:
            stack.append(_Element(tag, names, stack[-1] if len(stack) < DEEPEST else stack[-1].above))
    pieces.append(html[at:])
    end_block()
    _free_articles(found)
    return found


def _article(found: list[tuple[_Element, str]]) -> list[tuple[_Element, str]]:
    """The blocks outside menus, adverts and the like; of pages that mark an article or main part, only those in it."""
    kept = [(e, t) for e, t in found if not e.chrome]
    return [(e, t) for e, t in kept if e.main] or kept


def _looks(found: list[tuple[_Element, str]]) -> list[tuple[str, str, str]]:
    """For every style node of a page's blocks: its path, the paths right below it, and its text."""
    below, text = {}, {}
    for element, words in found:
        parts = element.path.split("/")
        for i in range(1, len(parts) + 1):
            path = "/".join(parts[:i])
            text.setdefault(path, []).append(words)
            below.setdefault(path, []).append(parts[i] if i < len(parts) else "")
    return [(path, "/".join(below[path]), "\n".join(text[path])) for path in text]


def _look_rows():
    from xxhash import xxh64_intdigest

    def number(s: str) -> int:
        return xxh64_intdigest(s) - 2**63

    def row(html: str | None) -> dict:
        found = blocks(html)
        looks = [{"node": p, "children": number(c), "content": number(t)} for p, c, t in _looks(found)]
        return {"article": number("\n".join(t for _, t in _article(found))), "looks": looks}

    def rows(pages):
        look = pa.struct([("node", pa.string()), ("children", pa.int64()), ("content", pa.int64())])
        return pa.array(map(row, pages), pa.struct([("article", pa.int64()), ("looks", pa.list_(look))]))

    return rows


def host_of(url) -> F.Column:
    """The host of a URL column in lower case; null when there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def template_branches(pages: DataFrame, url: str, html: str) -> DataFrame:
    """``host`` and ``template``, the style nodes of low importance on each site.

    A feature seen on ``k`` of ``m`` pages has entropy ``log k / log m``; a
    node's importance is one less the mean entropy of what it shows.  The fewer
    pages have a node, of all and of the site's, the closer to one it is taken to be.  Pages of a
    site with the same article count once, so that an article under many
    addresses does not pass for a template.
    """
    looks = by_text(_look_rows, "article bigint, looks array<struct<node:string,children:bigint,content:bigint>>")
    parsed = pages.select(host_of(url).alias("host"), looks(html).alias("page")).where("host is not null")
    articles = parsed.groupBy("host", "page.article").agg(F.min("page.looks").alias("looks"))
    seen = articles.select("host", F.explode("looks").alias("look"))
    features = seen.select(
        "host", "look.node", F.explode(F.create_map(F.lit("children"), "look.children", F.lit("content"), "look.content"))
    )
    shared = features.groupBy("host", "node", "key", "value").agg(F.count("*").alias("k"))
    entropy = shared.groupBy("host", "node").agg(
        F.sum(F.when(F.col("key") == "content", F.col("k"))).alias("m"),
        *(F.sum(F.when(F.col("key") == kind, F.expr("k * ln(k)"))).alias(kind) for kind in ("content", "children")),
    )
    importance = F.expr(f"1 - ({CONTENT_SHARE} * content + {1 - CONTENT_SHARE} * children) / (m * ln(m))")
    nodes = checkpointed(entropy.where("m > 1").select("host", "node", "m", importance.alias("importance")))
    site = nodes.where("node = ''").select("host", F.col("importance").alias("usual"), F.col("m").alias("pages"))
    shown = f"(m * m / pages * importance + {DOUBT}) / (m * m / pages + {DOUBT})"
    low = nodes.join(site, "host").where(f"{shown} < {LOW_IMPORTANCE} * usual")
    return checkpointed(low.groupBy("host").agg(F.collect_list("node").alias("template")))


def article_text(html: str | None, template=()) -> str:
    """The page's article: its blocks outside menus, adverts and the like and outside ``template`` branches.

    On pages that mark an article or main part, only that part counts, and
    articles, headings and paragraphs in it stay whole.
    """
    kept = _article(blocks(html))
    if template:
        kept = [
            (e, t) for e, t in kept if e.whole or not any(e.path == b or e.path.startswith(b + "/") for b in template)
        ]
    return "\n".join(t for _, t in kept)


def main_texts(pages: DataFrame, url: str, html: str, name: str = "text") -> DataFrame:
    """``pages`` with column ``name``: the article text of each page, empty if there is none.

    Null pages give the empty text; pages without a host are judged by their
    own markup alone.  A column called ``name`` is replaced.
    """

    def extract(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        texts = [article_text(h.as_py(), t.as_py() or ()) for h, t in zip(htmls, templates)]
        return pa.array(texts, pa.string())

    text_of = F.arrow_udf(extract, "string")
    (site,) = unused(pages, "_site")
    templates = template_branches(pages, url, html).select(F.struct("host", "template").alias(site))
    joined = pages.join(broadcast_if_small(templates), host_of(url) == F.col(f"{site}.host"), "left")
    return joined.withColumn(name, text_of(html, f"{site}.template")).drop(site)
