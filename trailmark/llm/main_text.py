"""Extracts the main text of web pages by a maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score by how likely their
surrounding elements hold main text, tags score below zero, and one linear
scan finds the contiguous region with the highest sum.  Inside that region,
blocks that look like boilerplate themselves are left out.  The weights are
learnt from the small labelled pages below.

Defined results: a null or empty page has an empty text, as has one without
any main text; repeated rows are treated alike.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Invented pages; main text stands between { and }.
LABELLED_PAGES = (
    '<body><nav><ul><li><a>Home</a><li><a>News</a></ul></nav><div class="ad">Buy now and save</div>{<article><h1>A title</h1>'
    '<p>Some first words <b>in bold</b> here.</p><ul><li>one point</li></ul>}<div class="ad">Save on shoes</div><aside>See also</aside>{<p>More words follow.</p></article>}'
    '<footer>&copy; all rights <a>Terms</a></footer>',
    '<header><h1>Site name</h1><form>Search</form></header><div class="cookie notice">We use cookies</div>{<main><h2>Heading</h2>'
    '<p>Plain text of the page <a>with a link</a> inside.</p><table><tr><td>cell</td></tr></table>}<form>Your mail</form><nav>Next page</nav><section class="comments"><p>Great read</p></section></main>'
    '<aside><h3>Related</h3><p>Other story</p></aside><section class="comments"><p>Nice post, thanks!</p></section><footer>Imprint</footer>',
    '<div class="header">Logo</div><div class="menu"><a>One</a><a>Two</a></div><div class="sidebar"><p>Popular now</p></div>'
    '{<div class="content"><h1>Title</h1><p>Body of the text.</p>}<div class="advert">Now cheaper</div><div class="share">Post this</div>{<blockquote>Quoted words</blockquote><pre>code line</pre></div>}'
    '<div class="comment"><p>I disagree with this</p></div><div class="footer">Contact</div>',
    '<div class="banner">Sale</div><div class="navigation"><ul><li>Start</li></ul></div>{<div class="post"><p>Text goes on.</p>'
    '<ol><li>step</li></ol></div>}<div class="share social">Share this</div><div class="newsletter"><p>Subscribe today</p></div>'
    '<div class="related"><p>More stories</p></div><form><p>Leave a reply</p><label>Name</label><button>Send</button></form>',
    '<div class="nav breadcrumb"><a>Up</a></div><div class="consent"><p>Accept all</p></div>{<section><h2>Part</h2><p>Words.</p>'
    '<figure><figcaption>A picture</figcaption></figure></section>}<div class="advert sponsored"><p>Best offers</p></div>'
    '<div class="ads promo advertisement"><p>Try it</p></div><div class="cookies popup modal"><p>Privacy settings</p></div>'
    '<div class="reply replies respond disqus"><p>So true</p></div><div class="widget side"><p>Tags</p></div>',
    '<body><ul class="menu"><li>Home</li></ul>{<h1>A bare page</h1><p>Its text has no element around it.</p><p>More of it.</p>}'
    '<footer><p>Imprint</p></footer></body>',
    '<body><nav><p>Start here</p></nav>{<div><div><h2>Nested</h2><p>Text in plain boxes.</p><p>And more.</p></div></div>}'
    '<aside><p>Also read</p></aside></body>',
    '<body><div id="primary" class="content-area">{<div class="entry"><p>The text itself.</p><p>Its end.</p></div>}</div>'
    '<div id="secondary" class="widget-area"><section class="widget"><h2>Archive</h2><p>Older posts</p></section></div></body>',
    '<body><header><p>Site</p></header>{<div><div>Loose text in a box.</div><p>Its next part.</p></div>}<form><p>Sign in</p></form>'
    '<section class="comments"><div class="comment"><p>First!</p></div></section></body>',
)

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|svg|noscript|iframe|textarea|title|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*+(?:>|\Z)|[^<]++|<", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# These elements hold the page or the article itself: their names tell about its layout, not what they are.
WHOLE = frozenset("html body article main".split())
# So do names that state what is there or how it is, such as has-menu or comments-open.
STATE = re.compile(r"(has|no|with|without|is|hide|show)[-_].*|.*[-_](open|closed|enabled|disabled|on|off|active|visible|hidden)")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag that ends an open element of these names.
ENDS = {"li": ("li",), "p": ("p",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}


class Block(NamedTuple):
    text: str
    inside: frozenset[str]
    tags: int  # since the block before


def blocks_of(page: str) -> Iterator[Block]:
    """Text blocks in page order, with the names of the elements around them."""
    open_elements: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    words: list[str] = []
    tags = 0
    for m in TOKEN.finditer(page):
        name = (m[3] or "").lower()
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                words.append(m[0])
            continue
        if name == "br":
            words.append(" ")
        if name not in INLINE:
            if text := " ".join(html.unescape("".join(words)).split()):
                yield Block(text, open_elements[-1][1], tags)
                tags = 0
            words = []
        tags += 1
        if name in VOID or name in INLINE:
            continue
        ended = (name,) if m[2] else ENDS.get(name, ())
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth][0] in ended:
                del open_elements[depth:]
                break
            if not m[2] and open_elements[depth][0] not in ENDS:
                break
        if not m[2]:
            named = set() if name in WHOLE else {
                part for found in NAMES.findall(m[4]) for own in "".join(found).lower().split() if not STATE.fullmatch(own)
                for part in re.findall("[a-z]+", own)}
            open_elements.append((name, open_elements[-1][1] | {name} | {"." + part for part in named}))
    if text := " ".join(html.unescape("".join(words)).split()):
        yield Block(text, open_elements[-1][1], tags)


class Weights(NamedTuple):
    words: dict[str, float]
    bias: float
    tag: float

    def of(self, block: Block) -> float:
        """How likely the block's surroundings hold main text, from -1 to 1."""
        return float(np.tanh(self.bias + sum(self.words.get(name, 0.0) for name in block.inside)))


def learn(pages: tuple[str, ...] = LABELLED_PAGES) -> Weights:
    """Logistic weights of element names, and the cost of a tag from how much denser tags are outside the main text."""
    rows: list[tuple[Block, bool]] = []
    for page in pages:
        inside = False
        for block in blocks_of(page):
            if block.text in "{}":
                inside = block.text == "{"
            else:
                rows.append((block, inside))
    names = sorted({name for block, _ in rows for name in block.inside})
    held = np.array([[1.0] + [name in block.inside for name in names] for block, _ in rows])
    main = np.array([inside for _, inside in rows], float)
    weights = np.zeros(len(names) + 1)
    for _ in range(2000):
        weights += 0.1 * (held.T @ (main - 1 / (1 + np.exp(-held @ weights))) - 0.01 * weights)
        weights[0] = max(weights[0], 1.0)  # text without any telling element counts as main text
    density = [sum(b.tags for b, inside in rows if inside == side) / sum(len(b.text.split()) for b, inside in rows if inside == side)
               for side in (True, False)]
    return Weights(dict(zip(names, weights[1:])), weights[0], -0.02 * density[1] / density[0])


def main_text(page: str | None, weights: Weights) -> str:
    """The blocks of the best contiguous region that are main text themselves, one per line."""
    blocks = list(blocks_of(page or ""))
    known: dict[frozenset[str], float] = {}
    best = total = 0.0
    first, region = 0, (0, 0)
    likely = []
    for i, block in enumerate(blocks):
        if block.inside not in known:
            known[block.inside] = weights.of(block)
        likely.append(known[block.inside])
        total += weights.tag * block.tags
        if total <= 0:
            first, total = i, 0.0
        # Words score only upwards; what separates regions is the tags between them.
        total += max(0.0, likely[i]) * len(block.text.split())
        if total > best:
            best, region = total, (first, i + 1)
    return "\n".join(blocks[i].text for i in range(*region) if likely[i] > 0)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    weights = learn()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column("html")]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id").cast(pa.int64()), "url": batch.column("url").cast(pa.string()),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array(list(map(len, texts)), pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(
        extracted, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
