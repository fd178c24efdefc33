"""The main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks of text at its block-level tags. Blocks that the markup
itself sets apart (menus, forms, comments, adverts, whatever lies outside a marked
article) are left out. Every other block is described by its number of words and share of linked
words, and by those of the blocks before and after it, left-out ones included. A decision tree trained
on the labelled pages below tells the article's text from link lists and their headings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
SILENT = frozenset("script style noscript template svg math head title textarea select option button iframe object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup and ends only at their own end tag.
RAW = frozenset(["script", "style", "textarea", "title"])
# An element closes an open one of its own group: their end tags may be missing.
SIBLINGS = {"li": "item", "dt": "term", "dd": "term", "td": "cell", "th": "cell", "tr": "row", "p": "paragraph"}
ARTICLE = frozenset(["article", "main"])
ASIDE = frozenset(["nav", "footer", "aside", "form", "menu", "dialog"])
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""")
# Names in class, id or role that mark a part beside the article. Only whole names count: "comments",
# "cookie-notice" and "reader-comments" do, "no-comments" and "has-sidebar" describe the page around them.
_PART = (
    r"(?:ads?|advert[a-z]*|banner|promo[a-z]*|sponsor[a-z]*|nav[a-z]*|menu[a-z]*|breadcrumbs?|side-?bar[a-z]*|footer|cookies?|consent|"
    r"notices?|alert|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|disqus|complementary|contentinfo)"
)
_OWNER = r"(?:site|page|main|top|bottom|left|right|primary|secondary|global|post|entry|article|blog|user|reader|visitor|guest|customer|google)"
_SHAPE = (
    r"(?:area|block|body|box|content|list|items?|wrap|wrapper|container|inner|widgets?|panel|section|bar|buttons?|links?|posts?|stories|"
    r"articles|text|message|form|slot|unit|label|thread|top|bottom|[0-9]+)"
)
_BESIDE = re.compile(rf"(?:{_OWNER}[-_]+)*{_PART}(?:[-_]+(?:{_PART}|{_SHAPE}))*", re.IGNORECASE)
# Names of the site's header, which an article's own header may share.
_HEADER = re.compile(r"(?:(?:site|main|top|global|blog)[-_]*)?header(?:[-_]+(?:wrap|wrapper|container|inner|top))?|masthead|top-?bar", re.IGNORECASE)
_TAG = re.compile(r"<(?:[A-Za-z/!?]|\Z)")
_NAME = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)")
# Quotes count only after an equals sign, and only if they are closed.
_ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>""")
# Scripts without spaces: two of their letters count as a word.
_UNSPACED = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF]")

# Labelled pages without a marked article. Each block has its words, share of linked words, and 1 if it is main text.
LABELLED_PAGES = (
    # Menu, headline, paragraphs, related links, closing line.
    ((1, 1.0, 0), (1, 1.0, 0), (2, 1.0, 0), (1, 1.0, 0), (9, 0.0, 1), (60, 0.0, 1), (45, 0.1, 1), (3, 0.0, 1), (70, 0.05, 1), (7, 1.0, 0), (9, 1.0, 0), (6, 0.0, 0)),
    # An article in short paragraphs between two menus.
    ((1, 1.0, 0), (1, 1.0, 0), (5, 0.0, 1), (15, 0.0, 1), (13, 0.0, 1), (3, 0.0, 1), (16, 0.0, 1), (3, 0.0, 1), (1, 1.0, 0), (1, 1.0, 0)),
    # Short headlines after longer links, and a short headline over a short text.
    ((4, 1.0, 0), (3, 1.0, 0), (2, 0.0, 1), (40, 0.0, 1), (1, 0.0, 1), (26, 0.0, 1), (3, 1.0, 0)),
    ((5, 1.0, 0), (1, 0.0, 1), (17, 0.0, 1), (2, 0.0, 1), (12, 0.0, 1), (4, 1.0, 0), (3, 0.0, 0), (5, 1.0, 0), (2, 0.0, 0)),
    ((1, 1.0, 0), (2, 0.0, 1), (9, 0.0, 1), (1, 1.0, 0), (2, 0.0, 0), (1, 1.0, 0)),
    # Text alone.
    ((6, 0.0, 1), (14, 0.0, 1), (22, 0.2, 1), (2, 0.0, 1), (8, 0.0, 1)),
    ((12, 0.0, 1),),
    ((2, 0.0, 1),),
    ((2, 0.0, 1), (3, 0.0, 1), (1, 0.0, 1)),
    # One paragraph between menus.
    ((2, 1.0, 0), (2, 1.0, 0), (48, 0.0, 1), (2, 1.0, 0), (3, 1.0, 0)),
    ((1, 1.0, 0), (14, 0.0, 1), (1, 1.0, 0)),
    ((3, 1.0, 0), (25, 0.3, 1), (4, 1.0, 0), (5, 0.0, 0), (4, 1.0, 0)),
    # Link lists under headings, and a closing line.
    ((2, 0.0, 0), (6, 1.0, 0), (8, 1.0, 0), (2, 0.0, 0), (7, 1.0, 0), (11, 1.0, 0), (3, 0.0, 0), (9, 1.0, 0), (4, 0.0, 0)),
    ((1, 1.0, 0), (4, 0.0, 0), (12, 1.0, 0), (30, 0.9, 0), (5, 0.0, 0), (42, 1.0, 0), (7, 0.0, 0)),
    # Linked teasers with a headline and a summary each.
    ((1, 1.0, 0), (8, 0.0, 1), (12, 0.0, 1), (30, 0.0, 1), (4, 1.0, 0), (21, 1.0, 0), (7, 1.0, 0), (24, 1.0, 0), (5, 1.0, 0), (60, 1.0, 0), (2, 1.0, 0)),
    # Text with linked sources, a linked teaser in its midst, and a list of tags.
    ((1, 1.0, 0), (7, 0.0, 1), (35, 0.4, 1), (18, 0.3, 1), (8, 1.0, 0), (28, 0.0, 1), (11, 0.35, 1), (4, 0.0, 1), (3, 0.7, 0), (1, 1.0, 0), (2, 1.0, 0)),
    ((2, 1.0, 0), (3, 0.0, 1), (20, 0.0, 1), (2, 0.0, 1), (31, 0.0, 1), (5, 0.0, 1), (60, 0.9, 0), (3, 1.0, 0), (3, 0.0, 0)),
)
# The same for pages that mark their article: here are its blocks only, after a menu's last item.
LABELLED_ARTICLES = (
    ((8, 0.0, 1), (80, 0.0, 1), (2, 0.0, 1), (45, 0.1, 1), (5, 0.3, 1), (3, 1.0, 0), (2, 1.0, 0)),
    # A linked headline; a table of contents.
    ((9, 1.0, 1), (60, 0.0, 1), (12, 0.0, 1), (7, 1.0, 0), (33, 0.0, 1)),
    ((7, 1.0, 1), (24, 0.0, 1), (1, 0.0, 1)),
    ((6, 0.0, 1), (2, 1.0, 0), (3, 1.0, 0), (2, 1.0, 0), (3, 1.0, 0), (50, 0.0, 1), (3, 0.0, 1), (40, 0.0, 1)),
    ((5, 0.0, 1), (22, 0.0, 1), (6, 1.0, 0), (23, 1.0, 0), (8, 1.0, 0), (70, 1.0, 0), (26, 0.0, 1)),
    # Short lines around links: a recipe's steps, a list with sources.
    ((3, 0.0, 1), (2, 1.0, 0), (3, 0.0, 1), (1, 1.0, 0), (4, 0.0, 1), (2, 0.0, 1)),
    ((2, 0.0, 1), (6, 0.4, 1), (5, 1.0, 0), (7, 0.0, 1), (40, 1.0, 0), (1, 0.0, 1)),
)


def _described(shape: list[tuple[int, float]], marked: list[bool]) -> list[tuple]:
    """The features of each block: words and link share of its own, of the one before and the one after; whether in an article."""
    around = [(0, 0.0), *shape, (0, 0.0)]
    return [(*own, *around[i], *around[i + 2], float(marked[i])) for i, own in enumerate(shape)]


def _labelled_blocks() -> np.ndarray:
    rows = []
    for page in LABELLED_PAGES:
        rows += [(*f, label) for f, (*_, label) in zip(_described([b[:2] for b in page], [False] * len(page)), page)]
    for page in LABELLED_ARTICLES:
        with_menu = ((1, 1.0, 0), *page)
        described = _described([b[:2] for b in with_menu], [False] + [True] * len(page))
        rows += [(*f, label) for f, (*_, label) in zip(described, with_menu)]
    return np.array(rows, dtype=float)


def _grow(rows: np.ndarray, depth: int) -> float | tuple:
    """A decision tree as nested (feature, threshold, tree up to it, tree above it); a leaf is the share of main text."""
    share = rows[:, -1].mean()
    best = None
    for feature in range(rows.shape[1] - 1) if depth and 0 < share < 1 else ():
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(part[:, -1].var() * len(part) for part in (rows[low], rows[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, threshold, low
    if best is None:
        return float(share)
    _, feature, threshold, low = best
    return feature, float(threshold), _grow(rows[low], depth - 1), _grow(rows[~low], depth - 1)


def train_tree(depth: int = 7) -> float | tuple:
    """Fit the tree to the labelled pages."""
    return _grow(_labelled_blocks(), depth)


def _is_main(tree: float | tuple, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree >= 0.5


def _named(attributes: str, names: re.Pattern) -> bool:
    """Whether a class, id or role among a tag's attributes is one of ``names``."""
    return any(
        names.fullmatch(name)
        for key, *values in _ATTRIBUTE.findall(attributes)
        if key.lower() in ("class", "id", "role")
        for name in "".join(values).split()
    )


def _tokens(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Texts and tags of a page in order: text, or tag name, whether it is an end tag, and its attributes.

    Takes time in proportion to the page's length, however broken its tags are. A tag,
    comment or script that never ends takes the rest of the page with it.
    """
    at, quotes_close = 0, True
    while tag := _TAG.search(html, at):
        yield html[at : tag.start()], "", False, ""
        at = tag.start()
        if html.startswith("<!--", at):
            end = html.find("-->", at + 2)
            at = end + 3 if end >= 0 else len(html)
        elif name := _NAME.match(html, at):
            whole = _ATTRIBUTES.match(html, name.end()) if quotes_close else None
            if not whole:
                # From here on some quote holds all that follows: tags end at the next bracket instead.
                quotes_close = False
            end = whole.end() if whole else html.find(">", name.end()) + 1
            if not end:
                return
            kind = name[2].lower()
            yield "", kind, bool(name[1]), html[name.end() : end - 1]
            at = end
            if kind in RAW and not name[1]:
                close = re.compile(rf"</{kind}(?=[\s/>])", re.IGNORECASE).search(html, at)
                if not close:
                    return
                at = close.start()
        else:
            end = html.find(">", at)
            if end < 0:
                return
            at = end + 1
    yield html[at:], "", False, ""


def _size(text: str) -> int:
    """Number of words; two letters of a script without spaces count as one."""
    return len(text.split()) + len(_UNSPACED.findall(text)) // 2


def text_blocks(html: str) -> list[tuple[str, int, float, int]]:
    """Blocks of a page in order: text, words, share of linked words, and part of the page.

    The part is 1 inside an article, -1 beside it, and 0 on pages that mark none. An article
    inside elements that are named as beside it counts as article, unless the page has
    another one inside fewer of them: then it is a comment or a teaser. Unmarked blocks
    are beside the articles if those hold at least half of the text that is not linked.
    """
    blocks, pieces = [], []
    # For each block, the number of elements around it that are beside the article.
    depths = []
    # Open elements: name, part of the page inside, whether their text is shown, and that number.
    stack: list[tuple[str, int, bool, float]] = [("", 0, True, 0)]
    open_names: Counter[str] = Counter()
    # Number of elements that were open where the present link began; 0 outside links.
    link = 0

    def end_block():
        text = " ".join(unescape("".join(p for p, _ in pieces)).split())
        if text:
            size = _size(text)
            linked = sum(_size(unescape(p)) for p, in_link in pieces if in_link)
            blocks.append((text, size, min(1.0, linked / size), stack[-1][1]))
            depths.append(stack[-1][3])
        pieces.clear()

    def close():
        nonlocal link
        open_names[stack.pop()[0]] -= 1
        link = link if link <= len(stack) else 0

    for text, name, ends, attributes in _tokens(html):
        if not name:
            if text and stack[-1][2]:
                pieces.append((text, link > 0))
            continue
        if name in INLINE:
            if name == "br":
                pieces.append((" ", False))
            elif name == "a":
                link = len(stack) if not ends and "href" in attributes.lower() else 0
            continue
        end_block()
        if ends:
            if open_names[name]:
                while stack[-1][0] != name:
                    close()
                close()
            continue
        if stack[-1][0] == "p" or SIBLINGS.get(name, name) == SIBLINGS.get(stack[-1][0]):
            close()
        if name in VOID or name in RAW:
            continue
        _, part, shown, depth = stack[-1]
        if name in ARTICLE:
            if part != -1 or (depth < inf and not _named(attributes, _BESIDE)):
                part = 1
        elif name in ASIDE or (part != 1 and (name == "header" or _named(attributes, _HEADER))):
            part, depth = -1, inf
        elif name not in ("body", "html") and _named(attributes, _BESIDE):
            part, depth = -1, depth + 1
        stack.append((name, part, shown and name not in SILENT, depth))
        open_names[name] += 1
    end_block()
    least = min((depth for (*_, part), depth in zip(blocks, depths) if part == 1), default=0)
    parts = [-1 if part == 1 and depth > least else part for (*_, part), depth in zip(blocks, depths)]
    unlinked = Counter()
    for (_, words, links, _), part in zip(blocks, parts):
        unlinked[part] += words * (1 - links)
    if unlinked[1] and unlinked[1] >= unlinked[0]:
        parts = [part or -1 for part in parts]
    return [(*block, part) for (*block, _), part in zip(blocks, parts)]


def main_text(html: str | None, tree: float | tuple) -> str:
    """The main text of one page: its article blocks, one to a line."""
    blocks = text_blocks(html or "")
    described = _described([(words, links) for _, words, links, _ in blocks], [part == 1 for *_, part in blocks])
    return "\n".join(text for (text, *_, part), features in zip(blocks, described) if part != -1 and _is_main(tree, features))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's whole ``html``, to all rows of ``pages``.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by line breaks in page order. Null, empty and text-free pages
    have an empty text. A column ``text`` is replaced; other columns and repeated rows stay.
    """
    tree = train_tree()
    own = pages.drop("text")
    schema = StructType([*own.schema.fields, StructField("text", StringType())])

    def extract(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                texts = pa.array([main_text(h.as_py(), tree) for h in part.column("html")], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], schema.names)

    return own.mapInArrow(extract, schema)
