"""The main text of web pages by tag-path ratios.

A page is a sequence of text blocks, each at the end of a path of tags from
the root. Article paragraphs share a path that carries long, punctuated text;
menus, teasers and labels hang on paths with short text and little
punctuation. For each path, text length and punctuation per block are
aggregated, smoothed over neighbouring blocks, fused into one weight and held
against a threshold. The blocks above it mark the part of the page that is the
article, and every block of that part is kept, short ones and headings too.

Names such as "sidebar" mark elements that are not the article, but layouts
name their wrappers so as well. A named element that holds most of the weighted
text, or the page's main or article element, is therefore kept.
"""

from __future__ import annotations

import html
import re
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shipwise.llm.work import replacing

# Executors need not have this package: what runs there travels with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never hold article text.
NOISE_TAGS = frozenset(
    "head script style noscript template nav header footer aside form button select textarea iframe object svg dialog menu".split()
)
# Elements whose content is not markup.
RAW_TAGS = frozenset("script style textarea title iframe noscript xmp".split())
# Elements that have no content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others begin a new block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that a paragraph can't reach beyond, and those that can be the container of an article.
CONTAINERS = frozenset("html body main article section div td center".split())
# Elements that close an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in a class, id or role that mark menus, notices, adverts, forms and reader comments.
NOISE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pager pagination paywall popup promo
    promoted promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe
    subscription teaser toolbar widget""".split()
)

_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*|[^>]*)>""", re.S)
_COMMENT = re.compile(r"<!--.*()()()", re.S)
# Readers may write more than the author, so that much text doesn't make their comments an article.
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
# Elements whose id is an anchor made from their own words.
ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 p".split())
# Class names that tell what a layout has, not what the element is.
_STATE = re.compile(r"(?<![\w-])(?:has|no|with|without)[-_][\w-]+")

_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass(slots=True, eq=False)
class Element:
    """An element of the page that is or was open, and what holds for all text inside it."""

    tag: str
    parent: Element | None
    #: Shared by all elements with the same tags from the root.
    path: int
    #: The first text block inside and the one after the last.
    first: int
    last: int
    #: Whether it or one around it is noise by its tag.
    by_tag: bool
    #: The innermost element with a name of noise, itself or around, and whether any of these is for readers' comments.
    named: Element | None
    comments: bool
    #: The innermost main element and the outermost article around.
    main: Element | None
    article: Element | None


@dataclass(slots=True)
class Block:
    """One run of text and the element it stands in; elements inside a line don't count."""

    place: int
    text: str
    around: Element


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, white space reduced to single spaces."""
    found: list[Block] = []
    root = Element("", None, 0, 0, 0, False, None, False, None, None)
    stack = [root]
    paths: dict[tuple[int, str], int] = {}
    open_tags: Counter[str] = Counter()
    held: list[str] = []
    at, last_end = 0, page.rfind(">")

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            found.append(Block(len(found), text, stack[-1]))

    def leave(tags: set[str], barrier: frozenset[str]) -> None:
        """Ends the innermost open element among ``tags`` that no element of ``barrier`` hides."""
        if not any(open_tags[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                for element in stack[i:]:
                    element.last = len(found)
                    open_tags[element.tag] -= 1
                del stack[i:]
                return
            if stack[i].tag in barrier:
                return

    # After the last end of a tag only a comment can begin, which then takes the rest.
    while match := _MARKUP.search(page, at) if at <= last_end else _COMMENT.search(page, at):
        held.append(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag not in INLINE_TAGS:
            close()
        elif tag == "br":
            held.append(" ")
        if match[1]:
            leave({tag}, frozenset() if tag in CONTAINERS or tag in NOISE_TAGS else CONTAINERS)
            continue
        if tag in RAW_TAGS:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID_TAGS:
            continue
        if tag not in INLINE_TAGS:
            leave({"p"}, CONTAINERS)
        if tag in SIBLINGS:
            leave(SIBLINGS[tag], frozenset({"ul", "ol", "dl", "table"}))
        named = None
        if match[3] and tag not in ("html", "body", "main", "article"):
            names = " ".join("".join(x[1:]) for x in _NAMES.findall(match[3]) if tag not in ANCHORED or x[0].lower() != "id").lower()
            words = NOISE_WORDS.intersection(_WORD.findall(_STATE.sub(" ", names)))
            named = not words.isdisjoint(COMMENT_WORDS) if words else None
        parent = stack[-1]
        path = parent.path if tag in INLINE_TAGS else paths.setdefault((parent.path, tag), len(paths) + 1)
        new = Element(tag, parent, path, len(found), -1, parent.by_tag or tag in NOISE_TAGS, parent.named, parent.comments, parent.main, parent.article)
        if named is not None:
            new.named, new.comments = new, parent.comments or named
        if tag == "main":
            new.main = new
        if tag == "article" and not new.article:
            new.article = new
        stack.append(new)
        open_tags[tag] += 1
    held.append(page[at:])
    close()
    for element in stack:
        element.last = len(found)
    return found


def path_weights(texts: list[str], paths: list[int]) -> np.ndarray:
    """The weight of each block: text length times punctuation, per block of its path, both smoothed over its neighbours."""
    _, path = np.unique(np.array(paths), return_inverse=True)
    length = np.array([len(t) for t in texts], float)
    marks = np.array([sum(map(t.count, ".,;:!?。、،")) for t in texts], float)
    blocks_in_path = np.bincount(path)
    fused = np.ones(len(texts))
    for amount in (length, marks + 1):
        ratio = (np.bincount(path, amount) / blocks_in_path)[path]
        around = np.pad(ratio, 1, mode="edge")
        fused *= (around[:-2] + 2 * ratio + around[2:]) / 4
    return fused


def _weights(found: list[Block]) -> np.ndarray:
    return path_weights([b.text for b in found], [b.around.path for b in found])


def _add_named(element: Element | None, known: set[Element]) -> None:
    """Adds the elements with names of noise from ``element`` outwards, up to one that is known already."""
    while element and (element := element.named) and element not in known:
        known.add(element)
        element = element.parent


def without_named_noise(found: list[Block]) -> list[Block]:
    """The blocks outside elements that are noise by their name and by what they hold."""
    named: set[Element] = set()
    for block in found:
        _add_named(block.around, named)
    if not named:
        return found
    # Comments have no say in what most of the text is.
    weights = np.where([b.around.comments for b in found], 0.0, _weights(found))
    places, upto = [b.place for b in found], np.concatenate([[0.0], np.cumsum(weights)])
    held = lambda element: upto[bisect_left(places, element.last)] - upto[bisect_left(places, element.first)]
    kept: set[Element] = set()
    for main in {b.around.main for b in found}:
        _add_named(main, kept)
    # Teasers and comments can be article elements too; the page's article is the heaviest.
    articles = dict.fromkeys(b.around.article for b in found if b.around.article and not b.around.article.comments)
    if articles:
        _add_named(max(articles, key=held), kept)
    kept.update([element for element in named if held(element) > upto[-1] / 2])

    noise: dict[Element | None, bool] = {None: False}

    def is_noise(element: Element | None) -> bool:
        inner = []
        while element not in noise:
            inner.append(element)
            element = element.parent.named
        for other in reversed(inner):
            noise[other] = noise[element] or other not in kept
            element = other
        return noise[element]

    # A page whose whole text lies in an oddly named element still has an article.
    return [b for b in found if not is_noise(b.around.named)] or found


def main_text(page: str | None) -> str:
    """The article of a page, blocks joined by an empty line; empty if there is none."""
    found = without_named_noise([b for b in blocks(page or "") if not b.around.by_tag])
    if not found:
        return ""
    weights = _weights(found)
    content = [found[i] for i in np.flatnonzero(weights >= weights.mean() / 2)]
    # The smallest container around the content, or the article it belongs to.
    common = content[0].around
    while common.parent and (common.tag in INLINE_TAGS or common.last <= content[-1].place):
        common = common.parent
    marked, above = None, common
    while above:
        if above.tag in ("article", "main"):
            marked = above
        above = above.parent
    common = marked or common
    while common.parent and common.tag not in CONTAINERS:
        common = common.parent
    return "\n\n".join(b.text for b in found if common.first <= b.place < common.last)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its code points, in place of the html.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. A null, empty or textless page
    has an empty text. Broken markup is read as browsers do."""
    rows, others, schema = replacing(pages, html_col, "text string, n_chars bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(others))]
            columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], schema.names)

    return rows.mapInArrow(run, schema)
