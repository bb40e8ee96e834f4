"""HTML extraction for fetched pages, run on executors through Arrow UDFs.

Spark has no HTML reader (``xpath`` rejects ordinary HTML), so each page is
parsed with the standard library's tolerant ``html.parser`` into a small
element tree and queried with simple selectors. Parsing follows the HTML5
rules that matter for the pages we read:

* a ``<p>`` is closed by the next ``<p>`` or by a block element such as a
  list, so the text of an unclosed paragraph is never repeated;
* script and style bodies are raw text and never count as page text, so a
  ``"</p>"`` inside a script does not close anything;
* comments are kept as nodes but are not text;
* entities are decoded, and white space is kept as it is.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style"])
# Start tags that close an open <p> (HTML5 "close a p element").
P_CLOSING_TAGS = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl dd dt "
        "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr "
        "li listing main menu nav ol p plaintext pre section summary table ul"
    ).split()
)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def iter(self):
        """This element and its descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(
                reversed([c for c in node.children if isinstance(c, Element)])
            )

    def text(self) -> str:
        """Concatenated descendant text; script, style and comments excluded."""
        if self.tag in RAW_TEXT_TAGS:
            return ""
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif isinstance(node, Element):
                if node.tag in RAW_TEXT_TAGS:
                    continue
                stack.extend(reversed(node.children))
        return "".join(parts)


class Comment:
    __slots__ = ("data",)

    def __init__(self, data: str):
        self.data = data


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _close_through(self, tag: str) -> bool:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return True
        return False

    def handle_starttag(self, tag, attrs):
        if tag in P_CLOSING_TAGS:
            self._close_open_p()
        if tag == "li":
            self._close_in_list("li")
        elif tag in ("dd", "dt"):
            self._close_in_list("dd") or self._close_in_list("dt")
        element = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        if tag in P_CLOSING_TAGS:
            self._close_open_p()
        element = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(element)

    def _close_open_p(self):
        # Only a <p> open inside the current block scope is closed.
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                del self.stack[i:]
                return
            if tag in ("button", "table", "td", "th", "html", "template"):
                return

    def _close_in_list(self, tag: str) -> bool:
        for i in range(len(self.stack) - 1, 0, -1):
            current = self.stack[i].tag
            if current == tag:
                del self.stack[i:]
                return True
            if current in ("ul", "ol", "dl", "div", "section", "article"):
                return False
        return False

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        self._close_through(tag)

    def handle_data(self, data):
        if data:
            children = self.stack[-1].children
            # The parser delivers text around a bare "<" in pieces; they are one node.
            if children and isinstance(children[-1], str) and not isinstance(children[-1], Comment):
                children[-1] += data
            else:
                children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def matches(element: Element, tag: str | None = None, id_: str | None = None,
            classes: tuple[str, ...] = ()) -> bool:
    """A ``tag#id.class1.class2`` selector test."""
    if tag is not None and element.tag != tag:
        return False
    if id_ is not None and element.attrs.get("id") != id_:
        return False
    if classes and not set(classes) <= element.classes():
        return False
    return True


def parse_selector(selector: str) -> tuple[str | None, str | None, tuple[str, ...]]:
    """Split a simple ``tag#id.class`` selector into its parts."""
    tag, id_, classes = "", None, []
    token, kind = "", "tag"
    for ch in selector + "\0":
        if ch in "#.\0":
            if kind == "tag":
                tag = token
            elif kind == "id":
                id_ = token
            elif token:
                classes.append(token)
            token, kind = "", ("id" if ch == "#" else "class")
        else:
            token += ch
    return (tag or None), id_, tuple(classes)


def select_first(root: Element, *chain: str) -> Element | None:
    """First element, in document order, matching a descendant chain such as
    ``("div.entry-content", "div.pf-content")``."""
    found = select_all(root, *chain)
    return found[0] if found else None


def select_all(root: Element, *chain: str) -> list[Element]:
    """Every element matching a descendant selector chain, in document order,
    without duplicates."""
    if not chain:
        return []
    *ancestors, last = [parse_selector(s) for s in chain]
    result = []
    for element in root.iter():
        if element is root or not matches(element, *last):
            continue
        if _has_ancestor_chain(element, ancestors):
            result.append(element)
    return result


def _has_ancestor_chain(element: Element, ancestors) -> bool:
    node = element.parent
    for selector in reversed(ancestors):
        while node is not None and not matches(node, *selector):
            node = node.parent
        if node is None:
            return False
        node = node.parent
    return True


# ---------------------------------------------------------------------------
# Extractors on one page (plain Python, used by the Arrow UDFs below).


def paragraphs_text(html: str | None, container: str = "div#article-body") -> str | None:
    """Text of every <p> inside the first container, each followed by '\\n'.

    None when the page has no container; '' when it has no paragraph.
    """
    box = select_first(parse(html), container)
    if box is None:
        return None
    return "".join(p.text() + "\n" for p in box.iter() if p is not box and p.tag == "p")


def child_nodes_text(root: Element, *chain: str) -> str | None:
    """Text of each direct child node (element or text) of the first element
    matching ``chain``, each followed by '\\n'. Comments are skipped."""
    box = select_first(root, *chain)
    if box is None:
        return None
    parts = []
    for child in box.children:
        if isinstance(child, str):
            parts.append(child + "\n")
        elif isinstance(child, Element):
            parts.append(child.text() + "\n")
    return "".join(parts)


def blog_meta(root: Element) -> dict | None:
    """Author, category tags and raw datetime text of a blog article page, or
    None when its author link, footer or dated time element is missing."""
    author_link = select_first(root, "span.author.vcard", "a")
    footer = select_first(root, "footer.entry-meta")
    times = [t for t in select_all(root, "time.entry-date.updated") if "datetime" in t.attrs]
    if author_link is None or footer is None or not times:
        return None
    tags = [
        a.text()
        for a in footer.iter()
        if a is not footer and a.tag == "a" and a.attrs.get("rel", "").split() == ["category", "tag"]
    ]
    return {"author": author_link.text(), "tags": tags, "datetime": times[0].attrs["datetime"]}


def archive_articles(html: str | None) -> list[dict]:
    """Listed articles of a blog archive page, in document order."""
    content = select_first(parse(html), "div#content")
    if content is None:
        return []
    items = []
    for article in content.iter():
        if article is content or article.tag != "article":
            continue
        link = select_first(article, "h2.entry-title", "a")
        summary_box = select_first(article, "div.entry-summary")
        summary_p = None
        if summary_box is not None:
            summary_p = next((p for p in summary_box.iter() if p is not summary_box and p.tag == "p"), None)
        items.append(
            {
                "article_id": article.attrs.get("id"),
                "title": link.text() if link is not None else None,
                "href": link.attrs.get("href") if link is not None else None,
                "summary": summary_p.text() if summary_p is not None else None,
            }
        )
    return items


# ---------------------------------------------------------------------------
# Arrow (pandas) UDFs: one Python call per batch of pages.

BLOG_PAGE_TYPE = StructType(
    [
        StructField("author", StringType()),
        StructField("tags", ArrayType(StringType())),
        StructField("datetime", StringType()),
        StructField("content", StringType()),
    ]
)

ARCHIVE_ITEM_TYPE = ArrayType(
    StructType(
        [
            StructField("article_id", StringType()),
            StructField("title", StringType()),
            StructField("href", StringType()),
            StructField("summary", StringType()),
        ]
    )
)


def paragraphs_udf(container: str = "div#article-body"):
    """The paragraph extractor as an Arrow UDF, marked non-deterministic so
    the optimizer never duplicates the parse into a pushed-down filter."""
    @F.pandas_udf(StringType())
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda h: paragraphs_text(h, container))

    return extract.asNondeterministic()


def extract_paragraphs(html: Column, container: str = "div#article-body") -> Column:
    """Paragraph text of the first ``container``; null when there is none."""
    return paragraphs_udf(container)(html)


@F.pandas_udf(BLOG_PAGE_TYPE)
def _blog_page(html: pd.Series) -> pd.DataFrame:
    authors, tags, datetimes, contents = [], [], [], []
    for page in html:
        root = parse(page)
        meta = blog_meta(root)
        authors.append(meta["author"] if meta else None)
        tags.append(meta["tags"] if meta else None)
        datetimes.append(meta["datetime"] if meta else None)
        contents.append(child_nodes_text(root, "div.entry-content", "div.pf-content"))
    return pd.DataFrame({"author": authors, "tags": tags, "datetime": datetimes, "content": contents})


# Marked non-deterministic so that the optimizer never copies a parse into a
# filter pushed below it: each page is parsed exactly once per query.
_blog_page = _blog_page.asNondeterministic()


def extract_blog_page(html: Column) -> Column:
    """One parse per blog page: struct of author, tags and datetime text
    (all null when any is missing) and the body text of the direct children
    of ``div.entry-content div.pf-content`` (null without that container)."""
    return _blog_page(html)


@F.pandas_udf(ARCHIVE_ITEM_TYPE)
def _archive_items(html: pd.Series) -> pd.Series:
    return html.map(archive_articles)


_archive_items = _archive_items.asNondeterministic()


def extract_archive_items(html: Column) -> Column:
    """Array of (article_id, title, href, summary) for each listed article."""
    return _archive_items(html)


# Python workers may not have this package on their path (it is not always
# installed on executors), so the UDFs carry this module's code with them
# instead of importing it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
