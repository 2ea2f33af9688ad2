"""HTML field extraction from stored pages, one parse per page.

Spark has no HTML parser (its ``xpath`` functions need well-formed XML), so
this is the one Python stage of the library. Pages are parsed where they are
scanned, inside Arrow batches (``mapInArrow``); only the small extracted
fields ever cross a shuffle, never the HTML.

The tree builder follows the usual browser recovery rules that matter for
store pages: void elements never take children, ``<p>`` and ``<li>`` are
closed implicitly, an end tag closes every element opened after its match,
stray end tags are ignored, and a truncated page is parsed as far as it goes.
Entities are decoded in text and attribute values.

Selectors are chains of ``tag#id.class`` compounds joined by the descendant
combinator, which is all the store's field rules need.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import islice
from urllib.parse import urljoin

import pandas as pd

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close a paragraph when it is the element being filled.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li".split()
)
_PARAGRAPH = frozenset({"p"})
_LIST_ITEM = frozenset({"li"})


class Element:
    __slots__ = ("tag", "attrs", "children", "classes", "elem_id")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.classes = frozenset((attrs.get("class") or "").split())
        self.elem_id = attrs.get("id")

    def own_texts(self) -> list[str]:
        """Text nodes directly inside this element, in order."""
        return [c for c in self.children if isinstance(c, str)]

    def all_texts(self) -> list[str]:
        """Every text node under this element, in document order."""
        out: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    out.append(child)
                else:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()
        return out


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack: list[Element] = [self.root]

    def _pop_if_current(self, tags: frozenset) -> None:
        while len(self.stack) > 1 and self.stack[-1].tag in tags:
            self.stack.pop()

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH:
            self._pop_if_current(_PARAGRAPH)
        if tag == "li":
            self._pop_if_current(_LIST_ITEM)
        element = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        element = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(element)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


_UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z/!?]")


def parse_html(html: str) -> Element:
    """Build an element tree from (possibly broken or truncated) HTML."""
    builder = _TreeBuilder()
    builder.feed(html)
    # A tag or comment cut off by truncation is dropped, as browsers do,
    # instead of being flushed as text.
    if _UNFINISHED_MARKUP.match(builder.rawdata):
        builder.rawdata = ""
    builder.close()
    return builder.root


_COMPOUND = re.compile(r"^([a-zA-Z][a-zA-Z0-9]*|\*)?((?:[#.][-_a-zA-Z0-9]+)*)$")


def compile_selector(selector: str) -> list[tuple]:
    """Parse ``'div.a span#b'`` into (tag, id, classes) compounds."""
    compounds = []
    for part in selector.split():
        m = _COMPOUND.match(part)
        if not m:
            raise ValueError(f"unsupported selector part: {part!r}")
        tag = m.group(1) if m.group(1) not in (None, "*") else None
        elem_id, classes = None, set()
        for marker, name in re.findall(r"([#.])([-_a-zA-Z0-9]+)", m.group(2)):
            if marker == "#":
                elem_id = name
            else:
                classes.add(name)
        compounds.append((tag.lower() if tag else None, elem_id, frozenset(classes)))
    return compounds


def _matches(element: Element, compound: tuple) -> bool:
    tag, elem_id, classes = compound
    return (
        (tag is None or element.tag == tag)
        and (elem_id is None or element.elem_id == elem_id)
        and classes <= element.classes
    )


def select_many(scope: Element, selectors: dict[str, list[tuple]]) -> dict[str, list[Element]]:
    """Elements under ``scope`` (or ``scope`` itself) matching each chain, in document order.

    One walk serves every selector. Matching is right to left: an element
    matching a chain's last compound is kept when its ancestors, nearest
    first, match the earlier compounds in turn. The walk is iterative, so
    deeply nested broken markup cannot overflow.
    """
    found: dict[str, list[Element]] = {name: [] for name in selectors}
    chains = list(selectors.items())
    path: list[Element] = []
    stack: list[tuple[Element, int]] = [(scope, 0)]
    while stack:
        element, depth = stack.pop()
        del path[depth:]
        for name, compounds in chains:
            if not _matches(element, compounds[-1]):
                continue
            want = len(compounds) - 2
            for ancestor in reversed(path):
                if want < 0:
                    break
                if _matches(ancestor, compounds[want]):
                    want -= 1
            if want < 0:
                found[name].append(element)
        path.append(element)
        kids = [c for c in element.children if not isinstance(c, str)]
        stack.extend((child, depth + 1) for child in reversed(kids))
    return found


def select(scope: Element, compounds: list[tuple]) -> list[Element]:
    """Elements under ``scope`` (or ``scope`` itself) matching one chain."""
    return select_many(scope, {"_": compounds})["_"]


def first_text(elements: list[Element]) -> str | None:
    """The first text node directly inside any of ``elements``."""
    for element in elements:
        for text in element.own_texts():
            return text
    return None


def _inside_any(e: Element, elements: list[Element]) -> bool:
    for other in elements:
        if other is e:
            continue
        stack = list(other.children)
        while stack:
            c = stack.pop()
            if c is e:
                return True
            if not isinstance(c, str):
                stack.extend(c.children)
    return False


# Field rules of the store's pages (CSS selectors, default profile).
LISTING_ROW = "a.search_result_row"
LISTING_NAME = "div.search_name span.title"
LISTING_RELEASED = "div.search_released"
LISTING_ORIGINAL_PRICE = "div.discount_original_price"
LISTING_FINAL_PRICE = "div.discount_final_price"
DETAIL_DESCRIPTION = "div#game_area_description"
DETAIL_REVIEW = "div.summary.column span.game_review_summary"
DETAIL_DEVELOPER = "div#developers_list a"
DETAIL_PUBLISHER = "div.summary.column a"
DETAIL_TAG = "div.glance_tags_ctn.popular_tags_ctn a.app_tag"
DETAIL_REQUIREMENTS = "div.game_area_sys_req_leftCol ul.bb_ul li"

_C = {
    name: compile_selector(value)
    for name, value in dict(
        row=LISTING_ROW,
        name=LISTING_NAME,
        released=LISTING_RELEASED,
        original=LISTING_ORIGINAL_PRICE,
        final=LISTING_FINAL_PRICE,
        description=DETAIL_DESCRIPTION,
        review=DETAIL_REVIEW,
        developer=DETAIL_DEVELOPER,
        publisher=DETAIL_PUBLISHER,
        tag=DETAIL_TAG,
        requirements=DETAIL_REQUIREMENTS,
        anchor="a",
    ).items()
}


def resolve_link(base: str | None, href: str | None) -> str | None:
    """``href`` made absolute against ``base``; NULL when it cannot be resolved."""
    if href is None:
        return None
    try:
        return urljoin(base or "", href)
    except ValueError:
        return None


def resolve_links(bases: pd.Series, links: pd.Series) -> pd.Series:
    """``resolve_link`` over columns."""
    return pd.Series([resolve_link(base, link) for base, link in zip(bases, links)], dtype=object)


_ROW_FIELDS = {k: _C[k] for k in ("name", "released", "original", "final")}
_DETAIL_FIELDS = {k: _C[k] for k in ("description", "review", "developer", "publisher", "tag", "requirements")}


def listing_rows(root: Element, page_url: str) -> list[dict]:
    """One dict per game row of a listing page, row_pos counting from 0."""
    rows = []
    for pos, row in enumerate(select(root, _C["row"])):
        hits = select_many(row, _ROW_FIELDS)
        rows.append(
            {
                "row_pos": pos,
                "name": first_text(hits["name"]),
                "release_text": first_text(hits["released"]),
                "original_price_text": first_text(hits["original"]),
                "final_price_text": first_text(hits["final"]),
                "link": resolve_link(page_url, row.attrs.get("href")),
            }
        )
    return rows


def detail_fields(root: Element) -> dict:
    """Description nodes, review, studios, first tag and requirement lines of a detail page."""
    hits = select_many(root, _DETAIL_FIELDS)
    descriptions = hits["description"]
    if len(descriptions) > 1:
        descriptions = [d for d in descriptions if not _inside_any(d, descriptions)]
    nodes = [t for d in descriptions for t in d.all_texts()]
    tag = first_text(hits["tag"])
    lines = [t for li in hits["requirements"] for t in li.own_texts()]
    return {
        "description_nodes": nodes,
        "review_summary": first_text(hits["review"]),
        "developer": first_text(hits["developer"]),
        "publisher": first_text(hits["publisher"]),
        "game_tag": tag.strip() if tag is not None else None,
        "requirement_lines": lines,
    }


def page_links(root: Element, page_url: str) -> list[dict]:
    """Every ``a`` element with an href, in document order."""
    out = []
    for element in select(root, _C["anchor"]):
        if "href" not in element.attrs:
            continue
        href = element.attrs["href"]
        out.append({"link_pos": len(out), "href": href, "link": resolve_link(page_url, href)})
    return out


_EMPTY_ROW = {
    "row_pos": None,
    "name": None,
    "release_text": None,
    "original_price_text": None,
    "final_price_text": None,
    "link": None,
    "description_nodes": None,
    "review_summary": None,
    "developer": None,
    "publisher": None,
    "game_tag": None,
    "requirement_lines": None,
    "error": None,
}


def extract_page(page: dict) -> list[dict]:
    """Extracted rows of one stored page; a page that fails gives one error row.

    Every page yields at least one row, so the parsed output alone tells
    which fetches exist.
    """
    base = {k: page[k] for k in ("page_id", "crawl_id", "url", "fetched_at", "kind")}
    try:
        root = parse_html(page["html"])
        if page["kind"] == "listing":
            rows = [{**base, **_EMPTY_ROW, **row} for row in listing_rows(root, page["url"])]
            # A page without game rows still leaves a marker (row_pos NULL), so
            # the fetch takes part in choosing the latest fetch of its URL.
            return rows or [{**base, **_EMPTY_ROW}]
        if page["kind"] == "detail":
            return [{**base, **_EMPTY_ROW, **detail_fields(root)}]
        return []
    except Exception as exc:  # a bad page must not fail the task
        return [{**base, **_EMPTY_ROW, "error": f"{type(exc).__name__}: {exc}"}]


#: Rows handed back at a time; what a task holds doesn't grow with the batches it is given.
ROWS_OUT = 1000


def _pages(batches):
    """The pages of all batches, each turned into Python objects only when its turn comes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _in_batches(rows, arrow_schema):
    import pyarrow as pa

    while out := list(islice(rows, ROWS_OUT)):
        yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)


def extract_batches(batches, arrow_schema):
    """mapInArrow body: parse every page of every batch."""
    return _in_batches((row for page in _pages(batches) for row in extract_page(page)), arrow_schema)


def link_rows(page: dict) -> list[dict]:
    """The links of one stored page; a page that fails gives one error row."""
    try:
        links = page_links(parse_html(page["html"]), page["url"])
        return [{"page_id": page["page_id"], **link, "error": None} for link in links]
    except Exception as exc:  # a bad page must not fail the task
        return [{"page_id": page["page_id"], "link_pos": None, "href": None, "link": None,
                 "error": f"{type(exc).__name__}: {exc}"}]


def link_batches(batches, arrow_schema):
    """mapInArrow body: list the links of every page."""
    return _in_batches((row for page in _pages(batches) for row in link_rows(page)), arrow_schema)
