"""A lenient HTML tree builder that inserts implied tags and omits content a browser would not render."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from lodgerank.llm.html_styles import StyleSheet, is_print_only

# Element categories, based on the HTML standard's parsing and rendering rules.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
PREFORMATTED = frozenset("listing plaintext pre textarea xmp".split())
PARAGRAPHS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p plaintext pre table xmp".split())
)
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup"
    " legend li main nav option search section summary textarea".split()
)
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_HEAD = frozenset("base link meta noscript script style title".split())
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script style template title"
    " video".split()
)
_SCOPE = frozenset("button caption object table td template th".split())
_TABLE_SCOPE = frozenset("table template".split())
_TABLE_PARTS = CELLS | ROW_GROUPS | frozenset("caption colgroup tr".split())

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, {"select", "datalist"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
}

# Elements beyond this depth are flattened, but keep their text and visibility.
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?  # a tag and its attributes
        | !-- (?: -?> | .*? (?:--!?>|\Z) )                                           # a comment
        | [!?/] [^>]*+ >?                                                            # a declaration
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """A rendered element. ``style`` holds the layout properties resolved from the page's styles."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    displayed: bool = True
    visible: bool = True

    def shows_child(self, tag: str | None) -> bool:
        """Return whether a child element (or a text node, if ``tag`` is ``None``) is included in the layout."""
        collapsed = self.tag == "details" and "open" not in self.attributes
        return self.displayed and (not collapsed or tag == "summary")


def parse(html: str) -> tuple[Element, str | None]:
    """Return the tree of rendered content and the page title. Accepts any input and takes at most two passes."""
    builder = _build_tree(html, _TreeBuilder())
    if builder.restyled:
        builder = _build_tree(html, _TreeBuilder(builder.sheet))
    return builder.open[0], builder.title


def _build_tree(html: str, builder: _TreeBuilder) -> _TreeBuilder:
    pos = 0
    while markup := _MARKUP.search(html, pos):
        builder.text(_decode_entities(html[pos : markup.start()]))
        (closing, tag, attributes), pos = markup.groups(), markup.end()
        if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing:
            builder.end(tag)
            continue
        builder.start(tag, attributes)
        if tag in _RAW_TEXT and builder.open[-1].tag == tag:
            end_tag = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(html, pos)
            content = html[pos : end_tag.start()]
            pos = end_tag.start()
            builder.text(
                _decode_entities(content) if tag in ("textarea", "title") else content
            )
    builder.text(_decode_entities(html[pos:]))
    return builder


def _decode_entities(text: str) -> str:
    """Decode character references, first truncating long numeric ones to stay within Python's integer digit limit."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the element tree, collecting CSS rules unless a complete ``sheet`` is provided.

    Sets ``restyled`` when a collected rule follows rendered content, meaning a second pass is needed.
    """

    def __init__(self, sheet: StyleSheet | None = None) -> None:
        self.open = [Element("body")]
        self.title: str | None = None
        self.sheet = sheet or StyleSheet()
        self.restyled = False
        self._gathers_rules = sheet is None
        self._has_content = False
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, content: str) -> None:
        parent = self.open[-1]
        if (
            parent.tag == "title"
            and self.title is None
            and not self._innermost(("svg", "template"))
        ):
            self.title = " ".join(content.split())
        if parent.tag == "style" and self._gathers_rules:
            self._gather_rules(parent, content)
        if content and parent.visible and parent.shows_child(None):
            parent.children.append(content)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in _TABLE_PARTS:
            if not self._innermost(_TABLE_SCOPE):
                self.text(" ")
                return
            self._enter_table_part(tag)
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS and tag not in ("option", "textarea"):
            self._close(("p",), _SCOPE)
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self._pop_to(len(self.open) - 1)
        self._push(tag, raw_attributes)
        if tag in _VOID or (
            raw_attributes.endswith("/") and self._innermost(("svg", "math"))
        ):
            self._pop_to(len(self.open) - 1)

    def end(self, tag: str) -> None:
        if tag == "br" or (
            tag == "p" and self._innermost(("p",)) <= self._innermost(_SCOPE)
        ):
            self.start(tag)
        if tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), _TABLE_SCOPE)
        else:
            self._close(
                HEADINGS if tag in HEADINGS else (tag,),
                _SCOPE | LISTS if tag == "li" else _SCOPE,
            )

    def _gather_rules(self, style: Element, css: str) -> None:
        if not (
            self._innermost(("template",))
            or is_print_only(style.attributes.get("media", ""))
        ):
            previous_count = self.sheet.declarations
            self.sheet.add(css)
            self.restyled |= (
                self._has_content and self.sheet.declarations > previous_count
            )

    def _enter_table_part(self, tag: str) -> None:
        """Close any elements open inside the table part's parent, and insert an implied row group or row if missing."""
        parents = (
            {"tr"} | ROW_GROUPS
            if tag in CELLS
            else ROW_GROUPS if tag == "tr" else set()
        )
        self._pop_to(self._innermost(parents | _TABLE_SCOPE) + 1)
        if parents and self.open[-1].tag == "table":
            self._push("tbody", "")
        if tag in CELLS and self.open[-1].tag != "tr":
            self._push("tr", "")

    def _push(self, tag: str, raw_attributes: str) -> None:
        parent, element = self.open[-1], Element(tag)
        if raw_attributes:
            pairs = reversed(_ATTRIBUTE.findall(raw_attributes))
            element.attributes = {
                name.lower(): "".join(values) for name, *values in pairs
            }
        element.style = self.sheet.style_of(tag, element.attributes)
        self._has_content |= tag not in _HEAD
        element.displayed = parent.shows_child(tag) and not (
            tag in _NON_RENDERED_TAGS
            or element.style.get(
                "display", "none" if "hidden" in element.attributes else ""
            )
            == "none"
            or (tag == "dialog" and "open" not in element.attributes)
        )
        visibility = element.style.get("visibility")
        element.visible = visibility == "visible" or (
            parent.visible and visibility not in ("hidden", "collapse")
        )
        if len(self.open) > _MAX_DEPTH:
            element.children = parent.children
            self._separate(element)
        elif element.displayed:
            parent.children.append(element)
        self._depths[tag].append(len(self.open))
        self.open.append(element)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        if (depth := self._innermost(tags)) and depth >= self._innermost(scope_tags):
            self._pop_to(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self._depths[element.tag].pop()
            if not self._depths[element.tag]:
                del self._depths[element.tag]
            if len(self.open) > _MAX_DEPTH:
                self._separate(element)

    @staticmethod
    def _separate(flattened: Element) -> None:
        if flattened.displayed and (
            flattened.tag in BLOCKS or flattened.tag in CELLS or flattened.tag == "br"
        ):
            flattened.children.append(Element("div"))
