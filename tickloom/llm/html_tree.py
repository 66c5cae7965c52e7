"""A lenient, linear-time HTML tree builder that inserts implied tags as browsers do."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field


def tag_set(names: str) -> frozenset[str]:
    """Parse whitespace-separated tag names into a set."""
    return frozenset(names.split())


# Element categories from the parsing and rendering sections of the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p plaintext pre search section summary table ul xmp"
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set("iframe noembed noframes noscript script style xmp")
_ESCAPABLE_TEXT_TAGS = tag_set("textarea title")
_FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")
_FOREIGN_TAGS = tag_set("math svg")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_SCOPES = CELL_TAGS | tag_set("applet caption marquee object table template")
_PARAGRAPH_SCOPES = _SCOPES | {"button"}
_SPECIAL_TAGS = BLOCK_TAGS | _TABLE_PART_TAGS | _PARAGRAPH_SCOPES | {"select"}
_TABLE_SCOPES = tag_set("table template")
_ITEM_SCOPES = _SPECIAL_TAGS - tag_set("address div p")
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _ITEM_SCOPES),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _ITEM_SCOPES)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _SPECIAL_TAGS)),
    **dict.fromkeys(("option", "optgroup"), (tag_set("option"), _SPECIAL_TAGS)),
    "a": (tag_set("a"), _SPECIAL_TAGS),
    "button": (tag_set("button"), _SCOPES),
}
_SCOPE_BOUNDARIES = (
    _SCOPES,
    _PARAGRAPH_SCOPES,
    _SPECIAL_TAGS,
    _TABLE_SCOPES,
    _ITEM_SCOPES,
)
_SCOPE_BOUNDARIES_BY_TAG = {
    tag: [scope for scope in _SCOPE_BOUNDARIES if tag in scope] for tag in _SPECIAL_TAGS
}
_MAX_REOPENED = 8

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?: "[^"]*+"? | '[^']*+'? )? )*+) (?:>|\Z)
          | !--(?: -?> | .*?(?:--!?>|\Z) )
          | [!?/][^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS | _ESCAPABLE_TEXT_TAGS
}
_TEXT_END_PATTERNS["plaintext"] = re.compile(r"\Z")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{32,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def is_styled_formatting(self) -> bool:
        """Return whether this is an inline formatting element whose attributes may affect how its text renders."""
        return self.tag in _FORMATTING_TAGS and (
            "style" in self.attributes or "hidden" in self.attributes
        )


def parse_html(source: str) -> Element:
    """Parse a page into a tree rooted at ``body``. Any input is accepted, and head content is left in place."""
    source = (
        source.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(source, position):
        if markup.start() > position:
            builder.add_text(_unescape(source[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, raw_attrs = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif (
            builder.start(tag, _parse_attributes(raw_attrs), raw_attrs.endswith("/"))
            and tag in _TEXT_END_PATTERNS
        ):
            end = _TEXT_END_PATTERNS[tag].search(source, position).start()
            builder.add_text(
                _unescape(source[position:end])
                if tag in _ESCAPABLE_TEXT_TAGS
                else source[position:end]
            )
            position = end
    builder.add_text(_unescape(source[position:]))
    return builder.root


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    return (
        {
            name.lower(): "".join(values)
            for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(source))
        }
        if source
        else {}
    )


class _TreeBuilder:
    """Builds the tree from a stack of open elements, indexing depths by tag and scope to avoid scanning the stack."""

    def __init__(self):
        self.root = Element("body")
        self._open = [self.root]
        self._depths: dict[str | frozenset[str], list[int]] = defaultdict(lambda: [0])
        self._interrupted: list[Element] = []

    def add_text(self, text: str) -> None:
        """Add text to the innermost open element."""
        if text and not (
            text.isspace() and self._open[-1].tag in _TABLE_STRUCTURE_TAGS
        ):
            if (
                self._interrupted
                and not text.isspace()
                and self._open[-1].tag not in _TEXT_END_PATTERNS
            ):
                self._reopen_formatting()
            self._attach(text)

    def start(self, tag: str, attributes: dict[str, str], self_closing: bool) -> bool:
        """Handle a start tag and return whether its element was left open."""
        if tag in ("html", "body"):
            self.root.attributes = attributes | self.root.attributes
        if tag in ("html", "body", "head", "colgroup") or (
            tag in _TABLE_PART_TAGS and not self._prepare_table_for(tag)
        ):
            return False
        self._imply_ends(tag)
        element = Element(tag, attributes)
        if tag in _VOID_TAGS or (
            self_closing and (tag in _FOREIGN_TAGS or self._depth_of(_FOREIGN_TAGS))
        ):
            self._attach(element)
            return False
        self._push(element)
        return True

    def end(self, tag: str) -> None:
        """Handle an end tag. Unmatched end tags are ignored, except for ``</br>`` and ``</p>``."""
        if tag in _FORMATTING_TAGS and self._interrupted:
            self._interrupted = [
                element for element in self._interrupted if element.tag != tag
            ]
        if tag == "br":
            self._attach(Element("br"))
        elif tag == "p":
            if not self._close(("p",), _PARAGRAPH_SCOPES):
                self._attach(Element("p"))
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), _TABLE_SCOPES)
        elif tag == "template":
            self._close((tag,), frozenset())
        else:
            # A misnested end tag of an unstyled formatting element must not close a block opened inside it.
            closes_blocks = (
                tag in _SPECIAL_TAGS
                or self._open[self._depths[tag][-1]].is_styled_formatting()
            )
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _SCOPES if closes_blocks else _SPECIAL_TAGS,
            )

    def _imply_ends(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(_FOREIGN_TAGS, _SPECIAL_TAGS)
            self._close(("p",), _PARAGRAPH_SCOPES)
            current_tag = self._open[-1].tag
            if tag in HEADING_TAGS and current_tag in HEADING_TAGS:
                self._pop_to(len(self._open) - 1)
            elif tag == "table" and current_tag in _TABLE_STRUCTURE_TAGS:
                self._close(("table",), _TABLE_SCOPES)

    def _prepare_table_for(self, tag: str) -> bool:
        """Close open cells and rows and insert implied parents for ``tag``. Return False if no table is in scope."""
        if self._depth_of(("table",)) < max(self._depths[_TABLE_SCOPES][-1], 1):
            return False
        parents = (
            _TABLE_STRUCTURE_TAGS
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS | {"table"} if tag == "tr" else ("table",)
        )
        self._pop_to(self._depth_of(parents) + 1)
        if self._open[-1].tag == "table" and (tag == "tr" or tag in CELL_TAGS):
            self._push(Element("tbody"))
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push(Element("tr"))
        return True

    def _attach(self, node: Element | str) -> None:
        """Append a node. Content misplaced between table cells is inserted before the table (foster parenting)."""
        parent = self._open[-1]
        if parent.tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in _TABLE_PART_TAGS
        ):
            self._open[self._depth_of(("table",)) - 1].children.insert(-1, node)
        else:
            parent.children.append(node)

    def _push(self, element: Element) -> None:
        self._attach(element)
        for key in (element.tag, *_SCOPE_BOUNDARIES_BY_TAG.get(element.tag, ())):
            self._depths[key].append(len(self._open))
        self._open.append(element)

    def _depth_of(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max([self._depths[tag][-1] for tag in tags])

    def _close(self, tags: Iterable[str], scope_boundaries: frozenset[str]) -> bool:
        """Close the innermost element matching ``tags``, unless a scope boundary is open inside it."""
        depth = self._depth_of(tags)
        if not depth or depth < self._depths[scope_boundaries][-1]:
            return False
        self._pop_to(depth)
        return True

    def _pop_to(self, depth: int) -> None:
        """Close elements at ``depth`` and deeper. Nested formatting that may hide text is saved for reopening."""
        while len(self._open) > depth:
            element = self._open.pop()
            for key in (element.tag, *_SCOPE_BOUNDARIES_BY_TAG.get(element.tag, ())):
                self._depths[key].pop()
            if element.tag in _SCOPES:
                self._interrupted = []
            elif len(self._open) > depth and element.is_styled_formatting():
                self._interrupted = [element, *self._interrupted[: _MAX_REOPENED - 1]]

    def _reopen_formatting(self) -> None:
        pending_formatting, self._interrupted = self._interrupted, []
        for element in pending_formatting:
            self._push(Element(element.tag, element.attributes))
