"""A lenient HTML tree builder that handles the HTML standard's implied tags where they affect text layout."""

from __future__ import annotations

import html
import re
from collections.abc import Collection
from dataclasses import dataclass, field

# Browsers limit nesting too. Deeper elements become siblings, and their text is kept.
MAX_DEPTH = 150

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol menu dir".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset("script style xmp iframe noembed noframes noscript".split())
_ESCAPED_TEXT = frozenset({"title", "textarea"})
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
_SCOPE = CELLS | {"table", "caption", "template", "object", "marquee"}
_FOREIGN = frozenset({"svg", "math"})

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE | LISTS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rt", "rp"), ({"rt", "rp"}, _SCOPE | {"ruby"})),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPE | {"select"}),
    "a": ({"a"}, _SCOPE | BLOCKS),
    "button": ({"button"}, _SCOPE),
}

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes> (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) (?: > | \Z )
           | [!?/] [^>]*+ (?: > | \Z ) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_OF_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT | _ESCAPED_TEXT
}
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_INTEGER = re.compile(r"\s*([+-]?\d{1,9})")


def _unescape(text: str) -> str:
    # Truncate numeric entities: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return (
        html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
    )


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def integer(self, attribute: str, default: int) -> int:
        return (
            int(match[1])
            if (match := _INTEGER.match(self.attributes.get(attribute, "")))
            else default
        )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]

    def _find(self, tags: Collection[str], boundaries: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none within ``boundaries``."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in boundaries:
                break
        return 0

    def _close(self, tags: Collection[str], boundaries: Collection[str]) -> bool:
        if depth := self._find(tags, boundaries):
            del self.open[depth:]
        return bool(depth)

    def _add(self, element: Element, stays_open: bool = True) -> None:
        self.open[min(len(self.open), MAX_DEPTH) - 1].children.append(element)
        if stays_open:
            self.open[MAX_DEPTH:] = [element]

    def _enter_table(self, tag: str) -> bool:
        """Unwind the stack to a table part's parent, inserting any implied row group and row."""
        if not (depth := self._find({"table"}, {"template"})):
            return False
        required_ancestors = [(ROW_GROUPS, "tbody"), ({"tr"}, "tr")][
            : 2 if tag in CELLS else tag == "tr"
        ]
        for tags, implied_tag in required_ancestors:
            if not (ancestor_depth := self._find(tags, {"table"})):
                del self.open[depth + 1 :]
                self._add(Element(implied_tag))
            depth = ancestor_depth or len(self.open) - 1
        del self.open[depth + 1 :]
        return True

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        if tag == "body" and not self.open[0].attributes:
            self.open[0].attributes = attributes
        # Head content is invisible wherever it appears, so html, head and body can share one root element.
        if (
            tag in ("html", "head", "body")
            or tag in _TABLE_PARTS
            and not self._enter_table(tag)
        ):
            return
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self.open.pop()
        is_self_closing = raw_attributes.endswith("/") and (
            tag in _FOREIGN or self._find(_FOREIGN, ())
        )
        self._add(Element(tag, attributes), tag not in _VOID and not is_self_closing)

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag != "body":
            self.open.pop()
        elif tag == "br" or tag == "p" and not self._find({"p"}, _SCOPE):
            self._add(Element(tag), stays_open=False)
        elif tag in _TABLE_PARTS or tag in ("table", "template"):
            self._close({tag}, () if tag == "template" else {"table", "template"})
        elif tag in BLOCKS:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _SCOPE | LISTS if tag == "li" else _SCOPE,
            )
        elif depth := self._find({tag}, _SCOPE):
            # Close a misnested inline element, but leave the block elements inside it open.
            self.open[depth:] = [
                element for element in self.open[depth:] if element.tag in BLOCKS
            ]

    def text(self, text: str) -> None:
        if (
            self.open[-1].tag in ("pre", "listing", "textarea")
            and not self.open[-1].children
        ):
            text = text.removeprefix("\n")
        if text:
            self.open[-1].children.append(text)


def parse(markup: str) -> tuple[Element, list[Element]]:
    """Parse HTML and return its body and ``style`` elements. Accepts any input and runs in linear time."""
    markup = markup.removeprefix("\N{BYTE ORDER MARK}")
    markup = markup.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    builder, styles, position = _TreeBuilder(), [], 0
    while token := _MARKUP.search(markup, position):
        builder.text(_unescape(markup[position : token.start()]))
        position = token.end()
        tag = (token["tag"] or "").lower()
        if token["closing"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, token["attributes"])
            if tag in _END_OF_TEXT and builder.open[-1].tag == tag:
                content = markup[
                    position : _END_OF_TEXT[tag].search(markup, position).start()
                ]
                builder.text(_unescape(content) if tag in _ESCAPED_TEXT else content)
                position += len(content)
                if tag == "style":
                    styles.append(builder.open[-1])
    builder.text(_unescape(markup[position:]))
    return builder.open[0], styles
