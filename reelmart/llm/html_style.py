"""Minimal CSS support for the properties that control text visibility and line breaks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from operator import attrgetter

from reelmart.llm.html_tree import BLOCKS, CELLS, Element

# Tags that browsers with scripting enabled never render as text, and tags that preserve whitespace.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas colgroup datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_PREFORMATTED = frozenset({"pre", "listing", "textarea", "xmp"})
_LINE_BREAKING_TAGS = BLOCKS | CELLS | {"tr", "caption", "option"}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([\w-]++)\s*+(!\s*important)?"
)
_NAME = re.compile(r"[.#]?[\w-]+")
_COMPOUND = re.compile(r"(?:\*|[\w-]*+)(?:[.#][\w-]++)*+")
_ARGUMENTS = re.compile(r"\([^()]*+\)")


def _parse_declarations(block: str) -> dict[str, str]:
    """Parse the supported properties of a declaration block. Keys of ``!important`` declarations get a ``!`` suffix."""
    return {
        name + "!" * bool(important): value
        for name, value, important in _DECLARATION.findall(block.lower())
    }


def _iter_top_level_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of each top-level rule, skipping rules nested in e.g. media queries."""
    parts = re.split("([{}])", _COMMENT.sub("", stylesheet))
    depth = 0
    selectors = ""
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{" and not depth:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1:
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


@dataclass(eq=False)
class Selector:
    """One step of a selector chain: the tag, classes and id to match, with the remaining steps in ``rest``."""

    names: frozenset[str]
    child_only: bool
    rest: Selector | None
    precedence: tuple[int, ...]
    declarations: dict[str, str]


def _parse_selector(
    source: str, rule_idx: int, declarations: dict[str, str]
) -> Selector | None:
    """Parse a selector. Return None if it uses more than tags, classes, ids and child or descendant combinators."""
    parts = source.replace(">", " > ").split()
    steps = [
        (previous == ">", part)
        for previous, part in pairwise(["", *parts])
        if part != ">"
    ]
    if (
        not steps
        or ">" in (parts[0], parts[-1])
        or not all(_COMPOUND.fullmatch(part) for _, part in steps)
    ):
        return None
    precedence = (
        source.count("#"),
        source.count("."),
        len(_NAME.findall(source)),
        rule_idx,
    )
    selector = None
    for child_only, part in reversed(steps):
        names = [
            name if name[0] in ".#" else name.lower() for name in _NAME.findall(part)
        ]
        selector = Selector(
            frozenset(names or ["*"]), child_only, selector, precedence, declarations
        )
    return selector


class Styles:
    """A page's rules for tags, classes and ids, alone, combined or nested. Rules with other selectors are passed over.

    Elements are visited from the root down, and each hands its children the selectors that its line has ``begun``.
    """

    def __init__(self, sheets: Iterable[Element]):
        self._by_name: dict[str, list[Selector]] = defaultdict(list)
        screen_sheets = (
            sheet
            for sheet in sheets
            if sheet.attributes.get("media", "").lower() in ("", "all", "screen")
        )
        rules = (
            rule
            for sheet in screen_sheets
            for text in sheet.children
            for rule in _iter_top_level_rules(text)
        )
        for rule_idx, (selector_list, block) in enumerate(rules):
            if declarations := _parse_declarations(block):
                for source in _ARGUMENTS.sub("()", selector_list).split(","):
                    if selector := _parse_selector(source, rule_idx, declarations):
                        self._by_name[min(selector.names)].append(selector)

    def _match(
        self, element: Element, partial_matches: Collection[Selector]
    ) -> tuple[list[Selector], Collection[Selector]]:
        """Return the fully matched selectors in ascending precedence, and the partial matches to pass to children."""
        if not self._by_name:
            return [], partial_matches
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        names = {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}
        candidates = (
            selector for name in names for selector in self._by_name.get(name, ())
        )
        matched = [
            selector
            for selector in chain(partial_matches, candidates)
            if selector.names <= names
        ]
        inherited = {
            selector for selector in partial_matches if not selector.child_only
        }
        full_matches = sorted(
            (selector for selector in matched if not selector.rest),
            key=attrgetter("precedence"),
        )
        return full_matches, inherited.union(
            selector.rest for selector in matched if selector.rest
        )

    def begun_by(self, body: Element) -> Collection[Selector]:
        """Return the selectors partially matched by the ``html`` and ``body`` elements.

        The body's own style is ignored: a page that hides its entire body does so only until its scripts have run.
        """
        return self._match(body, self._match(Element("html"), ())[1])[1]

    def of(
        self, element: Element, partial_matches: Collection[Selector]
    ) -> tuple[dict[str, str], Collection[Selector]]:
        """Return an element's style and the partial matches to pass to its children.

        The style always has ``display``, plus any ``visibility`` and ``white-space`` set on the element itself.
        """
        tag, attributes = element.tag, element.attributes
        if tag in _NON_RENDERED_TAGS:
            return {"display": "none"}, ()
        hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
        style = {
            "display": (
                "none"
                if hidden
                else "block" if tag in _LINE_BREAKING_TAGS else "inline"
            )
        }
        if tag in _PREFORMATTED:
            style["white-space"] = "pre"
        full_matches, partial_matches = self._match(element, partial_matches)
        for selector in full_matches:
            style |= selector.declarations
        if "style" in attributes:
            style |= _parse_declarations(attributes["style"])
        return (
            style
            | {name[:-1]: value for name, value in style.items() if name.endswith("!")},
            partial_matches,
        )
