"""HTML list item markers: bullets, numbers, letters and Roman numerals."""

from __future__ import annotations

import string
from collections.abc import Iterable

from reelmart.llm.html_tree import Element

BULLET = "* "

# Roman numeral values, and the largest number they can represent.
_ROMAN = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_MAX_ROMAN = 3999


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number for list ``type`` a, A, i or I. Other types and out-of-range numbers fall back to decimal."""
    formatted = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_idx = divmod(number - 1, len(string.ascii_lowercase))
            formatted = string.ascii_lowercase[letter_idx] + formatted
    elif list_type in ("i", "I") and 0 < number <= _MAX_ROMAN:
        for numeral, value in _ROMAN.items():
            count, number = divmod(number, value)
            formatted += numeral * count
    return (formatted.upper() if list_type.isupper() else formatted) or str(number)


class ListMarkers:
    """Generates the markers of one list. Without ``start``, a reversed list counts down from its visible item count."""

    def __init__(self, element: Element, visible_children: Iterable[Element | str]):
        self._kind = (
            element.attributes.get("type", "1") if element.tag == "ol" else None
        )
        self._step, default_start = 1, 1
        if "reversed" in element.attributes:
            self._step = -1
            default_start = sum(
                isinstance(child, Element) and child.tag == "li"
                for child in visible_children
            )
        self._next = element.integer("start", default_start)

    def take(self, item: Element) -> str:
        if self._kind is None:
            return BULLET
        number = item.integer("value", self._next)
        self._next = number + self._step
        return f"{_format_list_number(number, self._kind)}. "
