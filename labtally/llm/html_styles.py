"""Resolve the CSS properties that control whether and how an element's text is rendered.

Inline styles apply in full. Embedded style sheets affect only visibility, through the selectors
``tag``, ``.class``, ``#id``, ``tag.class`` and ``tag#id``. Rules with other selectors or media conditions
never hide text, but elements that they might make visible are retained.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from labtally.llm.html_tree import Element

_HIDDEN_VALUES = {"display": ("none",), "visibility": ("collapse", "hidden")}
_SCREEN_MEDIA = ("", "all", "screen")
# Specificity of inline styles, and of selectors by prefix. A tag name adds one.
_INLINE, _SPECIFICITY = 1000, {"#": 100, ".": 10, "": 0}

_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)\s*+(!?)"
)
_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_SIMPLE_SELECTOR_PATTERN = re.compile(r"([a-zA-Z0-9-]*+)((?:[.#][\w-]++)?)")
_SELECTOR_NAME_PATTERN = re.compile(r"(?:^|[.#])[\w-]++")


class _Declaration(NamedTuple):
    """A CSS property value and its cascade priority. The greatest tuple takes precedence."""

    important: bool
    specificity: int
    order: int
    value: str


class StyleIndex:
    """Rules from a page's ``style`` elements, indexed by selector so that each element needs only a few lookups."""

    def __init__(self, sheets: Iterable[Element]):
        self._rules: dict[str, dict[str, _Declaration]] = defaultdict(dict)
        self._maybe_shown: dict[str, set[str]] = defaultdict(set)
        for order, (selectors, block, conditional) in enumerate(
            rule for sheet in sheets for rule in _parse_rules(sheet)
        ):
            for name, declaration in _parse_declarations(block).items():
                for selector in selectors.split(",") if name in _HIDDEN_VALUES else ():
                    self._add(
                        selector.strip(),
                        name,
                        declaration._replace(order=order),
                        conditional,
                    )

    def of(self, element: Element) -> dict[str, str]:
        """Resolve the element's own properties. Sheets are ignored for ``body``, which pages hide only until a script runs."""
        style = (
            _parse_declarations(element.attributes["style"])
            if "style" in element.attributes
            else {}
        )
        if self._rules and element.tag != "body":
            selectors = _get_selectors(element)
            matched_rules = [
                self._rules[selector]
                for selector in selectors
                if selector in self._rules
            ]
            for name, hidden_values in _HIDDEN_VALUES.items() if matched_rules else ():
                cascaded = max(
                    (rule[name] for rule in (style, *matched_rules) if name in rule),
                    default=None,
                )
                if (
                    cascaded
                    and cascaded.value in hidden_values
                    and self._maybe_shown[name].isdisjoint(selectors)
                ):
                    style[name] = cascaded
                elif (
                    cascaded
                    and cascaded.value not in hidden_values
                    and (name == "visibility" or name in style)
                ):
                    style[name] = cascaded
        return {name: declaration.value for name, declaration in style.items()}

    def _add(
        self, selector: str, name: str, declaration: _Declaration, conditional: bool
    ) -> None:
        if not conditional and (
            simple_match := _SIMPLE_SELECTOR_PATTERN.fullmatch(selector)
        ):
            tag, qualifier = simple_match.groups()
            declaration = declaration._replace(
                specificity=bool(tag) + _SPECIFICITY[qualifier[:1]]
            )
            rule = self._rules[tag.lower() + qualifier]
            rule[name] = max(rule.get(name, declaration), declaration)
        elif declaration.value not in _HIDDEN_VALUES[name]:
            subject = re.split(r"[\s>+~]", selector)[-1]
            self._maybe_shown[name].update(
                _SELECTOR_NAME_PATTERN.findall(
                    subject.partition(":")[0].partition("[")[0]
                )[-1:]
            )


def _parse_rules(sheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declaration block and whether it is conditional."""
    is_non_screen = (
        sheet.attributes.get("media", "").strip().lower() not in _SCREEN_MEDIA
    )
    parts = re.split(
        "([{}])", _COMMENT_PATTERN.sub("", "".join(_get_text_nodes(sheet)))
    )
    preludes = []
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
        elif preludes:
            yield preludes.pop(), text, is_non_screen or bool(preludes)


def _get_text_nodes(element: Element) -> list[str]:
    return [child for child in element.children if isinstance(child, str)]


def _parse_declarations(block: str) -> dict[str, _Declaration]:
    """Return the last declaration of each supported property, giving precedence to ``!important`` ones."""
    matches = sorted(
        _DECLARATION_PATTERN.findall(block.lower()),
        key=lambda declaration: declaration[-1],
    )
    return {
        name: _Declaration(bool(important), _INLINE, 0, value)
        for name, value, important in matches
    }


def _get_selectors(element: Element) -> list[str]:
    qualifiers = [f".{name}" for name in element.attributes.get("class", "").split()]
    if "id" in element.attributes:
        qualifiers.append(f"#{element.attributes['id']}")
    return [
        element.tag,
        *qualifiers,
        *(element.tag + qualifier for qualifier in qualifiers),
    ]
