"""Resolve the CSS cascade of a page's embedded and inline styles for ``display``, ``visibility`` and ``white-space``.

A rule is *unconditional* if its selector depends only on the element's tag, id, classes and attribute names. A rule
that also depends on other elements, a state or a media query is *conditional*. Conditional rules never hide anything,
but if one might show an element that an unconditional rule hides, the element is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

_HIDDEN_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|<!--|-->|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_ARGUMENTS = re.compile(r"\([^()]*+\)")
_CONDITION = re.compile(r":[\w-]++|\[[^\[\]=]*+=[^\[\]]*+\]")
_PSEUDO_ELEMENT = re.compile(r"::|:(?:before|after|first-l)")
_COMBINATOR = re.compile(r"[\s>+~]")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]++|\[[\w-]++\]|\*")
_COMPOUND_SELECTOR = re.compile(f"(?:{_SIMPLE_SELECTOR.pattern})++")

# Cascade precedence (important, inline, id count, class count, tag count, source order), followed by the value.
_RankedDeclaration = tuple[bool, bool, int, int, int, int, str]


@dataclass
class _SelectorRules:
    """A selector's highest-precedence unconditional declarations, and the properties that may conditionally unhide it."""

    certain: dict[str, _RankedDeclaration] = field(default_factory=dict)
    might_show: set[str] = field(default_factory=set)


class StyleSheet:
    """The rules from a page's style elements. ``declarations`` is the number of declarations accepted so far."""

    def __init__(self) -> None:
        self.declarations = 0
        self._rules: dict[frozenset[str], _SelectorRules] = {}
        self._selectors: dict[str, list[frozenset[str]]] = defaultdict(list)

    def add(self, css: str) -> None:
        """Parse a style element's CSS and add its rules, skipping anything that cannot be parsed."""
        for selectors, body, nested in _iter_css_rules(css):
            declared = {
                (name, bool(important)): value
                for name, value, important in _DECLARATION.findall(body.lower())
            }
            for selector in (
                _ARGUMENTS.sub("", selectors).split(",") if declared else ()
            ):
                self._add_rule(selector.strip(), declared, nested)

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Resolve an element's properties from the matching rules and its inline style."""
        inline = (
            _DECLARATION.findall(attributes["style"].lower())
            if "style" in attributes
            else ()
        )
        if not (inline or self._rules):
            return {}
        ranked = [
            ((bool(important), True, 0, 0, 0, source_order, value), name)
            for source_order, (name, value, important) in enumerate(inline)
        ]
        matching = self._matching(tag, attributes)
        might_show = {name for rules in matching for name in rules.might_show}
        for rules in matching:
            for name, rank in rules.certain.items():
                if name not in might_show or rank[-1] not in _HIDDEN_VALUES[name]:
                    ranked.append((rank, name))
        return {name: rank[-1] for rank, name in sorted(ranked)}

    def _matching(
        self, tag: str, attributes: Mapping[str, str]
    ) -> list[_SelectorRules]:
        names = {
            "*",
            tag,
            f"#{attributes.get('id', '')}",
            *(f"[{name}]" for name in attributes),
        }
        names.update(f".{name}" for name in attributes.get("class", "").split())
        return [
            self._rules[required]
            for name in names
            for required in self._selectors.get(name, ())
            if required <= names
        ]

    def _add_rule(
        self, selector: str, declared: Mapping[tuple[str, bool], str], nested: bool
    ) -> None:
        subject = _COMBINATOR.split(_CONDITION.sub("*", selector))[-1]
        if not _COMPOUND_SELECTOR.fullmatch(subject) or _PSEUDO_ELEMENT.search(
            selector
        ):
            return
        names = [
            name if name[0] in ".#" else name.lower()
            for name in _SIMPLE_SELECTOR.findall(subject)
        ]
        n_ids, n_classes, n_universal = (
            sum(name[0] in prefixes for name in names) for prefixes in ("#", ".[", "*")
        )
        specificity = (n_ids, n_classes, len(names) - n_ids - n_classes - n_universal)
        rules = self._rules_for(frozenset(names))
        for (name, important), value in declared.items():
            self.declarations += 1
            if subject == selector and not nested:
                # Blocks that a stylesheet makes inline are separated by margins, so their text must not be joined.
                effective_value = "revert" if value.startswith("inline") else value
                rank = (
                    important,
                    False,
                    *specificity,
                    self.declarations,
                    effective_value,
                )
                rules.certain[name] = max(rules.certain.get(name, rank), rank)
            elif name in _HIDDEN_VALUES and value not in _HIDDEN_VALUES[name]:
                rules.might_show.add(name)

    def _rules_for(self, names: frozenset[str]) -> _SelectorRules:
        """Get or create a selector's rules, indexed by its least-used name to limit the candidates per element."""
        if names not in self._rules:
            self._rules[names] = _SelectorRules()
            min((self._selectors[name] for name in names), key=len).append(names)
        return self._rules[names]


def is_print_only(media: str) -> bool:
    """Return whether a media query applies only to print."""
    return "," not in media and media.lower().removeprefix("only ").split()[:1] == [
        "print"
    ]


def _iter_css_rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, declarations and whether it is nested in another block. Skip print-only rules."""
    tokens = re.split("([{}])", _COMMENT_OR_STRING.sub("", css))
    block_stack: list[tuple[str, bool]] = []
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            print_only = prelude.lower().startswith("@media") and is_print_only(
                prelude[len("@media") :].strip()
            )
            block_stack.append(
                (prelude, print_only or bool(block_stack and block_stack[-1][1]))
            )
        elif block_stack:
            prelude, print_only = block_stack.pop()
            if not print_only and not prelude.startswith("@"):
                yield prelude, text, bool(block_stack)
