"""Wrappers: union-free regular expressions over page tokens (based on Crescenzi et al., 2001).

A wrapper is initialised from one page and generalised by aligning other pages with it, one list of
siblings at a time. Each mismatch is resolved in one of three ways, so alternation is never needed:

- a term present on only one side becomes optional;
- a term matching an earlier one creates a repeated group from that term to the current position;
- texts that differ become a slot, and only texts present on every page remain constant.

Two wrappers align the same way as a page and a wrapper, so tasks can infer partial wrappers
independently and merge them.
"""

import json
import re
from dataclasses import dataclass, field
from itertools import pairwise
from zlib import crc32

from loanloom.llm.html_tokens import BYLINE, CLOSE, LINKS, OPEN, TEXT, block_tokens

# Template text must appear on every page, including at least this many with distinct content.
MAX_EXAMPLES = 4

# Elements nested deeper than this are flattened, and their text is attached at this depth.
_MAX_DEPTH = 100

_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|["'])\s+hidden\b|display:\s*none|aria-hidden=.?true""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|(?<=[a-z])\d\d?\b")
_GENERIC_TAGS = frozenset({"div", "section", "table", "tr", "td"})


@dataclass(slots=True)
class Term:
    """A text node or an element with child `terms`, labelled e.g. `div.post.body` or `div>h1`."""

    label: str
    terms: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    tied: bool = False
    """Whether this term is in the same repeated group as its previous sibling."""
    seen: int = 1
    chars: int = 0
    constants: dict[int, int] = field(default_factory=dict)
    """Total character count by checksum for texts found at this position on every page."""
    witnesses: list[int] = field(default_factory=list)
    """The smallest content checksums of the pages with text at this position."""
    blocks: list[tuple[int, int, str]] = field(default_factory=list)
    """The position, checksum and content of each text block (single-page wrappers only)."""
    bylines: int = 0
    """The number of texts marked up as an author or timestamp (single-page wrappers only)."""

    @property
    def is_text(self) -> bool:
        """Whether this term is a text node rather than an element."""
        return self.label in (TEXT, LINKS)

    def names(self) -> list[str]:
        """Return the tag followed by the class, id and role tokens."""
        return self.label.partition(">")[0].split(".")

    def template_texts(self) -> dict[int, int]:
        """Return the constants if seen on enough distinct pages, otherwise an empty dict."""
        return self.constants if len(self.witnesses) >= MAX_EXAMPLES else {}

    def repeated_alone(self) -> list["Term"]:
        """Return the child terms that form single-member repeated groups."""
        pairs = pairwise([*self.terms, Term("")])
        return [
            term
            for term, next_term in pairs
            if term.repeated and not (term.tied or next_term.tied)
        ]

    def size(self) -> int:
        """Return the number of terms in this subtree, including its root."""
        return 1 + sum(term.size() for term in self.terms)

    def to_json(self) -> str:
        """Serialise the wrapper to JSON, excluding page text."""

        def serialise_term(term: Term) -> list:
            scalar_fields = [
                int(term.optional),
                int(term.repeated),
                int(term.tied),
                term.seen,
                term.chars,
            ]
            return [
                term.label,
                term.terms,
                *scalar_fields,
                list(term.constants.items()),
                term.witnesses,
            ]

        return json.dumps(self, default=serialise_term, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Term":
        """Deserialise a wrapper produced by `to_json`."""

        def build_term(label: str, children: list, *fields) -> Term:
            *scalar_fields, constants, page_checksums = fields
            return cls(
                label,
                [build_term(*child) for child in children],
                *scalar_fields,
                dict(constants),
                page_checksums,
            )

        return build_term(*json.loads(text))

    def __str__(self) -> str:
        """Render the regular expression, using `#slot` for variable text and `#const` otherwise."""
        if self.is_text:
            return "#slot" if self.chars > sum(self.constants.values()) else "#const"
        pattern = ""
        for term, next_term in pairwise([*self.terms, Term("")]):
            pattern += (
                "(" * (term.repeated and not term.tied)
                + str(term)
                + "?" * term.optional
            )
            pattern += ")+" * (term.repeated and not next_term.tied)
        return f"<{self.label}>{pattern}</>" if self.label else pattern


class _Alignment:
    """Generalises a term in place to also match another term, which must not be reused.

    Within a page, the texts of all occurrences are combined. Across pages, only shared texts stay
    constant, and `added` counts the newly inserted terms.
    """

    def __init__(self, across_pages: bool):
        self.across_pages, self.added = across_pages, 0

    def merge(self, target: Term, source: Term) -> None:
        target.seen += source.seen
        target.optional |= source.optional
        if target.is_text:
            self._merge_texts(target, source)
        else:
            self.align(target.terms, source.terms, True)

    def _merge_texts(self, target: Term, source: Term) -> None:
        target.chars += source.chars
        target_chars = target.constants
        source_chars = source.constants
        if not self.across_pages:
            target.blocks += source.blocks
            target.bylines += source.bylines
            target_chars.update(
                {
                    crc: chars + target_chars.get(crc, 0)
                    for crc, chars in source_chars.items()
                }
            )
        elif target_chars:
            target.constants = {
                crc: target_chars[crc] + source_chars[crc]
                for crc in target_chars
                if crc in source_chars
            }
            target.witnesses = sorted({*target.witnesses, *source.witnesses})[
                :MAX_EXAMPLES
            ]

    def align(
        self, targets: list[Term], sources: list[Term], seen_before: bool
    ) -> None:
        """Align `sources` with `targets`, updating `targets` in place to resolve each mismatch."""
        labels = [term.label for term in targets]
        cursor = 0
        repeated_groups = []
        for source in sources:
            if source.repeated and not source.tied:
                repeated_groups.append([])
            if source.repeated:
                repeated_groups[-1].append(source.label)
            if source.label in labels:
                match_index = labels.index(source.label)
                if match_index < cursor:
                    _mark_repeated_group(targets, match_index, cursor - 1)
                for skipped in targets[cursor:match_index]:
                    skipped.optional = True
                self.merge(targets[match_index], source)
                cursor = match_index + 1
            else:
                self.added += source.size() if self.across_pages else 0
                source.repeated = source.tied = (
                    cursor < len(targets) and targets[cursor].tied
                )
                source.optional |= seen_before or source.tied or cursor < len(targets)
                targets.insert(cursor, source)
                labels.insert(cursor, source.label)
                cursor += 1
        for skipped in targets[cursor:]:
            skipped.optional = True
        for group in repeated_groups:
            indices = [labels.index(label) for label in group]
            _mark_repeated_group(targets, min(indices), max(indices))


def _mark_repeated_group(terms: list[Term], first: int, last: int) -> None:
    """Mark the terms from `first` to `last` inclusive as a repeated group.

    If the range overlaps other groups, they are merged and all members become optional.
    """
    start, stop = first, last + 1
    while terms[start].tied:
        start -= 1
    while stop < len(terms) and terms[stop].tied:
        stop += 1
    group = terms[start:stop]
    group_exists = (start, stop) == (first, last + 1) and all(
        term.tied for term in group[1:]
    )
    has_overlap = not group_exists and any(term.repeated for term in group)
    for term in group:
        term.repeated, term.tied = True, term is not group[0]
        term.optional |= has_overlap


def _label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its class, id and role tokens, dropping page-specific numbers.

    A custom element is treated as a `div` with its tag name as the class.
    """
    if "-" in tag:
        tag = "div." + tag.replace("-", ".")
    if not attributes:
        return tag
    tokens = _NAME_TOKEN_PATTERN.findall(
        " ".join(_NAMING_ATTRIBUTE_PATTERN.findall(attributes))
    )
    return ".".join(
        [tag, *tokens, *["hidden"] * bool(_HIDDEN_PATTERN.search(attributes))]
    ).lower()


def page_wrapper(html: str) -> Term:
    """Build the most specific wrapper for a single page, storing the page's texts in `blocks`."""
    alignment = _Alignment(across_pages=False)
    page_checksums = []
    longest_text = (False, 0, 0)
    label_stack = []
    children_stack = [[]]
    excess_depth = 0

    def build_element(label: str, children: list[Term]) -> Term:
        if label in _GENERIC_TAGS and children:
            # Distinguish unnamed layout containers by their first child.
            label += ">" + children[0].label.rpartition(">")[2]
        if len(children) > 1:
            children, unaligned = [], children
            alignment.align(children, unaligned, False)
        return Term(label, children)

    for position, (token_type, value, attributes) in enumerate(block_tokens(html)):
        if token_type == OPEN and len(label_stack) < _MAX_DEPTH:
            label_stack.append(_label(value, attributes))
            children_stack.append([])
        elif token_type == OPEN or (token_type == CLOSE and excess_depth):
            excess_depth += 1 if token_type == OPEN else -1
        elif token_type == CLOSE:
            element = build_element(label_stack.pop(), children_stack.pop())
            children_stack[-1].append(element)
        else:
            checksum = crc32(value.encode())
            longest_text = max(
                longest_text, (label_stack[-1:] == ["p"], len(value), checksum)
            )
            text_term = Term(
                token_type, chars=len(value), constants={checksum: len(value)}
            )
            text_term.witnesses, text_term.blocks = page_checksums, [
                (position, checksum, value)
            ]
            text_term.bylines = int(attributes == BYLINE)
            children_stack[-1].append(text_term)
    # Pages with the same longest paragraph are treated as duplicates and counted once.
    page_checksums.append(longest_text[-1])
    return build_element("", children_stack[0])


class WrapperInference:
    """Incrementally infers a wrapper by merging in pages or other wrappers."""

    def __init__(self, initial_wrapper: Term):
        self.wrapper = initial_wrapper
        self._first_size = initial_wrapper.size()
        self._alignment = _Alignment(across_pages=True)

    def size(self) -> int:
        """Return the number of terms in the wrapper without traversing it."""
        return self._first_size + self._alignment.added

    def absorb(self, other: Term) -> None:
        """Generalise the wrapper to match everything `other` does. `other` must not be reused."""
        self._alignment.merge(self.wrapper, other)
