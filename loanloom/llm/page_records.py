"""Distinguish lists of comments or teasers from the repeated sections of an article.

Both are containers with several fields, so a container is excluded only on positive evidence from
its own page: its name, high link density, or an author or date in every occurrence.
"""

import re
from collections.abc import Iterator

from loanloom.llm.html_tokens import BYLINE_WORDS, LINKS
from loanloom.llm.wrappers import Term

PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 p pre".split()
)

_RECORD_WORDS = frozenset("pingback teaser trackback".split())
# Links, names and dates inside these tags are content rather than byline metadata.
_CONTENT_TAGS = frozenset("blockquote dl figure ol pre table ul".split())
_TEASER_LINK_SHARE = 0.25
_BYLINE_CHARS = 60
_MONTH_PATTERN = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]*\.?"
# A bare date may be the heading of a timeline entry, so dates only match after a name.
_BYLINE_TEXT_PATTERN = re.compile(
    rf"""(?:[Bb]y|[Pp]osted\ by)\ [A-Z@].* | [Pp]osted\ (?:on|at)\ .+ | @\w+
      | (?i:anonymous|guest|reader|user|visitor)\ ?\d*:?
      | .+\ (?:commented|replied|says|wrote):?
      | .*\d\ (?:minute|hour|day|week|month)s?\ ago
      | [^\d,]+(?:(?<!day),|\ on|\ [-·|])\ (?:\d+[-./]\d+[-./]\d+|\d+\ {_MONTH_PATTERN}|{_MONTH_PATTERN}\ \d).*""",
    re.VERBOSE,
)


def _iter_descendants(
    term: Term, excluded_tags: frozenset[str] = frozenset()
) -> Iterator[Term]:
    for child in term.terms:
        if child.names()[0] not in excluded_tags:
            yield child
            yield from _iter_descendants(child, excluded_tags)


def _count_chars(term: Term) -> int:
    return term.chars + sum(descendant.chars for descendant in _iter_descendants(term))


def _count_bylines(field: Term) -> int:
    """Count the occurrences of a field that contain an author or a date."""
    if _count_chars(field) > _BYLINE_CHARS * field.seen:
        return 0
    if not BYLINE_WORDS.isdisjoint(field.names()):
        return field.seen
    short_texts = (text for _, _, text in field.blocks if len(text) <= _BYLINE_CHARS)
    return max(
        field.bylines,
        sum(bool(_BYLINE_TEXT_PATTERN.fullmatch(text)) for text in short_texts),
    )


def is_comment_or_teaser(term: Term) -> bool:
    """Return whether a repeated container in a single page's wrapper is a comment or a teaser."""
    tag, *words = term.names()
    has_fields = len(term.terms) > 1 and any(
        child.names()[0] not in PROSE_TAGS for child in term.terms
    )
    if tag not in ("article", "div") or not has_fields:
        return False
    if any(
        descendant.names()[0] in ("h1", "h2", "h3")
        for descendant in _iter_descendants(term)
    ):
        return False
    fields = [
        field
        for field in _iter_descendants(term, _CONTENT_TAGS)
        if field.seen >= term.seen
    ]
    link_chars = sum(field.chars for field in fields if field.label == LINKS)
    return (
        not _RECORD_WORDS.isdisjoint(words)
        or link_chars > _TEASER_LINK_SHARE * _count_chars(term)
        or any(_count_bylines(field) >= term.seen for field in fields)
    )
