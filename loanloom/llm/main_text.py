"""Extract a page's article text from the slots of its host's wrapper.

The article body is the element whose own paragraphs contain the most non-template text, averaged
over the host's pages. Short articles are therefore found in the same element as long ones, and a
long comment is not mistaken for the article.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

from loanloom.llm.html_tokens import LINKS, TEXT
from loanloom.llm.page_records import PROSE_TAGS, is_comment_or_teaser
from loanloom.llm.wrappers import Term

# Tags, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disclaimer discussion "
    "foot footer form gdpr header hidden masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond responses "
    "share sharing side sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Words after these modifiers are ignored: a `has-sidebar` element is not itself a sidebar.
_MODIFIER_WORDS = frozenset("has no with without".split())
_LIST_TAGS = frozenset("dl li ol ul".split())
_NON_CONTAINER_TAGS = PROSE_TAGS | _LIST_TAGS | {TEXT, LINKS}
_LANDMARK_TAGS = frozenset("article h1 main".split())

# Score multipliers: a boost for elements that are marked as the article or contain the title, and
# a decay for each container between the text and the scored element.
_MARKED_FACTOR = 4
_NESTED_FACTOR = 0.4
# A container with the title and this much non-template text wraps the article, whatever its name.
_WRAPPING_CHARS = 250


@dataclass(slots=True)
class Region:
    """The role of a wrapper term. `weight` scores its non-template text across all occurrences."""

    tag: str
    seen: int
    fixed: Collection[int]
    """Checksums of the template text blocks."""
    landmarks: Collection[str]
    is_paragraph: bool
    has_title: bool
    surrounds: bool
    chars: int
    weight: float
    parts: dict[str, "Region"] = field(default_factory=dict)

    @classmethod
    def of(cls, term: Term) -> "Region":
        """Build a term's region, recursively populating `parts` from its children."""
        children = {child.label: cls.of(child) for child in term.terms}
        region = cls.around(term, children.values())
        region.parts = children
        return region

    @classmethod
    def around(cls, term: Term, children: Collection["Region"]) -> "Region":
        """Build a term's region from the regions of its direct children.

        Child regions that differ only in `chars`, `weight` and `fixed` may be pre-aggregated.
        """
        tag, *words = term.names()
        template_texts = term.template_texts()
        content = [child for child in children if not child.surrounds]
        landmarks = (_LANDMARK_TAGS & {tag}).union(
            *(child.landmarks for child in content)
        )
        is_paragraph = tag in _NON_CONTAINER_TAGS or all(
            child.tag in (TEXT, LINKS) for child in children
        )

        own_chars = (
            term.chars - sum(template_texts.values()) if term.label == TEXT else 0
        )
        chars = own_chars + sum(child.chars for child in content)
        weight = own_chars + sum(
            child._share(term.seen) * child.weight for child in content
        )
        has_title = any(child.tag == "h1" and child.chars for child in content)

        wraps_article = "main" in landmarks or (
            "h1" in landmarks
            and ("article" in landmarks or chars > _WRAPPING_CHARS * term.seen)
        )
        names = [
            word
            for prev, word in pairwise(["", tag, *words])
            if prev not in _MODIFIER_WORDS
        ]
        has_boilerplate_name = not _BOILERPLATE_WORDS.isdisjoint(names)
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            has_boilerplate_name and not wraps_article
        )
        return cls(
            tag,
            term.seen,
            template_texts,
            landmarks,
            is_paragraph,
            has_title,
            is_boilerplate,
            chars,
            weight,
        )

    def _share(self, parent_count: int) -> float:
        """Return the fraction of weight passed to the parent. Repeated containers count as one."""
        return (
            1.0
            if self.is_paragraph
            else _NESTED_FACTOR * min(1.0, parent_count / self.seen)
        )

    def records(self, page: Term) -> set[str]:
        """Return the labels of comments and teasers, including single ones that usually repeat."""
        singletons = [
            (child, term) for child, term in self.matches(page) if not term.repeated
        ]
        candidates = page.repeated_alone() + [
            term for child, term in singletons if child.seen > self.seen
        ]
        return {term.label for term in candidates if is_comment_or_teaser(term)}

    def matches(self, page: Term) -> Iterator[tuple["Region", Term]]:
        """Yield (region, term) for non-boilerplate children, building regions for unknown terms."""
        for term in page.terms:
            child = self.parts.get(term.label) or Region.of(term)
            if not child.surrounds:
                yield child, term


# The path from the root of a page to one of its elements.
_Path = tuple[tuple[Region, Term], ...]


def _score_body_candidates(
    path: _Path, is_marked: bool
) -> Iterator[tuple[float, _Path]]:
    """Yield (score, path) for each container that could be the article body."""
    region, page = path[-1]
    is_marked |= region.tag in ("article", "main") or (
        region.has_title and len(path) > 1
    )
    score = region.weight / region.seen
    yield (score + 1) * _MARKED_FACTOR if is_marked else score, path
    for child, term in region.matches(page):
        if child.tag not in _NON_CONTAINER_TAGS:
            yield from _score_body_candidates((*path, (child, term)), is_marked)


def _find_enclosing_article(body_path: _Path) -> tuple[Region, Term]:
    """Return the innermost `article` on the path, else the innermost titled element or the body."""
    articles = [node for node in body_path if node[0].tag == "article"]
    return (
        articles or [node for node in body_path[1:] if node[0].has_title] or body_path
    )[-1]


def _iter_slot_values(
    region: Region, page: Term, body_ids: set[int], in_prose: bool
) -> Iterator[tuple[int, str]]:
    """Yield (position, text) for non-template blocks, skipping links outside prose as menus."""
    if in_prose or page.label != LINKS:
        yield from (
            (pos, text)
            for pos, checksum, text in page.blocks
            if checksum not in region.fixed
        )
    record_labels = region.records(page)
    for child, term in region.matches(page):
        if term.label not in record_labels or id(term) in body_ids:
            yield from _iter_slot_values(
                child, term, body_ids, in_prose or region.tag in PROSE_TAGS
            )


def extract_article_text(root: Region, page: Term) -> str:
    """Return the page's article text. `root` must cover at least the page's own terms."""
    _, body_path = max(
        _score_body_candidates(((root, page),), False),
        key=lambda candidate: candidate[0],
    )
    blocks = _iter_slot_values(
        *_find_enclosing_article(body_path), {id(term) for _, term in body_path}, False
    )
    return " ".join(text for _, text in sorted(blocks))


class Extractor:
    """Extracts articles from a host's pages. If `wrapper` is None, each page is its own wrapper."""

    def __init__(self, wrapper: Term | None):
        self._root = Region.of(wrapper) if wrapper else None

    def main_text(self, page: Term) -> str:
        """Return the article's text blocks in page order, joined by spaces."""
        return extract_article_text(self._root or Region.of(page), page)
