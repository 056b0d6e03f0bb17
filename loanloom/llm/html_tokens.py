"""Tokenize possibly malformed HTML into a balanced stream of block tags and text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

OPEN, CLOSE, TEXT, LINKS = "open", "close", "#text", "#links"
BYLINE = "byline"
# Keywords that identify elements containing an author or a date.
BYLINE_WORDS = frozenset(
    "author byline commenter date nickname posted timestamp username".split()
)

_TAG_PATTERN = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL,
)

# HTML elements by category. All others, such as b and span, are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
_CUSTOM_ELEMENT_PATTERN = re.compile(r"[a-z][a-z\d]*(?:-[a-z\d]+)+")
_SKIPPED_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE)
    for name in "audio canvas iframe noframes noscript object script select style svg template "
    "textarea title video".split()
}
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"button"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Matches attributes that mark an inline element as hidden or as an ad.
_NON_CONTENT_ATTR_PATTERN = re.compile(
    r"""(?:^|["'])\s++hidden\b
      | display:\s*none
      | \sclass\s*=\s*["']?(?:[^"'=]*[\s_-])?(?:ads?|advert[a-z]*|sponsored)(?![a-z\d])""",
    re.VERBOSE | re.IGNORECASE,
)
_BYLINE_ATTR_PATTERN = re.compile(
    r"""\s(?:class|itemprop|rel)\s*=\s*["']?(?:[^"'=]*[\s_-])?"""
    rf"(?:{'|'.join(sorted(BYLINE_WORDS))})(?![a-z\d])",
    re.IGNORECASE,
)
_LINK_DENSITY_THRESHOLD = 0.7
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*[1-9]\d{7,};?")
_ZERO_PADDING_PATTERN = re.compile(r"&#0+(?=\d)")


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Numeric references with thousands of digits would exceed Python's int conversion limit.
        text = _ZERO_PADDING_PATTERN.sub(
            "&#", _OVERLONG_CHAR_REF_PATTERN.sub("�", text)
        )
    return unescape(text)


def _iter_tags(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag name, whether it is an end tag, attributes) for each tag."""
    pos = 0
    while tag_match := _TAG_PATTERN.search(html, pos):
        closing_slash, name, attributes = tag_match.groups("")
        name = name.lower()
        yield html[pos : tag_match.start()], name, bool(closing_slash), attributes
        pos = tag_match.end()
        if (
            name in _SKIPPED_TAG_END_PATTERNS
            and not closing_slash
            and not attributes.endswith("/")
        ):
            pos = _SKIPPED_TAG_END_PATTERNS[name].search(html, pos).end()
    yield html[pos:], "hr", False, ""


def _has_content(name: str, attributes: str) -> bool:
    return name not in _VOID_TAGS and not attributes.endswith("/")


def _is_custom_block(
    name: str, is_closing: bool, attributes: str, tag_depths: Counter
) -> bool:
    """Return whether a custom tag like `site-footer` delimits a block. In a paragraph it is inline."""
    if is_closing:
        return tag_depths[name] > 0
    return (
        not tag_depths["p"]
        and _has_content(name, attributes)
        and bool(_CUSTOM_ELEMENT_PATTERN.fullmatch(name))
    )


def block_tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (OPEN, name, attributes), (CLOSE, name, "") and (TEXT or LINKS, text, label) tokens.

    Character references are decoded and whitespace is collapsed. LINKS marks text with high link
    density. Comments, scripts, styles and embedded media are skipped, as is the text of inline
    elements that are hidden or have an ad class. Missing end tags are inserted and unmatched ones
    ignored. The label is BYLINE if the text has an inline element that denotes an author or a time.
    """
    open_tags, tag_depths = [], Counter()
    text_parts = []
    link_chars = 0
    in_link = False
    label = ""
    suppressed_tags, suppressed_depth = [], 0
    for preceding_text, name, is_closing, attributes in _iter_tags(html):
        if preceding_text and not suppressed_tags:
            text_parts.append(
                _decode_entities(preceding_text)
                if "&" in preceding_text
                else preceding_text
            )
            link_chars += len(text_parts[-1].strip()) + 2 if in_link else 0
        is_custom_block = "-" in name and _is_custom_block(
            name, is_closing, attributes, tag_depths
        )
        if name not in _BLOCK_TAGS and name != "hr" and not is_custom_block:
            if name == "a":
                in_link = not is_closing and "href" in attributes.lower()
            elif name == "br":
                text_parts.append(" ")
            if name == "time" or (
                attributes and _BYLINE_ATTR_PATTERN.search(attributes)
            ):
                label = BYLINE
            is_suppressed_tag = (
                name == suppressed_tags[0]
                if suppressed_tags
                else not is_closing and _NON_CONTENT_ATTR_PATTERN.search(attributes)
            )
            if is_suppressed_tag and is_closing:
                suppressed_tags.pop()
            elif is_suppressed_tag and _has_content(name, attributes):
                suppressed_depth = (
                    suppressed_depth if suppressed_tags else len(open_tags)
                )
                suppressed_tags.append(name)
            continue
        if text_parts:
            if text := " ".join("".join(text_parts).split()):
                yield (
                    LINKS if link_chars >= _LINK_DENSITY_THRESHOLD * len(text) else TEXT
                ), text, label
            text_parts = []
            link_chars = 0
            in_link = in_link and not is_closing
        is_opening = not is_closing and name != "hr"
        label = ""
        if is_closing and tag_depths[name]:
            while (closed_tag := open_tags.pop()) != name:
                tag_depths[closed_tag] -= 1
                yield CLOSE, closed_tag, ""
            tag_depths[name] -= 1
            yield CLOSE, name, ""
        while (
            is_opening
            and open_tags
            and name in _IMPLICITLY_CLOSED_BY.get(open_tags[-1], ())
        ):
            tag_depths[open_tags[-1]] -= 1
            yield CLOSE, open_tags.pop(), ""
        # An unclosed inline element ends when its enclosing block closes.
        if len(open_tags) < suppressed_depth:
            suppressed_tags.clear()
        if is_opening:
            open_tags.append(name)
            tag_depths[name] += 1
            yield OPEN, name, attributes
    for name in reversed(open_tags):
        yield CLOSE, name, ""
