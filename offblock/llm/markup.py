"""Tokenize HTML, even if malformed, into a balanced stream of block tags and text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Roles inferred from an element's markup: the article, its container or surrounding boilerplate.
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
PLAIN = ""

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe|svg) (?=[\s/>])
             (?:[^<>]*/> | .*?(?:</\1\s*>|\Z))
           | (?P<closes>/?) (?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)

# Inline HTML elements, and void elements, which have no content.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup related replies reply share
    sharing sidebar social subscribe toolbar topbar widget""".split()
)
# Modifier classes, such as has-sidebar, describe a state or topic rather than the element itself.
_QUALIFIER_PATTERN = re.compile(r"(?:has|with|no|is|tag|category)[-_]")


class StartTag(NamedTuple):
    """An element's start tag. ``name`` is its first class or id with serial numbers stripped."""

    tag: str
    name: str
    role: str


class TextBlock(NamedTuple):
    """Text between two block tags, with the approximate number of characters inside links."""

    text: str
    link_chars: int


END_TAG = None


def _parse_start_tag(tag: str, raw_attrs: str) -> StartTag:
    if tag in ("html", "body"):
        return StartTag(tag, "", PLAIN)
    attrs = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    words = re.findall(
        "[a-z]+", " ".join(name for name in names if not _QUALIFIER_PATTERN.match(name))
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag in _INLINE_TAGS:
        role = FURNITURE if is_hidden or _ADVERT_WORDS.intersection(words) else PLAIN
    elif (
        is_hidden or tag in _BOILERPLATE_TAGS or attrs.get("role") in _BOILERPLATE_ROLES
    ):
        role = FURNITURE
    elif "main" in (tag, attrs.get("role")):
        role = MAIN
    elif _BOILERPLATE_WORDS.intersection(words):
        role = FURNITURE
    elif (
        "article" in (tag, attrs.get("role")) or attrs.get("itemprop") == "articlebody"
    ):
        role = ARTICLE
    else:
        role = HEADER if tag == "header" or "header" in words else PLAIN
    serial_pattern = r"[-_]\d{3,}" if attrs.get("class") else r"[-_]\d+|\d{3,}"
    return StartTag(tag, re.sub(serial_pattern, "", names[0]) if names else "", role)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing invalid overlong numeric ones that Python would reject."""
    return unescape(re.sub(r"&#\d{99,}+;?", "\N{REPLACEMENT CHARACTER}", text))


def _emit_text_block(fragments: list[str], link_chars: int) -> Iterator[TextBlock]:
    if text := " ".join("".join(fragments).split()):
        yield TextBlock(text, min(link_chars, len(text)))


class _OpenElements:
    """Stack of open elements. Both methods yield an ``END_TAG`` for each element they close."""

    def __init__(self) -> None:
        self.stack, self.counts = [], Counter()

    def start(self, tag: str) -> Iterator[None]:
        tags_to_close = (
            ()
            if tag in _INLINE_TAGS
            else ("p", "head", *_IMPLIED_END_TAGS.get(tag, ()))
        )
        while self.stack and self.stack[-1] in tags_to_close:
            yield from self.end(self.stack[-1])
        self.stack.append(tag)
        self.counts[tag] += 1

    def end(self, tag: str) -> Iterator[None]:
        initial_count = self.counts[tag]
        while 0 < initial_count == self.counts[tag]:
            self.counts[self.stack.pop()] -= 1
            yield END_TAG


def tokenize(html: str) -> Iterator[StartTag | TextBlock | None]:
    """Yield ``StartTag``, ``TextBlock`` and ``END_TAG`` tokens in document order.

    Implied end tags are inserted. Comments, scripts, styles and inline tags produce no tokens.
    Entities are decoded, and whitespace in a block, including newlines, collapses to single spaces.
    """
    elements, tag_cache = _OpenElements(), {}
    fragments = []
    link_chars = 0
    in_link = False
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if position < match.start():
            fragments.append(_decode_entities(html[position : match.start()]))
            link_chars += len(fragments[-1].strip()) if in_link else 0
        position = match.end()
        if match["tag"] is None:
            continue
        tag = match["tag"].lower()
        is_end_tag = bool(match["closes"])
        if tag in _VOID_TAGS:
            fragments.append("" if tag in _INLINE_TAGS else " ")
            continue
        if tag == "a":
            in_link = not is_end_tag
            continue
        if not is_end_tag and match[0] not in tag_cache:
            tag_cache[match[0]] = _parse_start_tag(tag, match["attributes"])
        if tag in _INLINE_TAGS and not (
            elements.counts[tag] if is_end_tag else tag_cache[match[0]].role
        ):
            continue

        yield from _emit_text_block(fragments, link_chars)
        fragments, link_chars = [], 0
        if is_end_tag:
            yield from elements.end(tag)
        else:
            yield from elements.start(tag)
            yield tag_cache[match[0]]
    yield from _emit_text_block(
        [*fragments, _decode_entities(html[position:])], link_chars
    )
    yield from [END_TAG] * len(elements.stack)
