"""Wrapper induction: union-free regular expressions over the token streams of a host's pages.

Each page is parsed into its own wrapper, with adjacent repeats collapsed into repeated groups.
Aligning two wrappers generalizes them: a tag mismatch becomes an optional part and a text mismatch
becomes a text slot (based on Crescenzi, Mecca and Merialdo, 2001). Each part tracks how much text
it has matched.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache, reduce
from itertools import accumulate
from math import isqrt

from xxhash import xxh3_64_intdigest

from offblock.llm.markup import END_TAG, FURNITURE, PLAIN, TextBlock, StartTag, tokenize

TEXT, GROUP = StartTag("#text", "", PLAIN), "#group"
# Tags for fragments of a text, as opposed to containers that hold an entire text.
PROSE_TAGS = {TEXT.tag, GROUP} | frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_LAYOUT_TAGS = frozenset("div table td tr".split())
# Maximum number of parts in the body of a repeated group.
_MAX_GROUP_LENGTH = 4
# Elements beyond this depth are flattened, as in browsers; their text is still counted.
_MAX_DEPTH = 80


@dataclass(slots=True)
class Part:
    """A wrapper tree node: an element, a group or text.

    A text node is a variable slot unless all its matches have the same hash, held in ``constant``.
    ``blocks`` holds the indices of the node's text blocks in the page being processed.
    """

    label: StartTag
    children: list["Part"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    matches: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    blocks: list[int] = field(default_factory=list)

    def absorb(self, other: "Part", same_page: bool = False) -> "Part":
        """Generalize this part in place to also match ``other``, which must have the same label."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.pages += 0 if same_page else other.pages
        self.matches += other.matches
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.constant = self.constant if self.constant == other.constant else None
        self.blocks += other.blocks
        self.children = [
            (
                old.absorb(new, same_page)
                if old and new
                else replace(old or new, optional=True)
            )
            for old, new in _align(self.children, other.children)
        ]
        return self

    @property
    def is_links(self) -> bool:
        return 3 * self.link_chars > 2 * self.chars

    def walk(self) -> Iterator["Part"]:
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack += reversed(part.children)

    def expression(self) -> str:
        """The regular expression, such as ``<ul>(<li>#text</li>)+</ul>``."""
        tag, name, role = self.label
        body = "".join(child.expression() for child in self.children)
        if self.label == TEXT:
            body = tag
        elif tag != GROUP:
            body = (
                f"<{' '.join(filter(None, (tag, name, role.upper())))}>{body}</{tag}>"
            )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def dumps(self) -> str:
        def get_field_values(part: Part) -> list:
            return [getattr(part, name) for name in part.__slots__[:-1]]

        return json.dumps(self, default=get_field_values, separators=(",", ":"))

    @classmethod
    def loads(cls, text: str) -> "Part":
        def build(label: list, children: list, *rest: object) -> Part:
            return cls(StartTag(*label), [build(*child) for child in children], *rest)

        return build(*json.loads(text))


def _labels(parts: list[Part]) -> list[StartTag]:
    return [part.label for part in parts]


def _make_group(body: list[Part]) -> Part:
    label = StartTag(GROUP, " ".join(".".join(part.label) for part in body), PLAIN)
    return Part(label, body, pages=max(part.pages for part in body))


def _collapse_repeats(parts: list[Part]) -> list[Part]:
    """Collapse consecutive repeats of a label sequence into a single repeated part."""
    for size in range(1, _MAX_GROUP_LENGTH + 1):
        if len(parts) < 2 * size:
            break
        labels, collapsed, i = _labels(parts), [], 0
        while i < len(parts):
            end = i + size
            while labels[end : end + size] == labels[i : i + size]:
                end += size
            if end == i + size:
                collapsed.append(parts[i])
                i += 1
                continue
            bodies = (parts[j : j + size] for j in range(i, end, size))
            first, *repeats = (
                body[0] if size == 1 else _make_group(body) for body in bodies
            )
            for repeat in repeats:
                first.absorb(repeat, same_page=True).repeated = True
            collapsed.append(first)
            i = end
        parts = collapsed
    return parts


def _regroup(parts: list[Part], others: list[Part]) -> list[Part]:
    """Group each run of ``parts`` that matches a single occurrence of a group in ``others``."""
    group_labels = {other.label for other in others if other.label.tag == GROUP}
    regrouped, i = [], 0
    while group_labels and i < len(parts):
        candidates = (
            _make_group(parts[i : i + size]) for size in range(_MAX_GROUP_LENGTH, 1, -1)
        )
        group = next((part for part in candidates if part.label in group_labels), None)
        regrouped.append(group or parts[i])
        i += len(group.children) if group else 1
    return regrouped or parts


def _iter_lcs_skip_masks(left: list[StartTag], right: list[StartTag]) -> Iterator[int]:
    """Yield a bitmask over ``left`` for each index ``j`` of ``right``; bit 0 is the last label.

    The bit for position ``i`` is set if ``left[i + 1 :]`` and ``left[i:]`` have the same longest
    common subsequence (LCS) length with ``right[j:]`` (based on Crochemore, Iliopoulos, Pinzon and
    Reid, 2001). Rows are computed in reverse order, so one is checkpointed per chunk and the rest
    are recomputed.
    """
    positions = defaultdict(list)
    full_mask = (1 << len(left)) - 1
    for position, label in enumerate(reversed(left)):
        positions[label].append(position)

    @lru_cache
    def get_match_mask(label: StartTag) -> int:
        return sum(1 << position for position in positions[label])

    def advance_row(row: int, label: StartTag) -> int:
        matched = row & get_match_mask(label) if label in positions else 0
        return ((row + matched) | (row - matched)) & full_mask if matched else row

    size = isqrt(len(right)) + 1
    chunks = [right[start : start + size][::-1] for start in range(0, len(right), size)]
    checkpoints = [full_mask]
    for chunk in chunks[:0:-1]:
        checkpoints.append(reduce(advance_row, chunk, checkpoints[-1]))
    for chunk in chunks:
        yield from list(accumulate(chunk, advance_row, initial=checkpoints.pop()))[
            :0:-1
        ]


def _align(
    left: list[Part], right: list[Part]
) -> Iterator[tuple[Part | None, Part | None]]:
    """Align parts on the longest common subsequence of their labels, with no limit on gap size."""
    if _labels(left) == _labels(right):
        yield from zip(left, right, strict=True)
        return
    left, right = _regroup(left, right), _regroup(right, left)
    i, last = 0, len(left) - 1
    for part, mask in zip(
        right, _iter_lcs_skip_masks(_labels(left), _labels(right)), strict=True
    ):
        while i <= last and left[i].label != part.label and mask >> (last - i) & 1:
            yield left[i], None
            i += 1
        if i <= last and left[i].label == part.label:
            yield left[i], part
            i += 1
        else:
            yield None, part
    yield from ((part, None) for part in left[i:])


def _classify_content(part: Part) -> str:
    """Return ``h1`` if a part has a headline, ``a`` if only links, else its first content tag."""
    if part.label == TEXT:
        return "a" if part.is_links else ""
    if part.label.tag in _LAYOUT_TAGS and ":" in part.label.name:
        return part.label.name.rpartition(":")[2]
    child_kinds = [_classify_content(child) for child in part.children]
    if "h1" in (part.label.tag, *child_kinds):
        return "h1"
    return next((kind or part.label.tag for kind in child_kinds if kind != "a"), "a")


def _finalize_element(element: Part) -> Part:
    """Collapse repeated children and, for layout elements, append the content kind to the label.

    This keeps a menu, an article and a footer in plain containers from being treated as repeats.
    """
    element.children = _collapse_repeats(element.children)
    if element.label.tag in _LAYOUT_TAGS:
        element.label = element.label._replace(
            name=f"{element.label.name}:{_classify_content(element)}"
        )
    return element


def parse_page(html: str) -> tuple[Part, list[str]]:
    """Parse a single page and return its wrapper and text blocks."""
    stack = [Part(StartTag(GROUP, "", PLAIN))]
    texts = []
    overflow_stack = []
    for token in tokenize(html):
        if isinstance(token, TextBlock):
            if not (overflow_stack and overflow_stack[-1]):
                text = Part(TEXT, chars=len(token.text), link_chars=token.link_chars)
                text.constant, text.blocks = xxh3_64_intdigest(token.text.encode()), [
                    len(texts)
                ]
                stack[-1].children.append(text)
                texts.append(token.text)
        elif token is not END_TAG and len(stack) < _MAX_DEPTH:
            stack.append(Part(token))
        elif token is not END_TAG:
            overflow_stack.append(token.role == FURNITURE or any(overflow_stack[-1:]))
        elif overflow_stack:
            overflow_stack.pop()
        elif (element := stack.pop()).children:
            stack[-1].children.append(_finalize_element(element))
    return replace(stack[0], children=_collapse_repeats(stack[0].children)), texts
