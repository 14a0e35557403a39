"""Main text extraction from web pages using per-host wrapper induction.

A wrapper captures what cannot be inferred from a single page: which text belongs to the template,
which lists are menus, and which element usually holds the prose. Page-level markup is used too,
including tags such as ``article`` and ``nav`` and classes such as ``comments``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lower, regexp_extract
from xxhash import xxh3_64_intdigest

from offblock.llm.arrays import CHUNK_BYTES, chunks
from offblock.llm.expressions import null_to_empty
from offblock.llm.markup import ARTICLE, FURNITURE, HEADER, MAIN
from offblock.llm.wrappers import GROUP, PROSE_TAGS, TEXT, Part, parse_page
from offblock.workspace import broadcast_if_small

# Minimum pages on which a text must be identical, or a list link-only, to count as template.
MIN_TEMPLATE_PAGES = 5
# Pre-aggregate each host's layouts in this many groups so no single task processes a whole host.
_LAYOUT_GROUPS = 1024
_WRAPPERS_SCHEMA = "host string, layout bigint, n_pages bigint, wrapper string"


def _is_template(part: Part, least_pages: int = MIN_TEMPLATE_PAGES) -> bool:
    """Check whether a text is identical on this page and at least ``least_pages`` wrapper pages."""
    return part.constant is not None and part.pages > least_pages


def _is_menu(part: Part) -> bool:
    """Check whether a div, or a list on every page, has only links and an optional fixed title."""
    is_on_every_page = part.pages > MIN_TEMPLATE_PAGES and not part.optional
    if not (
        part.label.tag == "div" or (part.label.tag in ("ul", "ol") and is_on_every_page)
    ):
        return False
    text_nodes = [node for node in part.walk() if node.label == TEXT]
    non_links = [node for node in text_nodes if not node.is_links]
    return (
        len(non_links) < len(text_nodes)
        and len(non_links) < 2
        and all(map(_is_template, non_links))
    )


def _is_comment_thread(part: Part) -> bool:
    """Check for repeated multi-field records, such as author and comment, with no h2/h3 heading."""
    containers = (node for node in part.walk() if node.label.tag in ("div", "article"))
    records = (
        node.children for node in containers if node.repeated and len(node.children) > 1
    )
    return any(
        {"h2", "h3"}.isdisjoint(field.label.tag for field in fields)
        for fields in records
    )


def _count_prose_chars(part: Part, with_constants: bool = False) -> int:
    """Count a part's non-link characters across pages, excluding nested containers."""
    own_chars = (
        part.chars - part.link_chars
        if with_constants or not _is_template(part, 2)
        else 0
    )
    prose_children = (child for child in part.children if child.label.tag in PROSE_TAGS)
    return own_chars + sum(
        _count_prose_chars(child, with_constants) for child in prose_children
    )


def _contains_article(part: Part) -> bool:
    """Check whether an apparent boilerplate element, such as a form, encloses the main content."""
    labels = [node.label for child in part.children for node in child.walk()]
    roles = {label.role for label in labels}
    tags = {label.tag for label in labels}
    has_article_body = ARTICLE in roles or (
        part.label.tag in ("form", "article") and "p" in tags
    )
    return MAIN in roles or (has_article_body and "h1" in tags)


def _strip_boilerplate(part: Part, in_article: bool = False) -> Part | None:
    """Return a copy without boilerplate or parts absent from this page, or None if no text remains.

    Prose seen only on other pages is still a useful signal, so it counts toward its container.
    """
    role = part.label.role
    is_boilerplate = (
        role == FURNITURE or (role == HEADER and not in_article) or _is_menu(part)
    )
    if is_boilerplate and not _contains_article(part):
        return None
    in_article |= role in (ARTICLE, MAIN)
    children = [
        cleaned
        for child in part.children
        if (cleaned := _strip_boilerplate(child, in_article))
    ]
    if not children:
        return part if part.blocks else None
    stripped = replace(part, children=children)
    if part.label.tag not in PROSE_TAGS:
        stripped.chars = _count_prose_chars(part) - _count_prose_chars(stripped)
    return stripped


def _iter_container_paths(
    part: Part, ancestors: tuple[Part, ...] = ()
) -> Iterator[tuple[Part, ...]]:
    """Yield the paths from ``part`` to itself and to each descendant container."""
    if not ancestors or part.label.tag not in PROSE_TAGS:
        yield (*ancestors, part)
    for child in part.children:
        yield from _iter_container_paths(child, (*ancestors, part))


def _continues_in_parent(part: Part, parent: Part) -> bool:
    """Check whether a container's text continues in its parent."""
    if part.label.role == ARTICLE:
        return False
    is_section = (
        part.repeated or part.label.tag in ("section", GROUP) or parent.repeated
    )
    return is_section or 4 * _count_prose_chars(parent) > _count_prose_chars(
        part, with_constants=True
    )


def _find_article(root: Part) -> Part:
    """Find the container with the most prose per match and expand it to the enclosing article.

    A comment thread following the container's own prose is excluded.
    """

    def score_path(path: tuple[Part, ...]) -> tuple:
        roles = {part.label.role for part in path}
        container = path[-1]
        has_headline = any(
            child.label.tag == "h1" and _count_prose_chars(child)
            for child in container.children
        )
        prose_scores = (
            _count_prose_chars(container, with_constants)
            / container.matches
            * (1 + has_headline)
            for with_constants in (False, True)
        )
        return MAIN in roles, ARTICLE in roles, *prose_scores

    *ancestors, best = path = max(_iter_container_paths(root), key=score_path)
    while ancestors and (
        any(node.label.role == ARTICLE for node in ancestors)
        or _continues_in_parent(best, ancestors[-1])
    ):
        best = ancestors.pop()
    cutoff = len(best.children)
    path_ids = set(map(id, path))
    for child_idx, child in reversed(list(enumerate(best.children))):
        if child.label.tag in PROSE_TAGS or id(child) in path_ids:
            return replace(best, children=best.children[:cutoff])
        cutoff = child_idx if _is_comment_thread(child) else cutoff
    return best


def extract_article_text(html: str, wrapper: Part | None = None) -> str:
    """Extract a page's article text, including the headline and excluding template text."""
    page, texts = parse_page(html)
    if (page := _strip_boilerplate(page.absorb(wrapper) if wrapper else page)) is None:
        return ""
    text_parts = [part for part in _find_article(page).walk() if part.blocks]
    title_parts = [
        node for part in page.walk() if part.label.tag == "h1" for node in part.walk()
    ]
    title_blocks = {block_idx for part in title_parts for block_idx in part.blocks}
    selected_blocks = {block_idx for part in text_parts for block_idx in part.blocks}

    template_parts = [part for part in text_parts if _is_template(part)]
    # If constant text dominates, the host's pages are duplicates of one article, so keep it.
    if 2 * sum(part.chars for part in template_parts) < sum(
        part.chars for part in text_parts
    ):
        selected_blocks -= {
            block_idx for part in template_parts for block_idx in part.blocks
        } - title_blocks
    if selected_blocks.isdisjoint(title_blocks):
        title_candidates = (
            part.blocks for part in title_parts if not _is_template(part)
        )
        first_block = min(selected_blocks)
        selected_blocks.update(
            sorted(
                block_idx
                for block_idx in chain(*title_candidates)
                if block_idx < first_block
            )[-1:]
        )
    return " ".join(texts[block_idx] for block_idx in sorted(selected_blocks))


def _url_host() -> Column:
    """Extract the lowercase host from ``url``, or an empty string if it has none."""
    pattern = r"^\s*+(?:(?:[a-zA-Z][\w+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:]*+)"
    return lower(regexp_extract(null_to_empty("url"), pattern, 1)).alias("host")


def _iter_rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in names), strict=True)


def _split_batches(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in chunks(batch[name]))


def _wrappers_to_batches(
    wrappers: Iterable[tuple[tuple[str, int], Part]],
) -> Iterator[pa.RecordBatch]:
    """Serialize wrappers into batches sized by bytes, since a wrapper can be arbitrarily large."""
    rows, batch_bytes = [], 0
    for (host, layout), wrapper in wrappers:
        serialized = wrapper.dumps()
        rows.append(
            {
                "host": host,
                "layout": layout,
                "n_pages": wrapper.pages,
                "wrapper": serialized,
            }
        )
        if (batch_bytes := batch_bytes + len(serialized)) >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _infer_layout_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Infer one wrapper per host and layout expression within each chunk."""
    for batch in batches:
        for rows in chunks(batch["html"]):
            layouts = {}
            for host, html in _iter_rows(batch[rows], "host", "html"):
                page = parse_page(html)[0]
                key = host, xxh3_64_intdigest(page.expression().encode()) >> 1
                layouts[key] = layouts[key].absorb(page) if key in layouts else page
            yield from _wrappers_to_batches(layouts.items())


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequentially merge the sorted wrappers for each host and group.

    Wrappers with the same layout are merged first, so the result is independent of partitioning.
    """

    def merge(wrappers: Iterable[Part]) -> Part:
        return reduce(Part.absorb, wrappers)

    def merge_group(rows: Iterable[tuple]) -> Part:
        layouts = groupby(rows, itemgetter(2))
        return merge(
            merge(Part.loads(row[3]) for row in layout_rows)
            for _, layout_rows in layouts
        )

    chunks = _split_batches(batches, "wrapper")
    rows = chain.from_iterable(
        _iter_rows(chunk, "host", "group", "layout", "wrapper") for chunk in chunks
    )
    return _wrappers_to_batches(
        (key, merge_group(group)) for key, group in groupby(rows, itemgetter(0, 1))
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host from all of its pages.

    Returns ``host``, ``n_pages`` and ``wrapper``, which can be deserialized with ``Part.loads``.

    Pages are aligned in full without pruning, so a wrapper grows with the number of distinct parts
    on its host. Only wrappers are shuffled, never pages, and a task holds two wrappers at a time.
    """
    host_pages = pages.select(_url_host(), null_to_empty("html").alias("html"))
    wrappers = host_pages.mapInArrow(_infer_layout_wrappers, _WRAPPERS_SCHEMA)
    for n_groups in (_LAYOUT_GROUPS, 1):
        grouped = wrappers.withColumn("group", col("layout") % n_groups)
        repartitioned = grouped.repartition("host", "group")
        sorted_wrappers = repartitioned.sortWithinPartitions("host", "group", "layout")
        wrappers = sorted_wrappers.mapInArrow(_merge_wrappers, _WRAPPERS_SCHEMA)
    return wrappers.drop("layout")


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each page's main text, caching only the wrappers needed by the current chunk."""
    wrapper_cache = {}
    for chunk in _split_batches(_split_batches(batches, "html"), "wrapper"):
        pages = list(_iter_rows(chunk, "html", "wrapper"))
        chunk_wrappers = {wrapper for _, wrapper in pages if wrapper}
        wrapper_cache = {
            wrapper: wrapper_cache.get(wrapper) or Part.loads(wrapper)
            for wrapper in chunk_wrappers
        }
        texts = [
            extract_article_text(html, wrapper_cache.get(wrapper))
            for html, wrapper in pages
        ]
        yield chunk.select(["page_id", "url"]).append_column("text", pa.array(texts))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the main text from each row's ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text consists of the article's blocks in page order, joined by spaces, excluding menus,
    headers, footers, sidebars, notices, ads, forms and reader comments. ``wrappers`` are inferred
    from the pages if not provided. Pages whose host has no wrapper are processed independently.

    Null or empty HTML yields an empty string, and long or deeply nested pages are parsed in full.
    URLs that are null or have no host are grouped as one host. Ties between candidate articles go
    to the first. Duplicate rows and null IDs are preserved. Other columns are ignored, and empty
    input gives an empty result.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    host_pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        _url_host(),
        null_to_empty("html").alias("html"),
    )
    pages_with_wrappers = host_pages.join(
        broadcast_if_small(wrappers.select("host", "wrapper")), "host", "left"
    )
    texts = pages_with_wrappers.mapInArrow(
        _extract_batches, "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))
