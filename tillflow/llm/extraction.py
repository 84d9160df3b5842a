"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Wrappers can be merged in the same way as pages, so inference runs as a tree aggregation. Each task
pre-aggregates pages with identical tokens, a host's distinct token streams are merged within a fixed
number of salt buckets (`lane`), and the buckets are merged into one wrapper. No task needs all pages of a
host, inference shuffles no HTML, and the merge order is fixed, so the result is independent of partitioning.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, repeat
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_extract
from xxhash import xxh3_64_intdigest

from tillflow.llm import wrappers
from tillflow.llm.articles import ArticleTemplate, find_article_templates
from tillflow.llm.batches import decode_utf8, map_partitions, to_utf8_bytes
from tillflow.llm.markup import tokenize
from tillflow.storage import materialize

_NUM_SALT_BUCKETS = 64
_MAX_BUFFERED_TOKENS = 1 << 19
_PARTIAL_WRAPPER_SCHEMA = "host string, lane long, shape long, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one `wrapper` per `host` from `pages` (`url`, `html`), serialized for `wrappers.loads`.

    Pages whose URL is null or has no host are grouped under an empty host name.
    """
    partial_wrappers = map_partitions(
        pages.select(_extract_host(), to_utf8_bytes("html")),
        _build_partial_wrappers,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    salted_wrappers = map_partitions(
        partial_wrappers.repartition("host", "lane").sortWithinPartitions(
            "host", "lane", "shape"
        ),
        _merge_wrappers,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    wrappers_by_host = salted_wrappers.select(
        "host", lit(0), "lane", "wrapper"
    ).repartition("host")
    return map_partitions(
        wrappers_by_host.sortWithinPartitions("host", "lane"),
        _merge_wrappers,
        _PARTIAL_WRAPPER_SCHEMA,
    ).select("host", "wrapper")


def extract_text(pages: DataFrame, site_wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and article `text` for each row, with one line per block and whitespace collapsed.

    If `site_wrappers` is omitted, wrappers are inferred from `pages`. If a host has no wrapper, one is built
    from the page itself. The text is empty if the HTML is null or contains no article. Null ids and duplicate
    rows are processed normally. Spark broadcasts the wrappers if their stored size allows; otherwise it
    shuffles the pages by host and splits skewed partitions.
    """
    if site_wrappers is None:
        site_wrappers = materialize(infer_wrappers(pages))
    pages_with_host = pages.select(
        col("page_id").cast("long"), "url", to_utf8_bytes("html"), _extract_host()
    )
    joined = pages_with_host.join(site_wrappers, "host", "left").select(
        "page_id", "url", "html", "wrapper"
    )
    return map_partitions(
        joined, _extract_partition, "page_id long, url string, text string"
    )


def _extract_host() -> Column:
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return coalesce(lower(host), lit("")).alias("host")


def _build_partial_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a literal wrapper for each host and token stream, with statistics aggregated over its pages."""

    def flush() -> Iterator[tuple]:
        for (host, tokens), (page_count, slots, constants) in buffer.items():
            tokens_hash = xxh3_64_intdigest(" ".join(tokens).encode()) >> 1
            wrapper = wrappers.build_literal_wrapper(
                tokens, page_count, iter(slots), constants
            )
            yield host, tokens_hash % _NUM_SALT_BUCKETS, tokens_hash, wrappers.dumps(
                wrapper
            )
        buffer.clear()

    buffer, buffered_tokens = {}, 0
    for host, html in rows:
        tokens, blocks, link_chars, container_indices = tokenize(decode_utf8(html))
        digests = list(map(wrappers.text_digest, blocks))
        container_digests = set(zip(container_indices, digests))
        page_count, slots, constants = buffer.get(
            (host, tokens), (0, repeat((0, 0, 0)), container_digests)
        )
        slots = [
            (
                total_chars + len(block),
                total_link_chars + block_link_chars,
                sketch | wrappers.build_text_sketch(digest),
            )
            for (
                total_chars,
                total_link_chars,
                sketch,
            ), block, block_link_chars, digest in zip(
                slots, blocks, link_chars, digests
            )
        ]
        buffer[host, tokens] = page_count + 1, slots, constants & container_digests
        buffered_tokens += 0 if page_count else len(tokens) + 1
        if buffered_tokens >= _MAX_BUFFERED_TOKENS:
            yield from flush()
            buffered_tokens = 0
    yield from flush()


def _merge_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (host, salt), bucket_rows in groupby(rows, itemgetter(0, 1)):
        rows_by_shape = groupby(bucket_rows, itemgetter(2))
        shape_wrappers = (
            reduce(wrappers.added, (wrappers.loads(row[3]) for row in shape_rows))
            for _, shape_rows in rows_by_shape
        )
        yield host, salt, 0, wrappers.dumps(reduce(wrappers.generalise, shape_wrappers))


def _extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
    @lru_cache(maxsize=256)
    def load_wrapper_and_templates(
        serialized_wrapper: str,
    ) -> tuple[wrappers.Term, list[ArticleTemplate]]:
        wrapper = wrappers.loads(serialized_wrapper)
        return wrapper, find_article_templates(wrapper)

    @lru_cache(maxsize=1024)
    def find_article_blocks(
        serialized_wrapper: str, tokens: tuple[str, ...]
    ) -> tuple[list[int], frozenset[int]]:
        wrapper, templates = load_wrapper_and_templates(serialized_wrapper)
        slots = list(
            wrappers.match_slots(
                wrapper, wrappers.build_literal_wrapper(tokens, 1, repeat(()))
            )
        )
        matches = (
            (template.places_among(slots), template.constants) for template in templates
        )
        return next((match for match in matches if match[0]), ([], frozenset()))

    for page_id, url, html, serialized_wrapper in rows:
        page = tokenize(decode_utf8(html))
        block_indices, constants = find_article_blocks(
            serialized_wrapper or next(_build_partial_wrappers(iter([("", html)])))[3],
            page.tokens,
        )
        blocks = (page.blocks[index] for index in block_indices)
        yield page_id, url, "\n".join(
            b
            for b in blocks
            if not constants or wrappers.text_digest(b) not in constants
        )
