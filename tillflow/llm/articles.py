"""Identify the slots of a site's wrapper that contain article content.

Article content is non-link text that varies across pages. Text repeated on every page gets almost no
weight, regardless of its markup. Tags and class names that indicate boilerplate, such as menus and ads,
resolve the remaining cases. These hints matter most for single-page sites.
"""

from collections import Counter
from collections.abc import Container, Iterator, Sequence
from typing import NamedTuple

from tillflow.llm.markup import (
    COMMENTS_HEADING,
    FURNITURE,
    HEADING_TAGS,
    SUSPECT,
    TEXT,
    get_tag,
)
from tillflow.llm.wrappers import ROOT, Term, estimate_distinct_texts, members

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption figcaption figure hgroup p pre summary".split()
)
_LIST_TAGS = frozenset("dd details dl dt li ol table tr ul".split())
_CELL_TAGS = frozenset(("td", "th"))
# Minimum number of pages on which identical text must appear to count as template text.
_MIN_TEMPLATE_PAGES = 3
# Articles can share lines by chance, so text inside an <article> element has a higher threshold.
_MIN_IN_ARTICLE_OCCURRENCES = 20
# A block whose distinct ratio is at most this fraction of the article's is rotating boilerplate, such as ads.
_BOILERPLATE_DISTINCT_RATIO = 0.4
# Override a name-based boilerplate hint if the element's prose outweighs the best candidate's by this factor.
_OVERRIDE_WEIGHT = 5

Path = tuple[Term, ...]


class ArticleTemplate(NamedTuple):
    """One article layout of a site, with the IDs of its content slots (`slots`) and end markers (`ends`).

    `constants` holds the digests of template texts that share a slot with article content.
    """

    slots: frozenset[int]
    ends: frozenset[int]
    constants: frozenset[int]

    def places_among(self, page_slots: Sequence[Term | None]) -> list[int]:
        indices = []
        for index, slot in enumerate(page_slots):
            if indices and id(slot) in self.ends:
                break
            if id(slot) in self.slots:
                indices.append(index)
        return indices


def find_article_templates(wrapper: Term) -> list[ArticleTemplate]:
    """Return the site's article templates, highest-ranked first.

    Assumes one article per page. A region yields an additional template only if its page count does not
    exceed the number of pages still without an article; otherwise it is treated as secondary content.
    """
    templates = []
    assigned_ids = set()
    remaining_pages = wrapper.pages
    for path in _rank_candidate_regions(wrapper):
        if path[-1].pages > remaining_pages or not _score_candidate(path):
            continue
        depth = max(
            (n for n, term in enumerate(path, 1) if get_tag(term.label) == "article"),
            default=len(path),
        )
        region = path[depth - 1]
        slots = list(_content_slots(region))
        if slots and assigned_ids.isdisjoint(map(id, slots)):
            slots += _surrounding_content(path[:depth])
            assigned_ids.update(map(id, slots))
            templates.append(
                ArticleTemplate(
                    frozenset(map(id, slots)),
                    _find_end_markers(region),
                    _find_constant_texts(region, slots),
                )
            )
            remaining_pages -= region.pages
    return templates


def _rank_candidate_regions(wrapper: Term) -> list[Path]:
    """Rank regions best first. Suspected boilerplate ranks first only if it has a title and nearly all the prose."""
    ranked = sorted(_places((wrapper,)), key=_score_candidate, reverse=True)
    suspect_paths = (
        candidate
        for path in _find_suspect_paths((wrapper,))
        for candidate in _places(path)
    )
    titled_paths = (
        path
        for path in suspect_paths
        if _count_paragraphs(path[-1]) > path[-1].count
        and (_heading_slots(path[-1]) or _find_preceding_title(path)[1])
    )
    best_suspect = max(titled_paths, key=_score_candidate, default=None)
    if best_suspect and _prose_weight(
        best_suspect[-1]
    ) > _OVERRIDE_WEIGHT * _prose_weight(ranked[0][-1]):
        return [best_suspect, *ranked]
    return ranked


def _find_suspect_paths(path: Path) -> Iterator[Path]:
    """Yield paths to elements classified as boilerplate by name alone."""
    for child in members(path[-1].children):
        if not _is_boilerplate(child) or child.label.startswith(SUSPECT):
            yield from [(*path, child)] if _is_boilerplate(child) else ()
            yield from _find_suspect_paths((*path, child))


def _find_end_markers(region: Term) -> frozenset[int]:
    """Return slot IDs of comment section headings. Those found on few pages count as article headings instead."""
    headings = (
        term
        for term in _walk_subtree(region)
        if term.label == COMMENTS_HEADING and _is_on_most_pages(term, region)
    )
    return frozenset(id(slot) for heading in headings for slot in _text_slots(heading))


def _find_constant_texts(region: Term, slots: Sequence[Term]) -> frozenset[int]:
    """Return digests of texts the region repeats on every page; empty if there are too few distinct articles."""
    common_terms = (
        term
        for term in _walk_subtree(region)
        if term.pages >= _MIN_TEMPLATE_PAGES and _is_on_most_pages(term, region)
    )
    constants = frozenset().union(*(term.constants for term in common_terms))
    blocks_per_page = sum(slot.count for slot in slots) / region.pages
    n_articles = sum(map(_estimate_distinct_texts, slots)) / blocks_per_page
    min_articles = (
        _MIN_IN_ARTICLE_OCCURRENCES
        if get_tag(region.label) == "article"
        else _MIN_TEMPLATE_PAGES
    )
    content_ids = set(map(id, slots))
    n_excluded = sum(
        id(slot) not in content_ids and _is_template(slot)
        for slot in _text_slots(region)
    )
    return (
        constants
        if n_articles > min_articles - 1
        and 2 * (len(constants) - n_excluded) < blocks_per_page
        else frozenset()
    )


def _is_on_most_pages(term: Term, region: Term) -> bool:
    return 2 * term.pages > region.pages


def _walk_subtree(term: Term) -> Iterator[Term]:
    yield term
    for child in term.children:
        yield from _walk_subtree(child)


def _text_slots(term: Term) -> list[Term]:
    return [node for node in _walk_subtree(term) if node.label == TEXT]


def _count_paragraphs(term: Term) -> int:
    return sum(node.count for node in _walk_subtree(term) if get_tag(node.label) == "p")


def _is_boilerplate(term: Term) -> bool:
    """Return whether an element is marked as boilerplate or comments and does not wrap the main content."""
    has_comments_heading = (
        term.label != ROOT
        and bool(term.children)
        and term.children[0].label == COMMENTS_HEADING
    )
    if not term.label.startswith((FURNITURE, SUSPECT)) and not (
        has_comments_heading and term.children[0].count == term.count
    ):
        return False
    if get_tag(term.label) not in ("article", "div", "form", "main", "section"):
        return True
    tags = {get_tag(node.label) for node in _walk_subtree(term)}
    return not (
        "main" in tags
        or "h1" in tags
        and ("article" in tags or _count_paragraphs(term) > term.count)
    )


def _content_children(term: Term) -> list[Term]:
    return [child for child in members(term.children) if not _is_boilerplate(child)]


def _is_link_heavy(term: Term) -> bool:
    slots = _text_slots(term)
    return 2 * sum(slot.link_chars for slot in slots) > sum(
        slot.chars for slot in slots
    )


def _is_template(term: Term) -> bool:
    return all(
        slot.texts.bit_count() == 1 and slot.pages >= _MIN_TEMPLATE_PAGES
        for slot in _text_slots(term)
    )


def _is_prose(term: Term) -> bool:
    """Return whether a term is text, a paragraph, or a list, table or subheaded section containing only prose."""
    tag = get_tag(term.label)
    children = _content_children(term)
    if term.label == TEXT or tag in _PARAGRAPH_TAGS:
        return True
    if tag in _CELL_TAGS:
        return (
            all(child.label == TEXT and not child.repeated for child in children)
            and len(children) <= 1
        )
    is_section = tag == "section" or term.repeated
    is_section = (
        is_section
        and bool(children)
        and get_tag(children[0].label) in ("h2", "h3")
        and not _is_link_heavy(children[0])
    )
    return (tag in _LIST_TAGS or is_section) and all(map(_is_prose, children))


def _is_record(term: Term) -> bool:
    """Return whether an element has heterogeneous fields, such as a comment with an author and a body."""
    children = [child for child in _content_children(term) if _text_slots(child)]
    return not _is_prose(term) and (
        len({child.label for child in children}) > 1 or any(map(_is_record, children))
    )


def _flag_repeated_siblings(siblings: list[Term]) -> list[bool]:
    """Flag siblings whose structure occurs more than once per page."""
    signatures = [
        (term.label, tuple(child.label for child in members(term.children)[:1]))
        for term in siblings
    ]
    counts = Counter(signatures)
    return [
        term.repeated and term.count > term.pages or counts[signature] > 1
        for term, signature in zip(siblings, signatures)
    ]


def _estimate_distinct_texts(slot: Term) -> float:
    """Estimate the number of distinct texts in a slot."""
    return min(estimate_distinct_texts(slot.texts), slot.count)


def _max_distinct_ratio(term: Term) -> float:
    """Return the highest ratio of distinct to total texts across the term's slots."""
    return max(
        (_estimate_distinct_texts(slot) / slot.count for slot in _text_slots(term)),
        default=0.0,
    )


def _content_weight(term: Term) -> float:
    """Estimate the character count of distinct texts, excluding links and boilerplate."""
    if term.label != TEXT:
        return sum(map(_content_weight, _content_children(term)))
    return (
        0.0
        if _is_link_heavy(term)
        else (term.chars - term.link_chars) * _max_distinct_ratio(term)
    )


def _prose_weight(term: Term) -> float:
    """Return the weight of an element's direct prose plus the highest discounted weight of a nested element."""
    children = _content_children(term)
    direct_weight = 0.0
    nested_weight = 0.0
    for child, is_repeated in zip(children, _flag_repeated_siblings(children)):
        if _is_prose(child) or is_repeated and not _is_record(child):
            direct_weight += _content_weight(child)
        else:
            nested_weight = max(
                nested_weight, _prose_weight(child) * (0.1 if is_repeated else 0.5)
            )
    return direct_weight + nested_weight


def _places(path: Path) -> Iterator[Path]:
    """Yield paths to all candidate article regions, skipping repeated records that have no title."""
    yield path
    children = _content_children(path[-1])
    for child, is_repeated in zip(children, _flag_repeated_siblings(children)):
        if not _is_prose(child) and not (
            is_repeated and _is_record(child) and not _title_slots(child)
        ):
            yield from _places((*path, child))


def _score_candidate(path: Path) -> float:
    has_semantic_tag = any(get_tag(term.label) in ("article", "main") for term in path)
    has_title = "h1" in (
        get_tag(child.label) for child in _content_children(path[-1])
    ) or bool(_find_preceding_title(path, ["h1"])[1])
    return (
        _prose_weight(path[-1])
        * (4 if has_semantic_tag else 1)
        * (4 if has_title else 1)
    )


def _content_slots(region: Term) -> Iterator[Term]:
    """Yield a region's slots, excluding boilerplate, link lists, template text and secondary content."""
    children = _content_children(region)
    body_slots = (
        slot
        for child in children
        if get_tag(child.label) not in HEADING_TAGS
        for slot in _text_slots(child)
    )
    baseline_ratio = _max_distinct_ratio(
        max(body_slots, key=_content_weight, default=region)
    )
    content_labels = {
        child.label
        for child in children
        if not _is_repetitive(child, region, baseline_ratio)
        and not _is_link_heavy(child)
    }
    secondary_flags = _flag_non_article_parts(region)
    has_prose = any(
        _content_weight(child)
        and get_tag(child.label) not in HEADING_TAGS
        and not is_secondary
        for child, is_secondary in zip(children, secondary_flags)
    )
    for child, is_secondary in zip(children, secondary_flags):
        tag = get_tag(child.label)
        if tag == "h1" or tag in HEADING_TAGS and not _is_template(child):
            yield from _text_slots(child)
        elif child.label in content_labels and not (is_secondary and has_prose):
            yield from (
                _text_slots(child)
                if tag in (TEXT, "p", "table") and _is_prose(child)
                else _content_slots(child)
            )
    yield from _headings_in_boilerplate(region)


def _headings_in_boilerplate(region: Term) -> Iterator[Term]:
    """Yield article headings found in boilerplate: titles in headers and infrequent headings about comments."""
    is_article = get_tag(region.label) == "article"
    for child in filter(_is_boilerplate, members(region.children)):
        if child.label == COMMENTS_HEADING:
            yield from () if _is_on_most_pages(child, region) else _text_slots(child)
            continue
        titles = _title_slots(child) or (
            _heading_slots(child)[:1]
            if "header" in child.label and not _title_slots(region)
            else []
        )
        # Outside an <article> element, a title that never varies is assumed to be the site name.
        yield from (slot for slot in titles if is_article or slot.texts.bit_count() > 1)


def _is_repetitive(term: Term, region: Term, baseline_ratio: float) -> bool:
    """Return whether a term's text repeats far more than the article's, which may itself have duplicate pages."""
    if (
        term.pages < _MIN_TEMPLATE_PAGES
        or _max_distinct_ratio(term) > _BOILERPLATE_DISTINCT_RATIO * baseline_ratio
    ):
        return False
    # Plain prose found on only a few pages may belong to a heavily duplicated article.
    return (
        "." in term.label
        or not _is_prose(term)
        or _is_on_most_pages(term, region)
        and _is_template(term)
    )


def _flag_non_article_parts(region: Term) -> list[bool]:
    """Flag repeated records, record lists, small named text-only blocks and a trailing section with a fixed heading."""
    children = _content_children(region)
    weights = Counter()
    for child in children:
        weights[child.label] += _content_weight(child)
    # If the region has no headings, treat its leading block as the title.
    title = (
        children[0]
        if children and children[0].count == region.count and not _heading_slots(region)
        else None
    )
    footer = [child for child in children if _has_fixed_heading(child)]
    footer = footer[0] if len(footer) == 1 and footer[0] is children[-1] else None

    def is_small_block(child: Term) -> bool:
        is_text_block = (
            not _is_prose(child)
            and "." in child.label
            and all(node.label == TEXT for node in _content_children(child))
        )
        return (
            is_text_block
            and child is not title
            and 3 * weights[child.label] < weights.total()
        )

    return [
        child is footer
        or is_small_block(child)
        or is_repeated
        and _is_record(child)
        or _is_record_list(child)
        for child, is_repeated in zip(children, _flag_repeated_siblings(children))
    ]


def _has_fixed_heading(term: Term) -> bool:
    """Return whether an element has varying text under a constant heading, as a comment section does."""
    first = next(iter(_content_children(term)), term)
    return (
        first is not term
        and get_tag(first.label) in HEADING_TAGS
        and _is_template(first)
        and not _is_template(term)
    )


def _is_record_list(term: Term) -> bool:
    """Return whether an element contains only a list of records, ignoring headings and template text."""
    children = _content_children(term)
    record_flags = [
        is_repeated and _is_record(child) or _is_record_list(child)
        for child, is_repeated in zip(children, _flag_repeated_siblings(children))
        if get_tag(child.label) not in HEADING_TAGS and not _is_template(child)
    ]
    return bool(record_flags) and all(record_flags) and not _title_slots(term)


def _heading_slots(term: Term, tags: Container[str] = HEADING_TAGS) -> list[Term]:
    return [
        slot
        for node in _walk_subtree(term)
        if get_tag(node.label) in tags
        for slot in _text_slots(node)
    ]


def _title_slots(term: Term) -> list[Term]:
    return _heading_slots(term, ["h1"])


def _neighbours(path: Path) -> tuple[list[Term], list[Term]]:
    """Return a region's preceding and following siblings, each ordered nearest first."""
    siblings = members(path[-2].children) if len(path) > 1 else list(path)
    index = next(index for index, sibling in enumerate(siblings) if sibling is path[-1])
    return siblings[:index][::-1], siblings[index + 1 :]


def _find_preceding_title(
    path: Path, tags: Sequence[str] = ("h1", "h2")
) -> tuple[int, list[Term]]:
    """Find a title just before an untitled region, returning the number of intervening siblings and the title slots."""
    region = path[-1]
    leading_tags = [
        get_tag(child.label)
        for child in _content_children(region)[:1]
        if child.count == region.count
    ]
    for tag in tags:
        if _title_slots(region) or tag in leading_tags:
            break
        for gap, sibling in enumerate(_neighbours(path)[0][:4]):
            titles = [
                slot
                for slot in _heading_slots(sibling, [tag])
                if _may_be_title(slot, sibling, region)
            ]
            if titles:
                # If the sibling has substantial text of its own, the title belongs to that text instead.
                return (
                    (gap, titles)
                    if _content_weight(sibling) <= 2 * sum(map(_content_weight, titles))
                    else (0, [])
                )
    return 0, []


def _may_be_title(slot: Term, container: Term, region: Term) -> bool:
    """Check a title candidate. A constant heading is the site name if it is in a header or menu, or articles vary."""
    if slot.texts.bit_count() > 1:
        return slot.count == slot.pages or bool(_title_slots(container))
    has_menu = any(
        _is_link_heavy(other) for other in _text_slots(container) if other is not slot
    )
    return not (
        _is_boilerplate(container)
        or has_menu
        or _is_template(slot)
        and not _is_template(region)
    )


def _surrounding_content(path: Path) -> list[Term]:
    """Return the slots of a region's preceding title and of body content on either side; empty without such a title."""
    region, (gap, titles), (preceding, following) = (
        path[-1],
        _find_preceding_title(path),
        _neighbours(path),
    )
    if not titles:
        return []

    def is_body(sibling: Term) -> bool:
        is_plain = (
            all(map(_is_prose, _content_children(sibling)))
            and not _has_fixed_heading(sibling)
            and not _is_link_heavy(sibling)
        )
        is_content = not _is_boilerplate(sibling) and not _is_repetitive(
            sibling, region, _max_distinct_ratio(region)
        )
        return is_plain and is_content and _count_paragraphs(sibling) > 0

    def is_continuation(sibling: Term) -> bool:
        # A body continuation appears on every page (unlike comments) and has multiple paragraphs (unlike ads).
        is_always_populated = any(
            slot.pages >= region.pages for slot in _text_slots(sibling)
        )
        return (
            path[-2].label != ROOT
            and is_always_populated
            and _count_paragraphs(sibling) > sibling.count
        )

    body_siblings = filter(
        is_body, [*preceding[:gap], *filter(is_continuation, following)]
    )
    return [
        *titles,
        *(slot for sibling in body_siblings for slot in _content_slots(sibling)),
    ]
