"""Union-free regular expressions over a site's token streams, inferred by progressive alignment.

Each page starts as a literal wrapper. Aligning a wrapper with another page or wrapper resolves each mismatch:
differing texts become a slot, an element missing from one side becomes optional, and an unmatched element that
resembles its neighbours is collapsed with them into a repeated group. Based on Crescenzi, Mecca and
Merialdo, "RoadRunner", 2001.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from tillflow.llm.markup import CLOSE, TEXT, get_tag

ROOT, GROUP = "#root", "#group"

# A text sketch is a multiresolution bitmap. Each level samples half as many texts as the previous; the last gets the rest.
_BITMAP_BITS, _BITMAPS = 256, 48
# A bitmap with fewer unset bits is too saturated to give a reliable estimate.
_MIN_UNSET_BITS = 32
_MAX_REPEAT_PERIOD = 6
# Longer sibling sequences are assumed to be repetitions, which bounds the size of every alignment.
_MAX_TERMS = 64
# Maximum members per group. Exceeds the number of distinct labels without a class name.
_MAX_TERM_GROUPS = 96
_GENERIC_TAGS = frozenset(("div", "section", "table", "tr", "td"))


class Term(NamedTuple):
    """A wrapper node: an element with its children, a text slot, or a `GROUP` representing `(a? b? ...)+`.

    The term occurred `count` times across `pages` pages. A slot also tracks text statistics: total characters,
    link characters, and a sketch in which each text sets one bit, used to estimate the distinct count.
    A container's `constants` are the hashes of the texts it contained on every page, regardless of slot.
    """

    label: str
    children: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    texts: int = 0
    constants: frozenset[int] = frozenset()


def text_digest(text: str) -> int:
    return xxh3_64_intdigest(text.encode())


def build_text_sketch(digest: int) -> int:
    """Build the sketch for a single text digest. Sketches can be merged with `|` in any order."""
    level_hash, bit = divmod(digest, _BITMAP_BITS)
    level = _BITMAPS - 1 - (level_hash % (1 << _BITMAPS - 1)).bit_length()
    return 1 << level * _BITMAP_BITS + bit


def estimate_distinct_texts(sketch: int) -> float:
    """Estimate the number of distinct texts in a sketch, with about 5% standard error at any cardinality.

    Applies linear counting to the bitmaps after the last saturated one and corrects for their sampling rate
    (Estan, Varghese and Fisk, "Bitmap Algorithms for Counting Active Flows on High Speed Links", 2003).
    """
    estimate, scale = 0.0, 1
    for level, offset in enumerate(range(0, sketch.bit_length(), _BITMAP_BITS)):
        unset_bits = (
            _BITMAP_BITS - (sketch >> offset & (1 << _BITMAP_BITS) - 1).bit_count()
        )
        if unset_bits < _MIN_UNSET_BITS:
            estimate, scale = 0.0, 2 << level
        else:
            estimate += _BITMAP_BITS * math.log(_BITMAP_BITS / unset_bits)
    return estimate * scale


def build_literal_wrapper(
    tokens: Sequence[str],
    page_count: int,
    slot_stats: Iterator[Sequence[int]],
    constants: Iterable[tuple[int, int]] = (),
) -> Term:
    """Build the wrapper for `page_count` pages with identical tokens, given the three text statistics of each slot.

    `constants` holds the container's token index and the digest of each block common to all of these pages.
    """
    digests_by_container = defaultdict(list)
    for container_index, digest in constants:
        digests_by_container[container_index].append(digest)

    def build_element(index: int, label: str, children: list[Term]) -> Term:
        return Term(
            label,
            tuple(children),
            pages=page_count,
            count=page_count,
            constants=frozenset(digests_by_container.get(index, ())),
        )

    stack: list[tuple[int, str, list[Term]]] = [(-1, ROOT, [])]
    for index, token in enumerate(tokens):
        if token == TEXT:
            stack[-1][2].append(
                Term(TEXT, (), False, False, page_count, page_count, *next(slot_stats))
            )
        elif token == CLOSE:
            element = build_element(*stack.pop())
            stack[-1][2].append(element)
        else:
            stack.append((index, token, []))
    return build_element(*stack[0])


def added(first: Term, second: Term) -> Term:
    """Combine the statistics of two literal wrappers built from the same tokens."""
    sums = (left + right for left, right in zip(first[4:-2], second[4:-2]))
    children = tuple(map(added, first.children, second.children))
    sketch = first.texts | second.texts
    constants = first.constants & second.constants
    return Term(first.label, children, False, False, *sums, sketch, constants)


def generalise(first: Term, second: Term, same_pages: bool = False) -> Term:
    """Merge two terms with the same label into one that matches everything either term matches."""
    return Term(
        first.label,
        _merge(first.children, second.children, same_pages),
        (
            first.optional and second.optional
            if same_pages
            else first.optional or second.optional
        ),
        first.repeated or second.repeated,
        max(first.pages, second.pages) if same_pages else first.pages + second.pages,
        first.count + second.count,
        first.chars + second.chars,
        first.link_chars + second.link_chars,
        first.texts | second.texts,
        first.constants & second.constants,
    )


def match_slots(wrapper: Term | None, page: Term) -> Iterator[Term | None]:
    """Yield the matching slot of `wrapper`, or None, for each text in a page's literal wrapper, in order."""
    if page.label == TEXT:
        yield wrapper
        return
    terms = wrapper.children if wrapper else ()
    for child, index in zip(page.children, _align(terms, page.children)):
        candidates = (
            members(terms) if index is None else members(terms[index : index + 1])
        )
        if all(term.label != child.label for term in candidates):
            child = _strip_class_names(child)
        candidates = [term for term in candidates if term.label == child.label]
        if len(candidates) > 1:
            candidates.sort(
                key=lambda term: (
                    len(_get_descendant_labels(child) - _get_descendant_labels(term)),
                    -_compute_similarity(term, child),
                )
            )
        yield from match_slots(next(iter(candidates), None), child)


def members(terms: Sequence[Term]) -> list[Term]:
    """Flatten the terms by replacing each group with its members."""
    return [
        member
        for term in terms
        for member in (term.children if term.label == GROUP else (term,))
    ]


def expression(term: Term) -> str:
    """The wrapper as a readable regular expression, such as `<ul>(<li>#text</li>)+</ul>`."""
    if term.label == GROUP:
        inner = "".join(
            expression(child._replace(optional=True, repeated=False))
            for child in term.children
        )
    else:
        inner = "".join(map(expression, term.children))
        if term.label != ROOT:
            inner = (
                TEXT
                if term.label == TEXT
                else f"<{term.label}>{inner}</{get_tag(term.label)}>"
            )
    quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
    return f"({inner}){quantifier}" if quantifier else inner


def dumps(term: Term) -> str:
    return json.dumps(term, separators=(",", ":"), default=sorted)


def loads(text: str) -> Term:
    def decode_term(fields: list) -> Term:
        return Term(
            fields[0],
            tuple(map(decode_term, fields[1])),
            *fields[2:-1],
            frozenset(fields[-1]),
        )

    return decode_term(json.loads(text))


def _get_descendant_labels(term: Term) -> set[tuple[str, str]]:
    """Return the labels of an element's children and grandchildren."""
    children = members(term.children)
    return {
        (child.label, label)
        for child in children
        for label in ("", *(t.label for t in members(child.children)))
    }


def _compute_similarity(first: Term, second: Term) -> float:
    """Return the structural similarity of two terms, from 0 (cannot match) to 1."""
    if GROUP in (first.label, second.label):
        return max(
            _compute_similarity(left, right)
            for left in members([first])
            for right in members([second])
        )
    if first.label != second.label:
        return 0.0
    if first.label not in _GENERIC_TAGS:
        return 1.0
    left = _get_descendant_labels(first)
    right = _get_descendant_labels(second)
    return (len(left & right) + 0.01) / (len(left | right) + 0.01)


def _is_similar(first: Term, second: Term) -> bool:
    return _compute_similarity(first, second) > 0.6


def _align(terms: Sequence[Term], sample: Sequence[Term]) -> Sequence[int | None]:
    """Return the matching index in `terms` for each term of `sample`. Only repeated terms match more than once."""
    if len(terms) == len(sample) and all(
        _compute_similarity(*pair) == 1 for pair in zip(terms, sample)
    ):
        return range(len(terms))
    similarities = [
        [_compute_similarity(term, other) for other in sample] for term in terms
    ]
    scores = [[0.0] * (len(sample) + 1) for _ in range(len(terms) + 1)]
    for i in reversed(range(len(terms))):
        row, next_row = scores[i], scores[i + 1]
        row_after_match = row if terms[i].repeated else next_row
        for j in reversed(range(len(sample))):
            row[j] = max(
                similarities[i][j] + row_after_match[j + 1], next_row[j], row[j + 1]
            )

    alignment: list[int | None] = [None] * len(sample)
    i = j = 0
    while i < len(terms) and j < len(sample):
        next_i = i + (not terms[i].repeated)
        if (
            similarities[i][j]
            and scores[i][j] == similarities[i][j] + scores[next_i][j + 1]
        ):
            alignment[j], i, j = i, next_i, j + 1
        elif scores[i][j] == scores[i + 1][j]:
            i += 1
        else:
            j += 1
    return alignment


def _merge(
    terms: Sequence[Term], sample: Sequence[Term], same_pages: bool
) -> tuple[Term, ...]:
    if not terms and not sample:
        return ()
    if len(terms) == len(sample) == 1 and terms[0].label == sample[0].label != GROUP:
        return (generalise(terms[0], sample[0], same_pages),)
    terms = _collapse_if_too_wide(terms)
    sample = _collapse_if_too_wide(sample)
    merged, next_index = [], 0
    for index, pairs in groupby(
        zip(_align(terms, sample), sample), lambda pair: pair[0]
    ):
        sample_terms = [other for _, other in pairs]
        if index is None or index < next_index:
            merged += _mark_optional(sample_terms)
            continue
        pair = terms[index], (
            _build_repeated_term(sample_terms, True)
            if sample_terms[1:]
            else sample_terms[0]
        )
        is_group = GROUP in (pair[0].label, pair[1].label)
        merged += _mark_optional(terms[next_index:index])
        merged.append(
            _build_repeated_term(pair, same_pages)
            if is_group
            else generalise(*pair, same_pages)
        )
        next_index = index + 1
    return _collapse_tandem_repeats([*merged, *_mark_optional(terms[next_index:])])


def _mark_optional(terms: Sequence[Term]) -> list[Term]:
    return [term._replace(optional=True) for term in terms]


def _collapse_if_too_wide(terms: Sequence[Term]) -> Sequence[Term]:
    if len(terms) > _MAX_TERMS:
        terms = _collapse_tandem_repeats(terms, eager=True)
    return terms if len(terms) <= _MAX_TERMS else [_build_repeated_term(terms, True)]


def _collapse_tandem_repeats(
    terms: Sequence[Term], eager: bool = False
) -> tuple[Term, ...]:
    """Collapse adjacent similar runs into repeated terms. Unless `eager`, one must have been part of a mismatch."""

    def is_quantified(term: Term) -> bool:
        return term.optional or term.repeated

    def find_period(term: Term, lookahead: Sequence[Term]) -> int:
        for length in range(1, min(len(collapsed), _MAX_REPEAT_PERIOD) + 1):
            first, *between = collapsed[-length:]
            if (eager or is_quantified(first) or is_quantified(term)) and _is_similar(
                first, term
            ):
                is_tandem_repeat = len(lookahead) >= len(between) and all(
                    map(_is_similar, between, lookahead)
                )
                if is_tandem_repeat or all(
                    is_quantified(other) or _is_similar(other, term)
                    for other in between
                ):
                    return length
        return 0

    collapsed: list[Term] = []
    for next_index, term in enumerate(terms, 1):
        while length := find_period(
            term, terms[next_index : next_index + _MAX_REPEAT_PERIOD]
        ):
            term = _build_repeated_term([*collapsed[-length:], term], True)
            del collapsed[-length:]
        collapsed.append(term)
    return tuple(collapsed)


def _build_repeated_term(terms: Sequence[Term], same_pages: bool) -> Term:
    """Build a single repeated term that matches any run of `terms`."""
    merged = _merge_similar_terms(members(terms), _is_similar, same_pages)
    # Too many clusters imply that class names, or even structures, are generated per page and carry no signal.
    if merged is None:
        stripped_terms = list(map(_strip_class_names, members(terms)))
        merged = _merge_similar_terms(
            stripped_terms, _is_similar, same_pages
        ) or _merge_similar_terms(stripped_terms, _compute_similarity, same_pages)
    optional = (all if same_pages else any)(term.optional for term in terms)
    return (
        Term(GROUP, tuple(merged), repeated=True) if merged[1:] else merged[0]
    )._replace(optional=optional)


def _merge_similar_terms(
    terms: Sequence[Term], is_match: Callable[[Term, Term], float], same_pages: bool
) -> list[Term] | None:
    """Return one repeated term per cluster of similar terms, or None if there are too many clusters."""
    clusters: list[Term] = []
    for term in terms:
        index = next(
            (
                index
                for index, cluster in enumerate(clusters)
                if is_match(cluster, term)
            ),
            None,
        )
        if index is not None:
            clusters[index] = generalise(clusters[index], term, same_pages)
        elif len(clusters) < _MAX_TERM_GROUPS:
            clusters.append(term._replace(repeated=True))
        else:
            return None
    return clusters


def _strip_class_names(term: Term) -> Term:
    return term._replace(
        label=term.label.partition(".")[0],
        children=tuple(map(_strip_class_names, term.children)),
    )
