"""Tokenize possibly malformed HTML into a well-nested stream of block tokens and the text between them."""

import re
from collections.abc import Container
from html import unescape
from typing import NamedTuple

TEXT, CLOSE = "#text", "/"
# Label prefixes for explicit boilerplate and for elements whose name suggests boilerplate, respectively.
FURNITURE, SUSPECT = "!", "?"
COMMENTS_HEADING = "!h2.#comments"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_LINE_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_INLINE_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_COMMENT_WORDS = frozenset(
    "comentarios comment commentaires comments kommentare replies reply responses".split()
)
# Modifiers such as "has-sidebar" and "tag-social" describe an element without identifying its role.
_MODIFIER_PATTERN = re.compile(
    r"(?:category|has|no|tag|topic|with|without)[-_]|.*[-_](?:disabled|enabled|free)$",
    re.IGNORECASE,
)
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"(?:\d+ |leave a |no |reader )?(?:{'|'.join(sorted(_COMMENT_WORDS))})(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_MAX_DEPTH = 48

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\b[^>]*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "class|id|role|style|hidden|itemprop", re.IGNORECASE
)
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d{3,}$")
# Letters that follow a digit are part of a hash rather than a word.
_NAME_WORD_PATTERN = re.compile("(?<![0-9a-z])[a-z]+|[A-Z][a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TokenizedPage(NamedTuple):
    """A page as `tokens` (element labels, `CLOSE` and `TEXT`), with one entry in `blocks` per `TEXT` token.

    `holders` gives the token index of each block's enclosing container, or -1 for the page root.
    """

    tokens: tuple[str, ...]
    blocks: list[str]
    link_chars: list[int]
    holders: list[int]


def get_tag(label: str) -> str:
    return label.lstrip(FURNITURE + SUSPECT).partition(".")[0]


def tokenize(html: str) -> TokenizedPage:
    """Tokenize HTML, dropping comments, scripts, styles, controls and hidden text and flattening other inline markup."""
    tokenizer, position = _HtmlTokenizer(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > position:
            tokenizer.text(html[position:start])
        position = end
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            tokenizer.end(tag.lower())
        elif tag:
            tokenizer.start(tag.lower(), attributes)
    tokenizer.text(html[position:])
    return tokenizer.finish()


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its first class, or else its id. Skip names with page-specific serial numbers."""
    is_boilerplate, is_likely_boilerplate, name = (
        tag in _BOILERPLATE_BLOCK_TAGS or tag in _BOILERPLATE_INLINE_TAGS,
        False,
        "",
    )
    if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
        words = {
            word.lower()
            for name in names
            if not _MODIFIER_PATTERN.match(name)
            for word in _NAME_WORD_PATTERN.findall(name)
        }
        is_boilerplate |= "hidden" in values or bool(
            _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        )
        is_boilerplate |= (
            tag != "h1" and tag in _BLOCK_TAGS and not words.isdisjoint(_COMMENT_WORDS)
        )
        is_likely_boilerplate = tag != "h1" and not words.isdisjoint(_BOILERPLATE_WORDS)
        classes = [
            name
            for name in values.get("class", "").split()
            if not _NUMERIC_SUFFIX_PATTERN.search(name)
        ]
        ids = [
            name
            for name in values.get("id", "").split()
            if not any(map(str.isdigit, name))
        ]
        name = next((f".{name}" for name in classes + ids), "")
        if values.get("role") == "main" or values.get("itemprop") == "articleBody":
            tag = "main"
    return (
        (FURNITURE if is_boilerplate else SUSPECT * is_likely_boilerplate) + tag + name
    )


class _HtmlTokenizer:
    """Tracks the stack of open elements and inserts the end tags that are optional in HTML."""

    def __init__(self) -> None:
        self._tokens = []
        self._blocks = []
        self._link_chars = []
        self._holders = []
        self._open: list[str] = []
        self._holder_by_depth = [-1]
        self._run: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted_by = ""
        self._muted_nesting = 0
        self._muted_depth = 0

    def text(self, raw_text: str) -> None:
        if not self._muted_nesting:
            self._run.append(unescape(raw_text))
            if self._in_link:
                self._linked += len(self._run[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
            self._end_implied(tag)
            if len(self._open) == _MAX_DEPTH:
                self._close_to(_MAX_DEPTH - 1)
            self._open.append(tag)
            self._holder_by_depth.append(
                len(self._tokens)
                if tag in _CONTAINER_TAGS
                else self._holder_by_depth[-1]
            )
            self._tokens.append(_build_label(tag, attributes))
        elif tag in _LINE_BREAK_TAGS:
            self._flush()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or attributes.endswith("/")
            and tag != "a"
        ):
            return
        elif self._muted_nesting:
            self._muted_nesting += tag == self._muted_by
        elif _build_label(tag, attributes).startswith((FURNITURE, SUSPECT)):
            self._muted_by, self._muted_nesting, self._muted_depth = (
                tag,
                1,
                len(self._open),
            )
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
            self._end_nearest(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())
        elif self._muted_nesting:
            self._muted_nesting -= tag == self._muted_by
        elif tag == "a":
            self._in_link = False

    def finish(self) -> TokenizedPage:
        self._flush()
        self._close_to(0)
        return TokenizedPage(
            tuple(self._tokens), self._blocks, self._link_chars, self._holders
        )

    def _end_implied(self, tag: str) -> None:
        if self._open and (
            self._open[-1] == "p"
            or self._open[-1] in HEADING_TAGS
            and (tag == "p" or tag in HEADING_TAGS)
        ):
            self._close_to(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])

    def _end_nearest(self, tags: Container[str], boundary_tags: Container[str]) -> None:
        for depth in reversed(range(len(self._open))):
            if self._open[depth] in tags:
                return self._close_to(depth)
            if self._open[depth] in boundary_tags:
                return

    def _close_to(self, depth: int) -> None:
        self._tokens += [CLOSE] * (len(self._open) - depth)
        del self._open[depth:], self._holder_by_depth[depth + 1 :]
        # An unclosed inline element ends with its enclosing block.
        self._in_link = False
        if depth < self._muted_depth:
            self._muted_nesting = 0

    def _begins_subheading(self) -> bool:
        tag = self._open[-1] if self._open else ""
        return (
            tag in HEADING_TAGS
            and tag != "h1"
            and self._tokens[-1] not in (TEXT, CLOSE)
        )

    def _flush(self) -> None:
        if self._run:
            if block := " ".join("".join(self._run).split()):
                if self._begins_subheading() and _COMMENTS_HEADING_PATTERN.fullmatch(
                    block
                ):
                    self._tokens[-1] = COMMENTS_HEADING
                self._tokens.append(TEXT)
                self._blocks.append(block)
                self._holders.append(self._holder_by_depth[-1])
                self._link_chars.append(min(self._linked, len(block)))
            self._run, self._linked = [], 0
