"""Tests for HTML text extraction. All sites and pages are synthetic."""

import random
from functools import reduce
from itertools import repeat
from operator import or_

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text
from tests.support import assert_rows_equal, frame
from tillflow.llm import wrappers
from tillflow.llm.extraction import extract_text, infer_wrappers
from tillflow.llm.markup import tokenize

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Semantic layouts identify each section in the markup; opaque layouts require comparing pages.
SEMANTIC_LAYOUTS = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><div class='cookie-notice'>{notice}</div><main><article>"
    "<header><h1>{title}</h1></header>{first}<div class='ad'>{advert}</div>{rest}</article>"
    "<section id='comments'>{comments}</section></main><aside>{advert}</aside><footer>{notice}</footer>",
    "<form><div class='page has-sidebar'><div id='menu'>{menu}</div><div class='post'><h1>{title}</h1>"
    "<div class='entry'>{first}{rest}</div></div><div class='sidebar'>{advert}</div></div></form>",
    "<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{advert}</table><p>{notice}",
    "<article><header><h2>{title}</h2></header><div class='text share-enabled'>{first}{rest}</div></article>",
    "<main><h1>{title}</h1>{first}{rest}<h3>2 Comments</h3><p>{advert}<p>{advert}</main>",
    "<div><h1>Site</h1>{menu}</div><div class='w'><h2>{title}</h2><div class='b'>{first}{rest}</div></div>",
]
OPAQUE_LAYOUTS = [
    "<div class='xa'>{menu}</div><div class='xb'>{notice}</div><div class='xc'><h1>{title}</h1>{first}"
    "<div class='xd'>{notice}</div>{rest}<div class='xe'>{menu}</div></div><div class='xf'>{comments}</div>",
    "<div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div><div><h3>Readers</h3>{comments}</div></div>"
    "<div>{advert}</div><div><p>{notice}</p></div>",
    "<div class='top'>{notice}</div><div class='x'><h2>{title}</h2>{first}{rest}<div>{comments}</div></div>",
    "<div class='a1'><p>{notice}</div><header><h1>{title}</h1></header><div class='a2'>{first}"
    "<div class='a3'>{advert}</div>{rest}</div><div class='a4'><p>{advert}</div>",
    "<div>{menu}</div><p>{notice}<h1>{title}</h1>{first}<p>{notice}</p>{rest}",
    "<div class='w'><h1>{title}</h1>{first}<p class='zq'>{rotating}</p>{rest}<div class='zr'><p>{rotating}</div></div>",
    "<div class='w'><h1>{title}</h1><div class='a'>{first}</div><div>{advert}</div><div class='b'>{rest}{more}</div>",
    "<div class='article'>{menu}<p>{notice}</div><div class='sidebar'><h2>{title}</h2>{first}{rest}</div>",
]
# Class names that differ on every page.
DYNAMIC_CLASS_LAYOUT = "<div class='a{name}'>{menu}</div><div class='b{name}'><h1>{title}</h1>{first}{rest}</div><p>{notice}"


def build_wrapper(*pages):
    return reduce(
        wrappers.generalise,
        (
            wrappers.build_literal_wrapper(tokenize(p).tokens, 1, repeat(()))
            for p in pages
        ),
    )


def make_page(layout, seed):
    rng = random.Random(seed)

    def make_text(word_count):
        return random_text(rng.random(), word_count)

    title = make_text(5)
    blocks = [make_text(rng.randint(10, 40)) for _ in range(rng.randint(2, 7))]
    block_templates = ["<p>{}</p>"] * 3 + [
        "<h3>{}</h3>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    comments = (
        f"<div><div class='by'>{make_text(2)}</div><p>{make_text(90)}</p></div>"
        for _ in range(rng.randrange(5))
    )
    extra_blocks = (
        [random_text(seed + n / 8, 40) for n in range(1, 4)]
        if "{more}" in layout
        else []
    )
    html = layout.format(
        name=f"{seed:x}",
        title=title,
        first=f"<p>{blocks[0]}</p><p>{blocks[1]}</p>",
        rest="".join(rng.choice(block_templates).format(block) for block in blocks[2:]),
        more="".join(f"<p>{block}</p>" for block in extra_blocks),
        rotating=random_text(seed % 3 + 0.5, 12),
        menu="<ul>"
        + "".join(
            f"<li><a href='/'>{make_text(2)}</a>" for _ in range(rng.randint(3, 6))
        )
        + "</ul>",
        notice=random_text(0, 25),
        advert=make_text(12),
        comments="".join(comments),
    )
    return html, "\n".join([title, *blocks, *extra_blocks])


@pytest.mark.parametrize(
    "pages, expected",
    [
        (["<h1>a</h1><p>b", "<h1>c</h1><p>d"], "<h1>#text</h1><p>#text</p>"),
        (["<h1>a</h1><p>b", "<p>d"], "(<h1>#text</h1>)?<p>#text</p>"),
        (
            ["<ul><li>a<li>b</ul>", "<ul><li>a<li>b<li>c</ul>"],
            "<ul>(<li>#text</li>)+</ul>",
        ),
        (["<ul></ul>", "<ul><li>a<li>b</ul>"], "<ul>(<li>#text</li>)*</ul>"),
        (
            ["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d"],
            "((<dt>#text</dt>)?(<dd>#text</dd>)?)+",
        ),
    ],
)
def test_mismatches_become_optional_and_repeated_groups(pages, expected):
    assert wrappers.expression(build_wrapper(*pages)) == expected


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<P>a <b>b</b>c\n &amp;amp; &#233;&nbsp;&lt;p&gt;<br>d",
            ["a bc &amp; é <p>", "d"],
        ),
        (
            "<title>t</title><script>x = '</p>'</script><style>p{}</style><!-- <p>c -->1 < 2",
            ["1 < 2"],
        ),
        (
            "<p title='a>b'>a<span hidden class=x>b<span>c</span>d</span>e<button>f</p>g<a href=",
            ["ae", "g"],
        ),
        ("<p>a<span hidden>b</span></div></p></p>c<!-- never closed", ["a", "c"]),
    ],
)
def test_tokenize_extracts_blocks_from_malformed_html(html, blocks):
    assert tokenize(html).blocks == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<div> </div> <p> <h2> <ul> </ul> <li> <br> x y".split())
        ),
        min_size=1,
    )
)
def test_wrapper_has_a_slot_for_every_text_block(token_lists):
    pages = ["".join(tokens) for tokens in token_lists]
    wrapper = build_wrapper(*pages)
    assert wrappers.loads(wrappers.dumps(wrapper)) == wrapper
    for page in pages:
        slots = list(wrappers.match_slots(wrapper, build_wrapper(page)))
        assert len(slots) == len(tokenize(page).blocks) and None not in slots


def test_extracts_articles_from_all_layouts_regardless_of_partitioning(spark):
    sites = [(layout, count) for layout in SEMANTIC_LAYOUTS for count in (1, 2, 30)] + [
        (layout, 12) for layout in OPAQUE_LAYOUTS
    ]
    sites += [(DYNAMIC_CLASS_LAYOUT, 10), (DYNAMIC_CLASS_LAYOUT, 99)]
    cases = [
        (
            100 * site + n,
            f"https://site{site}.example/{n}",
            *make_page(layout, 100 * site + n),
        )
        for site, (layout, count) in enumerate(sites)
        for n in range(count)
    ]
    pages_df = frame(spark, PAGES_SCHEMA, [row[:3] for row in cases])
    assert_rows_equal(
        extract_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )
    assert_rows_equal(
        infer_wrappers(pages_df.repartition(7)), infer_wrappers(pages_df.coalesce(1))
    )


def test_wrapper_size_is_bounded_with_dynamic_class_names():
    assert (
        len(
            wrappers.members(
                build_wrapper(
                    *(f"<div class='n{n}x'>a</div>" for n in range(600))
                ).children
            )
        )
        < 200
    )


def test_handles_site_with_multiple_layouts_and_pages_without_articles(spark):
    cases = [
        make_page(layout, seed)
        for seed, layout in enumerate([*SEMANTIC_LAYOUTS[:2], OPAQUE_LAYOUTS[0]] * 6)
    ]
    cases.append((f"<div class='xb'>{random_text(0, 25)}</div>", ""))
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(n, "http://one.example", html) for n, (html, _) in enumerate(cases)],
    )
    assert_rows_equal(
        extract_text(pages_df).drop("url"),
        [(n, text) for n, (_, text) in enumerate(cases)],
    )


def test_shared_article_text_is_not_treated_as_boilerplate(spark):
    def make_case(host, title, *blocks):
        html = f"<div class='w'><h1>{title}</h1>" + "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in blocks
        )
        return (
            f"//{host}.example",
            html,
            "\n".join([title, *(text for _, text in blocks)]),
        )

    def make_body(seed):
        return [("p", random_text(10 * seed + n, 30)) for n in range(4)]

    cases = [make_case("quotes", f"title {n}", *make_body(n)) for n in range(20)]
    cases += [
        make_case(
            "quotes",
            "copied",
            *make_body(99),
            ("blockquote", "only the copied article quotes"),
        )
    ] * 10
    cases += [make_case("edits", f"edition {n}", *make_body(1)) for n in range(30)]
    cases += [
        make_case(
            "lines",
            f"title {n}",
            *make_body(n),
            *[("p", "a common line")] * (n % 5 > 0),
        )
        for n in range(30)
    ]
    cases += [
        make_case(
            "lines",
            "on programming",
            *make_body(98),
            ("h2", "Comments"),
            ("p", "they explain the code"),
        )
    ]
    pages_df = frame(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    assert_rows_equal(
        extract_text(pages_df).drop("url"),
        [(n, text) for n, (*_, text) in enumerate(cases)],
    )


@pytest.mark.parametrize("count", [80, 5000])
def test_keeps_list_with_class_and_drops_rotating_ad_regardless_of_host_size(
    spark, count
):
    def make_case(n):
        title = f"title {n}"
        body = [random_text(20 * n + k, 40) for k in range(2)]
        steps = [random_text(20 * n + k, 4) for k in range(2, 10 + n % 3)]
        html = f"<article><h1>{title}</h1><p>{'<p>'.join(body)}<ul class='steps'><li>{'<li>'.join(steps)}</ul>"
        return (
            f"{html}<p class='zq'>offer {n % (count // 10)}</p></article>",
            "\n".join([title, *body, *steps]),
        )

    cases = list(map(make_case, range(count)))
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(n, "//large.example", html) for n, (html, _) in enumerate(cases)],
    )
    assert_rows_equal(
        extract_text(pages_df).drop("url"),
        [(n, text) for n, (_, text) in enumerate(cases)],
    )


@pytest.mark.parametrize("count", [0, 1, 3, 100, 2000, 50_000, 1_000_000])
def test_sketch_estimates_distinct_texts_across_cardinalities(count):
    sketch = reduce(
        or_,
        (
            wrappers.build_text_sketch(wrappers.text_digest(f"text {n}"))
            for n in range(count)
        ),
        0,
    )
    assert wrappers.estimate_distinct_texts(sketch) == pytest.approx(count, rel=0.15)


def test_extracts_text_from_edge_case_pages(spark):
    paragraphs = [f"paragraph {n}" for n in range(20_000)]
    duplicate_page = make_page(SEMANTIC_LAYOUTS[0], 1)
    cases = [
        (None, None, "<p>no address", "no address"),
        (1, "not a url", None, ""),
        (2, "http://a.example", "", ""),
        (3, "http://b.example", "<nav>only a menu</nav>", ""),
        (4, "http://c.example", "<div>" * 5000 + "deep", "deep"),
        (
            5,
            "http://d.example",
            "<article><p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
        (
            6,
            "http://d.example",
            "<article><p>" + "<h2>".join(paragraphs),
            "\n".join(paragraphs),
        ),
        *[(7, "http://e.example", *duplicate_page)] * 4,
    ]
    pages_df = frame(
        spark,
        f"{PAGES_SCHEMA}, host int, text int",
        [(*case[:3], 0, 0) for case in cases],
    )
    assert_rows_equal(
        extract_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )


def test_host_without_wrapper_falls_back_to_single_page_extraction(spark):
    empty_df, (html, text) = frame(spark, PAGES_SCHEMA, []), make_page(
        SEMANTIC_LAYOUTS[0], 1
    )
    assert extract_text(empty_df).isEmpty()
    assert (
        extract_text(
            frame(spark, PAGES_SCHEMA, [(1, "//new.example", html)]),
            infer_wrappers(empty_df),
        )
        .first()
        .text
        == text
    )
