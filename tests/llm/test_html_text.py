"""Tests for extracting the main text from HTML. All pages are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallymill.llm.html_text import extract_main_text, main_text
from tests.llm.support import LONG_TEXT, generate_prose
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

A, B, C, D = (generate_prose(seed, 50) for seed in "abcd")
BOILERPLATE_TEXT = "Well, yes, " + generate_prose("noise", 70)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_prose(n, 8)}</a>" for n in range(12))
    + "</ul>"
)
COMMENTS_HTML = (
    f"<div class=comments>{f'<div class=comment><p>{BOILERPLATE_TEXT}</div>' * 3}</div>"
)
SECTIONS = dict(
    zip(["introduction", "related-work", "side-effects", "discussion"], [A, B, C, D])
)
CHAPTERS = ["Names", "Comments", "Loops", "Comments"]
COUNTRIES = {"United Kingdom": "67", "New Zealand": "5", "South Africa": "60"}
LINKED_TABLE_ROWS = "".join(
    f"<tr><td><a href=/>{name}</a><td>{n}" for name, n in COUNTRIES.items()
)
CELLS = [cell for row in COUNTRIES.items() for cell in row]


def render_sections(tag, attribute):
    return "".join(
        f"<{tag} {attribute}={name}><p>{text}</{tag}>"
        for name, text in SECTIONS.items()
    )


PAGES = {
    **{
        f"{name} in {wrapper}, {scenario}": (
            f"<{wrapper}>{html}{inner}</{tag}>{outer}",
            blocks,
        )
        for tag, wrapper in [
            ("form", "form"),
            ("div", "div class=content-sidebar-wrap"),
        ]
        for name, html, blocks in [
            (
                "a brief article",
                "<div><p>It rained all day.</div>",
                ["It rained all day."],
            ),
            (
                "a headline and a line",
                "<h1>News</h1><p>It rained.",
                ["News", "It rained."],
            ),
            ("two paragraphs", f"<article><p>{A}<p>{B}</article>", [A, B]),
        ]
        for scenario, inner, outer in [
            ("alone", "<input type=hidden>", ""),
            ("with long comments", COMMENTS_HTML, ""),
            ("beside long comments", "", COMMENTS_HTML),
            (
                "above a legal line",
                "",
                "<div>© 2024 Acme, Inc. All rights reserved.</div>",
            ),
        ]
    },
    **{
        f"parts of {outer} named by the {attribute} of a {tag}": (
            f"<{outer}><h1>Title</h1>{render_sections(tag, attribute)}</{outer}><div>About us.</div>",
            ["Title", A, B, C, D],
        )
        for outer in ("article", "main")
        for tag in ("section", "div")
        for attribute in ("id", "class")
    },
    "named parts that also read like furniture": (
        f"""<article><p>{A}<section id=related-reading><p><a href=/>{generate_prose(5, 9)}</a>
        <p>{generate_prose(6, 20)}</section><div class=cookie-law>We use cookies.</div><p>{B}
        <div class=social-proof><p>{generate_prose(7, 9)}<button>Join</button></div></article>""",
        [A, B],
    ),
    "jargon in a heading's slug and in a class": (
        f"""<article><p>{A}<div id=ad-hoc-networks><p>{B}</div>
        <table><tr><td>Acme<td class=share>12%</table>
        <section class=cookie-banner><p>{BOILERPLATE_TEXT}</section><section id=reader-comments><p>{BOILERPLATE_TEXT}
        </section><section class=newsletter-cta><p>{BOILERPLATE_TEXT}</section></article>""",
        [A, B, "Acme", "12%"],
    ),
    "a linked headline, and a heading linked to itself": (
        f"""<article><header><h1><a href=/news>Big news</a></h1></header><p>{A}
        <div><h2><a href=#methods>Methods</a></h2></div><p>{B}
        <div><h2><a href=/other>Another story</a></h2></div></article>""",
        ["Big news", A, "Methods", B],
    ),
    "a subheading and code between the parts of an article": (
        f"""<div><h1>Title</h1><div class=x><p>{A}<p>{B}<p>{C}</div><h2>More</h2><pre>make all</pre>
        {LINK_LIST_HTML}<div class=x><p>{D}</div><h2>Elsewhere</h2>{LINK_LIST_HTML}</div>""",
        ["Title", A, B, C, "More", "make all", D],
    ),
    "a lead before the body and a list after it": (
        f"""<main><h1>Title</h1><div class=lead><p>In short, it rose.</div>
        <div class=x><p>{A}<p>{B}<p>{C}</div><h2>Needs</h2><ul><li>flour<li>eggs</ul></main>""",
        ["Title", "In short, it rose.", A, B, C, "Needs", "flour", "eggs"],
    ),
    **{
        f"a chapter on comments, {layout}": (
            "<article><h1>Syntax</h1>"
            + "".join(map(template.format, CHAPTERS, [A, B, C, BOILERPLATE_TEXT])),
            ["Syntax", "Names", A, "Comments", B, "Loops", C],
        )
        for layout, template in [
            ("under plain headings", "<h2>{}</h2><p>{}"),
            ("in sections", "<section><h2>{}</h2><p>{}</section>"),
        ]
    },
    "an article on comments": (
        f"<article><h1>Comments</h1><p>{A}</article>",
        ["Comments", A],
    ),
    "comments between a chapter and a call for more": (
        f"<article><h2>Names</h2><p>{A}<h2>Comments</h2><p>{BOILERPLATE_TEXT}<h2>Leave a reply</h2><p>Be fair",
        ["Names", A],
    ),
    "the source of a quotation, a checklist and a heading that unfolds": (
        f"""<article><blockquote><p>{A}</p><footer>A. Baker</footer></blockquote>
        <ul><li><label><input type=checkbox> two eggs</label></ul>
        <h2><button aria-expanded=true>How long?</button><button>Copy link</button></h2><p>{B}
        <footer>Filed under baking.</footer></article>""",
        [A, "A. Baker", "two eggs", "How long?", B],
    ),
    "a page behind an open dialog": (
        f"""<div aria-hidden=true><article><p>{A}<div aria-hidden=true>{BOILERPLATE_TEXT}</div><p>{B}</article>
        </div><div role=dialog>{BOILERPLATE_TEXT}</div>""",
        [A, B],
    ),
    "a doubtful name outside the article": (
        f"<div><p>{A}</div><div id=discussion>{f'<p>{BOILERPLATE_TEXT}' * 3}</div>",
        [A],
    ),
    "a layout named after its sidebar": (
        f"<div class='page right-sidebar'><div><p>{A}</div><div class=sidebar>{BOILERPLATE_TEXT}</div></div>",
        [A],
    ),
    "in a form within <main>": (
        f"<main><h1>Title</h1><form><p>{A}<p>{B}</form>",
        ["Title", A, B],
    ),
    "a named section with furniture of its own": (
        f"<article><p>{A}<section id=side-effects><p>{B}<div class=share>{LINK_LIST_HTML}</div></section>",
        [A, B],
    ),
    "directly in a form with fields": (
        f"<form><h2>Title</h2><p>{A}<p>{B}</p>{COMMENTS_HTML}<input type=submit></form>",
        ["Title", A, B],
    ),
    "below a banner with a headline": (
        f"<div id=banner><h1>Site</h1><p>{BOILERPLATE_TEXT}</div><p>{A}",
        [A],
    ),
    "a sidebar's content": (
        f"<div><p>{A}</div><div class=sidebar-content>{f'<p>{BOILERPLATE_TEXT}' * 30}</div>",
        [A],
    ),
    "words with doubtful names": (
        """<p>Bake the <span class="cookie-name">shortbread</span> and a <b class=cookie>wafer</b>.
        <p><span class=share>Tell a friend</span><ul><li><span class=menu>Soup</span></ul>""",
        ["Bake the shortbread and a wafer.", "Soup"],
    ),
    "controls that belong to the article": (
        f"""<article><p>{A}<div><pre>pip install x</pre><button>Copy</button></div>
        <div><p>Hear it said.<button>Play</button></div><ul><li><input type=checkbox>Pack</ul>
        <div><p>Never miss a post.<button>Subscribe</button></div></article>""",
        [A, "pip install x", "Hear it said.", "Pack"],
    ),
    "a table of linked names": (
        f"<article><p>{A}<div><table>{LINKED_TABLE_ROWS}</table></div>"
        "<table><tr><td><a href=/>Home</a><td>|<tr><td><a href=/>Contact</a><td>|</table>",
        [A, *CELLS],
    ),
    "only a form": (
        "<header><h1>Site</h1></header><form><p>Who are you?</p><input></form>",
        [],
    ),
    "semantic": (
        f"""<html><head><title>Tab</title><style>p {{}}</style><script>a = "<p>x</p>"</script>
        <body><header><h1>Site</h1><p>{BOILERPLATE_TEXT}</header><nav>{LINK_LIST_HTML}</nav><!-- <p>note</p> -->
        <main><article><header><h1>Title</h1></header><p>{A}<div class=ad>{BOILERPLATE_TEXT}</div><p>{B}
        <form><p>{BOILERPLATE_TEXT}<button>Send</button></form><footer>{BOILERPLATE_TEXT}</footer></article>
        <section id=comments>{f"<article><p>{BOILERPLATE_TEXT}</article>" * 9}</section></main>
        <aside><p>{BOILERPLATE_TEXT}</aside><div class=cookieNotice>{BOILERPLATE_TEXT}</div><footer>{BOILERPLATE_TEXT}""",
        ["Title", A, B],
    ),
    "no telling markup": (
        f"""<div class=x1>{LINK_LIST_HTML}</div><div class=x2><div class=x3><div><h2>Title</h2><p>{A}</p>
        <p>{B}</p><p>{C}</p><div>{LINK_LIST_HTML}</div></div></div>
        <div class=x4><p>About us.</p>{LINK_LIST_HTML}</div>
        <div class=x5>{f"<div><b>Jo</b><p>{generate_prose(1, 30)}</p></div>" * 4}</div></div>
        <div class=x6>All rights reserved.</div>""",
        ["Title", A, B, C],
    ),
    "outweighed by unmarked comments": (
        f"<div><p>{A}</div><div><h3>9 Comments</h3>{f'<p>{BOILERPLATE_TEXT}' * 9}</div>",
        [A],
    ),
    "split by an advert": (
        f"""<h1>Title</h1><div class=part><p>{A}<p>{B}<p>{C}</div><div class="ad-slot">{BOILERPLATE_TEXT}</div>
        <div class=part><p>Short end.</div><div>{LINK_LIST_HTML}</div>""",
        ["Title", A, B, C, "Short end."],
    ),
    "sections, lists and tables": (
        f"""<article><h1>Title</h1><section><p>{A}<p>{B}<p>{C}<p>{D}</section><section><h2>More</h2>
        <ul><li>one<li>two<ol><li>three</ol></ul><table><tr><td>1<td>2<tr><td>3</table>
        <blockquote><p>Quoted</blockquote><p><a href=/x>Only a link</a></section></article>""",
        [
            "Title",
            A,
            B,
            C,
            D,
            *"More one two three 1 2 3 Quoted".split(),
            "Only a link",
        ],
    ),
    "laid out as a table": (
        f"<table><tr><td>{LINK_LIST_HTML}<td>{A}<br><br>{B}<br>\n<br>{C}<td>Visit us</table>",
        [A, B, C],
    ),
    "wrapped in furniture": (
        f"""<form><div class="page sidebar-left"><div class="post tag-social"><h1>Title</h1>
        <p>{A}<p>{B}</div><div class=sidebar><p>{generate_prose(2, 20)}</div></div></form>""",
        ["Title", A, B],
    ),
    "wrapped in furniture, without a headline": (
        f"<div class=content-sidebar-wrap><div><p>{A}<p>{B}</div><div class=sidebar>{BOILERPLATE_TEXT}",
        [A, B],
    ),
    "in a form below the site's name": (
        f"<header><h1>Site</h1></header><form><div><h2>Title</h2><p>{A}<p>{B}</div></form>",
        ["Title", A, B],
    ),
    "a short article with long comments": (
        f"<article><p>Short.</article><div class=post-comments>{f'<p>{BOILERPLATE_TEXT}' * 9}</div>",
        ["Short."],
    ),
    "classes that tell a state": (
        f"<div>{generate_prose(3, 20)}</div><article class='post comments-open ad-free'><p>{A}<p>{B}",
        [A, B],
    ),
    "comments that follow in the same box": (
        f"<article><h1>Title</h1><p>{A}<h3>2 Comments</h3><h4>Jo</h4><p>{BOILERPLATE_TEXT}<div>{BOILERPLATE_TEXT}</div>"
        f"<h2>Update</h2><p>{B}<div><h3>Leave a Reply</h3><p>{BOILERPLATE_TEXT}</div></article>",
        ["Title", A, "Update", B],
    ),
    "headings that only sound like furniture": (
        f"<article><p>{A}<h2 id=side-effects>Side effects</h2><p>{B}<h2>Responses</h2><p>{C}",
        [A, "Side effects", B, "Responses", C],
    ),
    "an advert's label": (
        f"<article><p>{A}<div>ADVERTISEMENT</div><p>{B}</article>",
        [A, B],
    ),
    "broken inline markup": (
        f"<div><p><b>{A}<br><p>{B}</b> and</i> more</p></span><p>{C}",
        [A, f"{B} and more", C],
    ),
    "references and white space": (
        "<p> Fish&nbsp;&amp;\n\tch<i>i</i>ps<br>&lt;p&gt; &#233;&#x1F600; &amp;amp; AT&T",
        ["Fish & chips <p> é😀 &amp; AT&T"],
    ),
    "hidden parts": (
        f"""<p>{A}<span hidden>x</span><span class=sponsored>x</span><p style="display: none">x
        <pre><span class=comment># kept</span></pre><div role=dialog>{BOILERPLATE_TEXT}</div>""",
        [A, "# kept"],
    ),
    "cut off in a script": (f"<p>{A}<script>var a = '<p>", [A]),
    "cut off in a tag": (
        f"<![if x]><svg/><p title='>'>1 < 2 {A}<a href='/x",
        [f"1 < 2 {A}"],
    ),
    "endless openings": (f"<p>{A}" + "<a <!--" * 100_000, [A]),
    "endless reference": (f"<p>a &#{'9' * 5000}; &#{'0' * 5000}65;", ["a \ufffd A"]),
    "deeply nested": ("<div><span>" * 20_000 + A + "</p>" * 20_000, [A]),
    "only furniture": (
        f"<nav>{BOILERPLATE_TEXT}</nav>{LINK_LIST_HTML}<footer>{BOILERPLATE_TEXT}</footer>",
        [],
    ),
    "no markup": (A, [A]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    html, blocks = PAGES[name]
    assert main_text(html) == "\n\n".join(blocks)


EDGE_CASE_FRAGMENTS = [
    ("<div><pre>pip install x</pre><button>Copy</button></div>", ["pip install x"]),
    (f"<table>{LINKED_TABLE_ROWS}</table>", CELLS),
    (
        "<p>Bake the <span class=cookie-name>wafer</span> well.</p>",
        ["Bake the wafer well."],
    ),
    *(
        (f"<section id={name}><p>{text}</p></section>", [text])
        for name, text in SECTIONS.items()
    ),
]


def make_random_page(random, awkward_parts=0):
    """Return a random page without semantic markup hints, and its expected article blocks."""

    def generate_text(min_words, max_words):
        return generate_prose(
            random.random(), random.randint(min_words, max_words)
        ).replace(" the", ", the")

    def div(*children):
        class_name = random.choice([f"c{random.randrange(9999)}"] * 3 + [""])
        inner = f"<div class='{class_name}'>{''.join(children)}</div>"
        return div(inner) if random.random() < 0.2 else inner

    def render_links(count):
        return (
            "<ul>"
            + "".join(f"<li><a href=/>{generate_text(1, 8)}</a>" for _ in range(count))
            + "</ul>"
        )

    title, paragraphs = generate_text(3, 9), [
        generate_text(5, 120) for _ in range(random.randint(3, 9))
    ]
    body = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    for html, blocks in random.sample(EDGE_CASE_FRAGMENTS, awkward_parts):
        body.append(html)
        paragraphs += blocks
    for boilerplate in (
        div(render_links(3)),
        div(f"<p>{generate_text(8, 20)}</p><input><button>Join</button>"),
    ):
        body.insert(random.randrange(1, len(body)), boilerplate)
    article = div(f"<h1>{title}</h1>", *random.choice([body, [div(*body)]]))
    comments = [
        div(f"<a href=/>Jo</a><p>{generate_text(5, 50)}</p>")
        for _ in range(random.randrange(7))
    ]
    sidebar = div(
        f"<h3>{generate_text(1, 3)}</h3><p>{generate_text(10, 25)}</p>", render_links(6)
    )
    notice = div(f"<p>{generate_text(15, 40)}</p><button>Accept</button>")
    columns = random.sample([article + div(*comments), sidebar], 2)
    content = f"<div id={random.choice(['content', 'x'])}>{''.join(columns)}</div>"
    return notice + div(render_links(8)) + content + div(
        generate_text(5, 20), render_links(3)
    ), [title, *paragraphs]


def test_scoring_alone_extracts_nearly_all_articles_exactly():
    pages = [make_random_page(Random(seed)) for seed in range(300)]
    assert sum(main_text(html) == "\n\n".join(blocks) for html, blocks in pages) >= 285


@pytest.mark.parametrize("wrapper", ["div", "form", "div class=content-sidebar-wrap"])
def test_preserves_article_text_with_wrappers_and_edge_case_fragments(wrapper):
    pages = [make_random_page(Random(seed), awkward_parts=3) for seed in range(300)]
    results = [
        (main_text(f"<{wrapper}>{html}{COMMENTS_HTML}"), "\n\n".join(blocks))
        for html, blocks in pages
    ]
    assert all(article in text for text, article in results)
    assert sum(text == article for text, article in results) >= 285


TAGS = "p div a li ul td table nav form article h1 b br script title svg".split()
MARKUP_TOKENS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *'<>&;" x',
    "<![",
    "<!--",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(MARKUP_TOKENS) | st.text(max_size=5), max_size=40).map(
        "".join
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(html):
    if text := main_text(html):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n\n")
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, f"<p>{A}"),
        (3, f"<p>{LONG_TEXT}"),
        (3, f"<p>{LONG_TEXT}"),
    ]
    pages_df = create_df(spark, rows, "page_id bigint, html string").withColumn(
        "text", lit(0)
    )
    assert_same_rows(
        extract_main_text(pages_df).drop("html"),
        [(1, ""), (2, ""), (None, A), (3, LONG_TEXT), (3, LONG_TEXT)],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
