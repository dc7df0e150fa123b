"""The test pages are fictional and handwritten independently of the model's training pages."""

import html
import itertools
import random
import re

import pytest

from ludorec.llm import jobs
from ludorec.llm.html import default_extractor, extract_main_text, fit_extractor
from ludorec.llm.html.dom import parse
from ludorec.llm.html.extraction import decode
from ludorec.llm.html.layouts import SyntheticPage
from ludorec.runtime.small_tables import create_local_relation
from tests.llm.support import generate_text, run_sql, with_conflicting_columns

TITLE, FIRST, SECOND, THIRD = "A day at the mill", *(
    f"{generate_text(n, 45)}." for n in range(3)
)
BOILERPLATE_TEXT = f"{generate_text(9, 30)}."
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE = "\n".join([TITLE, FIRST, SECOND, THIRD])
PAGE_LAYOUTS = {
    "semantic": f"""<header><a href="/">Site</a><p>{BOILERPLATE_TEXT}</p><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{BODY}</article><section id="comments"><h2>Comments</h2>
        {f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 9}</section></main>
        <aside><p>{BOILERPLATE_TEXT}</p></aside><footer><p>{BOILERPLATE_TEXT}</p></footer>""",
    "named": f"""<body class="page has-sidebar"><div class="cookieBanner">{BOILERPLATE_TEXT}</div>
        <div id="top-menu"><ul>{LINKS}</ul></div><div class="post_body">{BODY}</div>
        <div class="sidebar"><p>{BOILERPLATE_TEXT}</p></div><div class="site-footer">{BOILERPLATE_TEXT}</div>""",
    "interrupted": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><div class="advert">{BOILERPLATE_TEXT}</div>
        <p>{SECOND}</p><form><p>{BOILERPLATE_TEXT}</p><input></form><aside>{BOILERPLATE_TEXT}</aside><p>{THIRD}</p>
        <div class="comments"><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT}</p></div></article>""",
    "unmarked": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">
        <div class="x3">{BODY}</div><div class="x4"><h3>More</h3><ul>{LINKS}</ul></div></div>
        <div class="x5">© 2020 Site</div>""",
    "unmarked comments": f"""<div><ul>{LINKS}</ul></div><div>{BODY}</div><div><h3>3 comments</h3>
        {f'<div><div><a href="/u">kim</a> wrote</div><p>{BOILERPLATE_TEXT}</p></div>' * 3}</div>""",
    "table": f"""<TABLE><TR><TD><UL>{LINKS}</UL><TD>{BODY.replace("</p>", "")}
        <TR><TD><A HREF=/>Imprint</A> | © Site</TABLE>""",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div><footer>{BOILERPLATE_TEXT}</footer></form>",
    "alone": BODY,
}


def collect_main_texts(spark, pages, model=None):
    pages_df = with_conflicting_columns(
        create_local_relation(spark, enumerate(pages), "n INT, html STRING")
    )
    result = extract_main_text(
        pages_df.withColumn("text", pages_df.n), model or default_extractor()
    )
    return [text for _, text in sorted(result.select("n", "text").collect())]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e&nbsp;&amp;&#233;&#x1F600;&lt;p&gt;",
            ["a bc d e &é😀<p>"],
        ),
        ("<div>a<p>b<p>c</div>d</p></div>", ["a", "b", "c", "d"]),
        (
            '<script>"</p>"</script><!-- <p>x --><style>p{}</style><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ('<p hidden>a<p style="display: none">b<p>c<button>d</button><svg/>e', ["ce"]),
        ("<b><p>a</b>b</p><title>c</title><p>d<!-- open", ["ab", "d"]),
        ('\ufeff<p>a<a href="never closed', ["a"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in parse(page) if node.text] == blocks


def test_decode_finds_highest_scoring_consistent_labeling():
    rng = random.Random(1)
    for _ in range(200):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        is_text = [node not in parents and rng.random() < 0.9 for node in range(8)]
        scores = [rng.gauss(0, 1) for _ in parents]

        def is_consistent(selected):
            parents_of_selected = {
                parents[node] for node in range(1, 8) if selected[node]
            }
            return all(
                is_text[node] or selected[node] == (node in parents_of_selected)
                for node in range(8)
            )

        candidates = filter(is_consistent, itertools.product([False, True], repeat=8))
        best = max(
            candidates, key=lambda selected: sum(itertools.compress(scores, selected))
        )
        assert decode(parents, is_text, scores) == list(best)


def test_extracts_article_from_every_layout(spark):
    assert dict(
        zip(PAGE_LAYOUTS, collect_main_texts(spark, PAGE_LAYOUTS.values()))
    ) == dict.fromkeys(PAGE_LAYOUTS, ARTICLE)


def test_held_out_accuracy(spark):
    pages = [SyntheticPage(seed).html() for seed in range(10**6, 10**6 + 200)]
    n_correct = n_extracted = n_expected = 0
    for page, text in zip(pages, collect_main_texts(spark, pages)):
        expected = {node.text for node in parse(page) if node.annotated_main}
        extracted = set(text.splitlines())
        n_correct += sum(map(len, extracted & expected))
        n_extracted = n_extracted + sum(map(len, extracted))
        n_expected = n_expected + sum(map(len, expected))
    assert n_correct >= 0.96 * max(n_extracted, n_expected)


def test_handles_empty_duplicate_deeply_nested_and_long_pages(spark):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{FIRST}' * 5000}</article>"
    adversarial_pages = [
        "<" * 100_000,
        "<a " * 50_000,
        "</b><i>" * 20_000,
        f"&#{'9' * 5000};",
    ]
    pages = [None, "", f"<nav>{LINKS}</nav>", BODY, BODY, "<div>" * 5000 + BODY]
    pages += [long_page, *adversarial_pages]
    extracted = collect_main_texts(spark, pages)
    assert extracted[:7] == [
        "",
        "",
        "",
        ARTICLE,
        ARTICLE,
        ARTICLE,
        "\n".join([FIRST] * 5000),
    ]
    assert len(extracted) == len(pages) and collect_main_texts(spark, []) == []


def test_extractor_learns_from_custom_annotations(spark):
    def make_page(seed, annotation=""):
        return f"<article><p>{generate_text(seed, 40)}</article><aside {annotation}>{generate_text(-seed, 9)}</aside>"

    rows = [(make_page(seed, "data-main-text=1"),) for seed in range(40)] + [
        (None,),
        ("<p>plain",),
    ]
    model = fit_extractor(create_local_relation(spark, rows, "html STRING"))
    assert collect_main_texts(spark, [make_page(99)], model) == [generate_text(99, 9)]


def test_job_extracts_article_from_every_page(spark, larger_sample_dir):
    expected = {}
    for page in run_sql("FROM pages", larger_sample_dir).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            html.unescape(re.sub("<.*?>", "", block)) for block in article.split("<p>")
        ]
        text = "\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected[page["page_id"]] = (page["url"], text, len(text))
    rows = jobs.html_extraction(spark, larger_sample_dir).collect()
    assert {row.page_id: row[1:] for row in rows} == expected
