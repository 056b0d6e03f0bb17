import html
import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from loanloom.llm import queries
from loanloom.llm.__main__ import main
from loanloom.llm.corpus import CORPUS_SCHEMAS, read_corpus
from loanloom.llm.extraction import extract_main_text, infer_wrappers
from loanloom.llm.main_text import Extractor, Region
from loanloom.llm.term_rows import build_region_tree, compute_term_regions
from loanloom.llm.wrappers import WrapperInference, Term, page_wrapper
from tests.llm.samples import CLUSTER_LIKE_SETTINGS, make_text, with_conflicting_columns
from tests.support import settings, to_sorted_tuples

MENU = "<ul>" + "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(6)) + "</ul>"

# Site templates. `other` is text that varies between pages but is not part of the article.
TEMPLATES = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>"
    "{body}<aside>{other}</aside></article><section id=comments>{comments}</section></main>"
    "<form><p>{other}<input></form><footer>{other}</footer>",
    "named": '<div class="page has-sidebar"><div id="cookieNotice">{other}</div><div class="post">'
    '<h1>{title}</h1><div class="ad-slot">{other}</div><div class="text">{body}</div></div>'
    '<div class="sidebar"><p>{other}</div><div class="comment-list">{comments}</div></div>',
    "obfuscated": '<div class="k1">{menu}</div><div class="k2"><p>{other}</p></div><div class="k3">'
    "<h2>{title}</h2>{body}<p>Thanks for reading. Tell your friends about us!</p>{menu}</div>"
    '<div class="k4">{comments}</div><div class="k5">'
    + "Small print. " * 200
    + "</div>",
    "anonymous": "<div>{menu}</div><div><div><h1>{title}</h1><div>{body}</div><div>{comments}</div>"
    "</div><div><h3>More</h3><p>{other}</div></div><div>{other}</div>",
    "table": "<TABLE><TR><TD COLSPAN=2>{other}<TR><TD>{menu}<TD><H2>{title}</H2>{body}</TABLE>",
}


def page(template: str, number: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. Page 0 has a tiny article, long comments."""
    title = make_text(number, 5)
    count = 1 + number % 5
    paragraphs = [
        make_text(100 * number + n, 45 if number else 3) for n in range(count)
    ]
    comment = "<div><span>reader {0}</span><p>{1}</p></div>"
    comments = "".join(
        comment.format(n, make_text(number - 9 * n, 30)) for n in range(1, 8 - count)
    )
    body = "".join(f"<p>{text}" for text in paragraphs)
    fields = {"menu": MENU, "other": make_text(7777 + number, 20), "comments": comments}
    article = " ".join(" ".join([title, *paragraphs]).split())
    return TEMPLATES[template].format(title=title, body=body, **fields), article


def infer_wrapper(pages: list[str]) -> Term:
    inference = WrapperInference(page_wrapper(pages[0]))
    for markup in pages[1:]:
        inference.absorb(page_wrapper(markup))
    return Term.from_json(inference.wrapper.to_json())


def test_page_texts_query_extracts_article_text(spark, sample):
    def get_article_text(markup: str) -> str:
        inner_html = re.search(r"(?s)<article>(.*)</article>", markup)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = to_sorted_tuples(read_corpus(spark, sample, "pages"))
    expected = [
        (page_id, url, get_article_text(markup), len(get_article_text(markup)))
        for page_id, url, markup in pages
    ]
    assert to_sorted_tuples(queries.page_texts(spark, sample)) == expected


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    pages = [
        "<h1>Books</h1><p>By Ann<dl><dt>One<dd>1999<dt>Two<dd>2001</dl>",
        "<h1>Books</h1><pre>Sale</pre><p>By Bo<dl><dt>Three<dd>2003</dl>",
    ]
    assert str(infer_wrapper(pages)) == (
        "<h1>#const</><pre>#const</>?<p>#slot</><dl>(<dt>#slot</><dd>#slot</>)+</>"
    )


@hypothesis_settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text("12345", max_size=7), min_size=1, max_size=3),
        min_size=1,
        max_size=3,
    )
)
def test_merged_wrapper_matches_all_input_pages(partitions):
    def build_markup(levels: str) -> str:
        return "".join(f"<h{level}></h{level}>" for level in levels)

    first, *others = [
        infer_wrapper([build_markup(levels) for levels in pages])
        for pages in partitions
    ]
    inference = WrapperInference(first)
    for other in others:
        inference.absorb(other)
    pattern = re.sub(r"<h(\d)></>", r"\1", str(inference.wrapper))
    assert all(
        re.fullmatch(pattern, levels) for pages in partitions for levels in pages
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_articles_from_each_site_template(template):
    pages, articles = zip(*(page(template, number) for number in range(8)))
    extractor = Extractor(infer_wrapper(pages))
    assert (
        tuple(extractor.main_text(page_wrapper(markup)) for markup in pages) == articles
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "plain &lt;b&gt; &amp;amp; caf&eacute; &#x1F600; 1 < 2",
            "plain <b> &amp; café 😀 1 < 2",
        ),
        (
            "<p>un<b>bro</b>ken<br>line\n\t<a href=x title='a>b'>link</a><p>next",
            "unbroken line link next",
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>no --><p>yes<style>p{}</STYLE>",
            "yes",
        ),
        (
            "</div><article><p>open <i>ends<p hidden>secret<p>last<a href=",
            "open ends last",
        ),
        (
            "<nav>menu</nav><article></article><div class=ad>buy</div><footer>legal</footer>",
            "",
        ),
        (
            "<form><main><p>A page inside one form</p></main></form>",
            "A page inside one form",
        ),
        (
            "<div class='with-sidebar'><p>The text</div><div id=sidebar>Longer text",
            "The text",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";" + "<" * 50_000, "�" + "<" * 50_000),
        ("<p>word" * 30_000, " ".join(["word"] * 30_000)),
    ],
    ids=range(10),
)
def test_handles_malformed_and_very_long_markup(markup, text):
    assert Extractor(None).main_text(page_wrapper(markup)) == text
    assert (
        Extractor(infer_wrapper([markup] * 2)).main_text(page_wrapper(markup)) == text
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ('<p>One <span class="inline-ad"><span>Buy</span> now</span>two', "One two"),
        (
            "<p>un<span hidden>seen</span>broken<i style='display: none'>!</i>.",
            "unbroken.",
        ),
        (
            "<article><p>Text</p><a class=sponsored href=x><p>Buy it</p></a><p>More",
            "Text More",
        ),
        ("<p>First<ins class='advert'>never closed<p>Second", "First Second"),
        (
            "<p>A <img class=ad src=x>cat<input hidden> and <span class=ad />I",
            "A cat and I",
        ),
        (
            "<pre>x <span class=comment># why</span> <b class='head load'>y</b>",
            "x # why y",
        ),
        ("<p>An <a id=ad-hoc title='class ad, hidden'>anchor</a>", "An anchor"),
        (
            "<main-nav>Home and away</main-nav><x-story>Text</x-story><site-footer>Legal",
            "Text",
        ),
        (
            "<p>Sent <local-time>now</local-time>, by <share-desk@x.example>us",
            "Sent now, by us",
        ),
        ("<div><share-icon/>Text</div>", "Text"),
    ],
    ids=range(10),
)
def test_handles_inline_ads_hidden_text_and_custom_elements(markup, text):
    assert Extractor(None).main_text(page_wrapper(markup)) == text
    assert (
        Extractor(infer_wrapper([markup] * 2)).main_text(page_wrapper(markup)) == text
    )


def make_article_with_boxes(
    number: int, box_template: str, count: int
) -> tuple[str, str]:
    """Return article HTML ending in boxes of synthetic text, and the text preceding the boxes."""
    title = make_text(number, 5)
    intro = make_text(50 + number, 90)
    seeds = range(100 * number + 100, 100 * number + 100 + count)
    boxes = "".join(
        box_template.format(make_text(seed, 9), make_text(seed + 50, 9))
        for seed in seeds
    )
    markup = f"<article><h1>{title}</h1><p>{intro}</p>{boxes}</article>"
    return markup, " ".join(f"{title} {intro}".split())


@pytest.mark.parametrize(
    "section",
    [
        "<div class=section><p>{}</p><ul><li>{}</ul></div>",
        "<div><p>{}</p><figure><img src=x><figcaption>{}</figcaption></figure></div>",
        "<div class=section><p>{}</p><table><tr><td>2020-01-02<td>{}</table></div>",
        "<div><b>Next step</b><p>{}<p>{}</div>",
        "<div><b>By train</b><p>{}<p>{}</div>",
        "<div><p>{}<p>{}</p><a href=#top>Back to top</a></div>",
    ],
    ids=range(6),
)
def test_keeps_repeated_article_sections(section):
    pages = [
        make_article_with_boxes(number, section, count)[0]
        for number, count in enumerate([3, 1, 2])
    ]
    for extractor in (Extractor(None), Extractor(infer_wrapper(pages))):
        for markup in pages:
            expected = " ".join(re.sub("<a .*?</a>|<[^>]*>", " ", markup).split())
            assert extractor.main_text(page_wrapper(markup)) == expected


# The comments and their authors are synthetic test data.
@pytest.mark.parametrize(
    "record",
    [
        "<div class=teaser><div>{}</div><p>{}</div>",
        "<div><a href=/next>{}</a><p>{}</div>",
        "<div><div class=author>Ann</div><p>{}<p>{}</div>",
        "<div><span class=post-author>Ann</span><p>{}<p>{}</div>",
        "<div><p>{}<p>{}</p><footer><time>Monday</time></footer></div>",
        "<div>Ann wrote:<p>{}<p>{}</div>",
        "<div><div>Ann, 3 May 2020</div><p>{}<p>{}</div>",
    ],
    ids=range(7),
)
def test_excludes_comment_and_teaser_boxes(record):
    counts = enumerate([3, 1, 2, 4, 0])
    pages, articles = zip(
        *(make_article_with_boxes(number, record, count) for number, count in counts)
    )
    extractor = Extractor(infer_wrapper(pages))
    assert (
        tuple(extractor.main_text(page_wrapper(markup)) for markup in pages) == articles
    )


def test_infers_host_wrapper_across_partitions_and_preserves_duplicate_page_text(spark):
    site = [(f"HTTP://Big.example:80/{n}", *page("obfuscated", n)) for n in range(24)]
    duplicates = [(f"//copies.example/{n}", *page("semantic", 3)) for n in range(6)]
    edge_cases = [
        (None, "<p>no url", "no url"),
        ("::", "<p>😀", "😀"),
        (site[0][0], None, ""),
        ("", "", ""),
    ]
    rows = [
        (page_id, *row) for page_id, row in enumerate([*site, *duplicates, *edge_cases])
    ]
    rows += [rows[0], (None, None, None, "")]
    pages = spark.createDataFrame(
        [row[:3] for row in rows], CORPUS_SCHEMAS["pages"]
    ).repartition(12)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        actual = to_sorted_tuples(extract_main_text(with_conflicting_columns(pages)))
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert actual == [*sorted(expected[:-1]), expected[-1]]


def page_with_own_names(number: int) -> tuple[str, str]:
    """Build a page with a unique root element id, so all its terms are new to the host wrapper."""
    slug = "".join(chr(ord("a") + int(digit)) for digit in f"{number:04}")
    markup, article = page("semantic", number + 1)
    return f'<div id="post-x{slug}">{markup}</div>', article


def test_large_wrapper_retains_all_terms():
    pages = [page_with_own_names(number)[0] for number in range(300)]
    assert (
        infer_wrapper(pages).size()
        == 1 + sum(page_wrapper(markup).size() - 1 for markup in pages)
        > 5000
    )


@pytest.mark.parametrize("tasks, options", [(1, {}), (6, CLUSTER_LIKE_SETTINGS)])
def test_infers_template_seen_after_thousands_of_terms(spark, tasks, options):
    site = [
        *map(page_with_own_names, range(300)),
        *(page("obfuscated", n) for n in range(8)),
    ]
    rows = [
        (n, f"https://big.example/{n}", *site_page)
        for n, site_page in enumerate([*site, site[-1]])
    ]
    rows += [
        (400 + n, f"https://small.example/{n}", *page("obfuscated", n))
        for n in range(8)
    ]
    rows += [
        (500, "https://big.example/", None, ""),
        (501, None, "<p>no url", "no url"),
    ]
    ordered_rdd = spark.sparkContext.parallelize([row[:3] for row in rows], tasks)
    with settings(spark, options):
        actual = to_sorted_tuples(
            extract_main_text(
                spark.createDataFrame(ordered_rdd, CORPUS_SCHEMAS["pages"])
            )
        )
    assert actual == [(page_id, url, text, len(text)) for page_id, url, _, text in rows]


def test_term_table_regions_match_full_wrapper_regions(spark):
    def flatten_region(region: Region, term: Term) -> list:
        fields = [
            region.tag,
            region.seen,
            region.is_paragraph,
            region.has_title,
            region.surrounds,
        ]
        fields += [
            *sorted(region.fixed),
            *sorted(region.landmarks),
            region.chars,
            region.weight,
        ]
        return sum(
            (flatten_region(region.parts[child.label], child) for child in term.terms),
            fields,
        )

    pages = [page(template, number)[0] for number in range(8) for template in TEMPLATES]
    partial_wrappers = [
        ("site", infer_wrapper(pages[i : i + 7]).to_json())
        for i in range(0, len(pages), 7)
    ]
    regions = compute_term_regions(
        spark.createDataFrame(partial_wrappers, "host string, wrapper string")
    )
    regions_by_path = {row.path: row.region.asDict() for row in regions.collect()}
    full_wrapper = infer_wrapper(pages)
    assert len(regions_by_path) == full_wrapper.size()
    for term in map(page_wrapper, pages):
        actual = flatten_region(build_region_tree("site", term, regions_by_path), term)
        assert actual == pytest.approx(
            flatten_region(Region.of(full_wrapper), term), abs=1e-9
        )


def test_reuses_wrappers_from_previous_crawl_for_single_new_page(spark):
    rows = [
        (n, f"https://site.example/{n}", page("obfuscated", n)[0]) for n in range(8)
    ]
    new_df, previous_df = (
        spark.createDataFrame(subset, CORPUS_SCHEMAS["pages"])
        for subset in (rows[:1], rows[1:])
    )
    assert (
        extract_main_text(new_df, infer_wrappers(previous_df)).first().text
        == page("obfuscated", 0)[1]
    )


def test_handles_empty_input(spark):
    assert (
        to_sorted_tuples(
            extract_main_text(spark.createDataFrame([], CORPUS_SCHEMAS["pages"]))
        )
        == []
    )


def test_cli_writes_query_result_to_parquet(spark, sample, tmp_path):
    main(["page_texts", sample, f"{tmp_path}/texts"])
    output_df = spark.read.parquet(f"{tmp_path}/texts")
    assert output_df.count() == read_corpus(spark, sample, "pages").count()
