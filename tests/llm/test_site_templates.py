import html
import re
from collections import Counter

from tests.llm.corpus import generate_text, read_records, with_conflicting_columns
from tests.support import collect_multiset, rows, table
from tillhouse.llm import queries
from tillhouse.llm.site_templates import extract_main_text

PAGES_SCHEMA = "page_id long, url string, html string"

SINGLE_PAGE_CASES = {
    "<p>a &amp;\n\t b&#233;<b>c</b><br>d<p><i>e</p>tail": "a & béc d\n\ne\n\ntail",
    "<title>t</title><script>a='<p>x</p>'</script><style>p{}</style><!-- c --><p>x<svg><text>y</text></svg>z": "xz",
    "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>": "a\n\nb\n\nc\n\nd\n\ne",
    "<header>h</header><div>side</div><article><header><h1>T</h1></header><p>a<footer>f</footer></article>": "T\n\na",
    "<main><article>a<div class='ad-slot'>b</div><form>c</form></article><p>d</main>": "a",
    "<article>a</article><section id=comments><article>a much longer remark</article></section>": "a",
    "<form><nav>n</nav><div class='sidebar-left'><article><p>the whole story</article></div></form>": "the whole story",
    "<main><h1>T</h1><div class='post has-comments'>a</div><p hidden>b<p style='display: none'>c</main>": "T\n\na",
    "<main><header>T</header><h2 id=share-prices>Shares</h2><div id=share>Tell a friend</div></main>": "T\n\nShares",
    "<p>a<span hidden><span>b</span>c</span>d</div></span>": "ad",
    "<div>" * 5_000 + "deep": "deep",
    f"&#{'0' * 5_000}65;&#{'9' * 5_000};": "A\N{REPLACEMENT CHARACTER}",
    "<![odd]><p>1 < 2 <": "1 < 2 <",
}


def extract_texts(spark, pages):
    extracted_df = extract_main_text(
        table(
            spark,
            PAGES_SCHEMA,
            [(page_id, *page) for page_id, page in enumerate(pages)],
        )
    )
    return [text for (text,) in rows(extracted_df.orderBy("page_id"), "text")]


def test_extracts_standalone_page_text_from_markup(spark):
    assert extract_texts(spark, [(None, page) for page in SINGLE_PAGE_CASES]) == list(
        SINGLE_PAGE_CASES.values()
    )


def test_removes_unmarked_subtrees_only_on_hosts_where_they_are_frequent(
    without_broadcasts,
):
    def make_page(index):
        quote_html = "<p>Often quoted.</p>" * (index % 2)
        return f"<div><div><p>Home<p>Shop</div><div><p>Story {index}</p>{quote_html}</div><div>Our small print</div></div>"

    urls = [f"http{'s' * (n % 2)}://user@Big.example:80/{n}" for n in range(12)] + [
        "http://small.example/"
    ] * 2
    articles = [f"Story {n}" + "\n\nOften quoted." * (n % 2) for n in range(14)]
    expected = articles[:12] + [
        f"Home\n\nShop\n\n{article}\n\nOur small print" for article in articles[12:]
    ]
    assert (
        extract_texts(
            without_broadcasts, [(url, make_page(n)) for n, url in enumerate(urls)]
        )
        == expected
    )


def test_removes_recurring_slot_outside_article_regardless_of_content(spark):
    def make_page(index):
        lead_html = "<p class=lead>Only here</p>" * (index == 0)
        return f"<div class=x7>Offer {index}</div>{lead_html}<article><p>Story {index}<p>Follow us!</article>"

    expected = ["Only here\n\nStory 0", *(f"Story {n}" for n in range(1, 6))]
    assert (
        extract_texts(spark, [("//site.example", make_page(n)) for n in range(6)])
        == expected
    )


def test_removes_rare_block_outside_article_for_any_host_size(spark):
    def make_page(index, sidebar_count):
        return (
            f"<div class=x7>Offer {index}</div>" * (index < sidebar_count)
            + f"<article>Story {index}</article>"
        )

    cases = [
        (size, n, sidebar_count)
        for size, sidebar_count in ((4, 1), (5, 1), (1_000, 9))
        for n in range(size)
    ]
    pages = [
        (f"//of{size}.example", make_page(n, sidebar_count))
        for size, n, sidebar_count in cases
    ]
    assert extract_texts(spark, pages) == [f"Story {n}" for _, n, _ in cases]


def test_removes_template_for_each_layout_of_a_host(without_broadcasts):
    layouts = (
        "<div>Home</div><div>{}</div><div>Small print</div>",
        "<div>Start</div><div>{}</div><div>Impressum</div>",
        "<table><tr><td>Index<td>{}</table>",
        "<html lang=fr><div>Accueil</div><div>{}</div>",
    )
    cases = [
        (layouts[n // 12], [f"Story {n}", *["Quoted."] * (n % 2)]) for n in range(48)
    ]
    pages = [
        ("//site.example", layout.format("<p>" + "<p>".join(paragraphs)))
        for layout, paragraphs in cases
    ]
    assert extract_texts(without_broadcasts, pages) == [
        "\n\n".join(paragraphs) for _, paragraphs in cases
    ]


def test_duplicate_articles_are_not_treated_as_template(spark):
    pages = [
        (
            f"http://site.example/{n}",
            f"<nav>{n}</nav><article><p>The one story</article>",
        )
        for n in range(30)
    ]
    assert extract_texts(spark, pages) == ["The one story"] * 30


def test_page_main_text_query_returns_article_text(spark, large_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_records(large_dir, "pages")
    }
    actual = rows(
        queries.page_main_text(spark, large_dir),
        "page_id",
        "text",
        "n_chars",
        "n_template_blocks",
    )
    assert {
        page_id: text for page_id, text, n_chars, _ in actual if n_chars == len(text)
    } == expected
    assert sum(n_template_blocks > 0 for *_, n_template_blocks in actual) > 0.9 * len(
        actual
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(n, 10) for n in range(20_000)]
    records = [
        (1, None, None),
        (2, "no url", ""),
        *[(None, "http://a.example", "x")] * 2,
        (3, "", "<p>".join(paragraphs)),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            table(spark, PAGES_SCHEMA, records), "text", "host", "hash", "blocks"
        )
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (None, "x"),
        (3, "\n\n".join(paragraphs)),
    ]
    assert collect_multiset(extracted_df, "page_id", "text", "host") == Counter(
        (*page, "host") for page in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []
