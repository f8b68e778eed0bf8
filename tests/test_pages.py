"""Tests for removing site boilerplate from pages while preserving their main content. All sites are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from civicstats.operators import joins, site_templates
from civicstats.operators.documents import extract_text, html_text
from civicstats.plans import pages
from civicstats.sources.tables import read_table
from tests.support import read_rows, collect_tuples, write_table

MARKDOWN_CASES = {
    "<h2>市電 &amp; バス</h2><p>一行目<br> 二行目<p>次の <b>段落": "## 市電 & バス\n\n一行目\n二行目\n\n次の 段落",
    "<script>a = '</p>'</script><style>p {}</style><!-- <p>no --><![odd[x]]><nav><div>menu</div></nav>kept": "kept",
    "<ul><li>one<li><p>two</p></ul>after": "- one\n- two\n\nafter",
    "<table><tr><th>年<th>人数<tr><td>2020</td><td>5</td></tr></table>": "| 年 | 人数 |\n| 2020 | 5 |",
    "<pre>a\n  b</pre></div></section><div role=navigation><p>menu</div><div hidden>no</div>1 < 2": "a\n  b\n\n1 < 2",
    "<div>" * 5_000 + "deep": "deep",
    "": "",
}


def make_story(number):
    return (
        f"Story {number} tells of "
        + " ".join(f"matter{number}x{word_index}" for word_index in range(12))
        + "."
    )


def wrap_in_template(number, body):
    """Wrap the body in a site template that has a rotating notice and no markup identifying it as boilerplate."""
    return (
        f'<title>Page {number}</title><div id="top"><h1>Town Hall</h1></div>'
        f'<div class="menu"><a href="/{number}">Next to {number}</a></div>'
        f'<div class="box{number}">Notice {number % 5}</div><div id="main">{body}<p>Was this page helpful?</p></div>'
    )


def test_converts_html_to_markdown(spark):
    rows = [
        ("A", "page.html", upload_id, page.encode())
        for upload_id, page in enumerate(MARKDOWN_CASES)
    ]
    schema = "org_code string, file_path string, upload_id long, content binary"
    texts = extract_text(
        spark.createDataFrame([*rows, ("A", "bad.html", 99, b"\xff")], schema),
        {"html": html_text},
    )
    assert [row[1] for row in collect_tuples(texts, "upload_id", "full_text")] == [
        *MARKDOWN_CASES.values(),
        None,
    ]


def test_extracts_and_chunks_article_text_from_sample_pages(spark, sample_dir, store):
    texts = dict(
        collect_tuples(
            pages.page_text_extract(spark, sample_dir, store_dir=store.root),
            "page_id",
            "full_text",
        )
    )
    exact_matches = []
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        words = html.unescape(
            re.sub("<[^>]+>", " ", article.replace("<h1>", "# "))
        ).split()
        assert texts[page["page_id"]].split()[-len(words) :] == words
        exact_matches.append(texts[page["page_id"]].split() == words)
    assert len(exact_matches) == len(texts) and sum(exact_matches) >= 0.98 * len(
        exact_matches
    )

    chunks = collect_tuples(
        pages.page_chunks(spark, sample_dir, store_dir=store.root),
        "page_id",
        "chunk_id",
        "chunk_text",
    )
    assert len(store.live_folders("page_texts")) == 1 and len(
        {row[1] for row in chunks}
    ) == len(chunks) > len(texts)
    assert all(
        30 < len(chunk) <= 500 and chunk in texts[page_id]
        for page_id, _, chunk in chunks
    )


def test_strips_unmarked_templates_and_preserves_text_of_duplicate_and_edge_case_pages(
    spark, tmp_path
):
    templated = [
        (
            "https://Town.test/",
            wrap_in_template(n, f"<h2>{n}</h2>{make_story(n)}"),
            f"## {n}\n\n{make_story(n)}",
        )
        for n in range(20)
    ]
    flat = [
        (
            f"http://flat.test/{n}",
            f"<p>Welcome<p>{make_story(n)}<p>Goodbye",
            make_story(n),
        )
        for n in range(3)
    ]
    duplicates = [
        (f"http://{site}.test/{n}", f"<p>{make_story(0)}", make_story(0))
        for site in ("a", "b", "c")
        for n in range(4)
    ]
    near_duplicates = [
        (
            f"http://near.test/{n}",
            f"<p>{make_story(1)}<p>v{n}",
            f"{make_story(1)}\n\nv{n}",
        )
        for n in range(5)
    ]
    cases = [
        *templated,
        templated[0],
        *flat,
        *duplicates,
        *near_duplicates,
        (None, "<p>No address", "No address"),
        ("http://a.test", None, ""),
    ]
    rows = [
        {"page_id": page_id, "url": url, "html": page}
        for page_id, (url, page, _) in enumerate(cases)
    ]
    input_dir = write_table(tmp_path, "pages", rows)
    actual = collect_tuples(
        pages.page_text_extract(spark, input_dir),
        "page_id",
        "full_text",
        "site",
        "title",
        "template_blocks",
    )
    assert [row[1] for row in actual] == [text for *_, text in cases] and actual[3][
        2:
    ] == ("town.test", "Page 3", 4)
    common_blocks = pages.site_template_blocks(spark, input_dir).filter(
        "reason = 'on most pages'"
    )
    assert collect_tuples(common_blocks, "site", "region", "text", "pages") == [
        ("flat.test", "", "Goodbye", 3),
        ("flat.test", "", "Welcome", 3),
        ("town.test", "div.main", "Was this page helpful?", 20),
        ("town.test", "div.top", "# Town Hall", 20),
    ]


def test_hot_site_and_block_keys_do_not_cause_partition_skew(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 20)
    max_partition_shares = []

    def lookup_spy(*args):
        joined = joins.lookup(*args)
        partition_sizes = [
            count
            for _, count in collect_tuples(
                joined.groupBy(F.spark_partition_id()).count()
            )
        ]
        max_partition_shares.append(
            max(partition_sizes) / sum(partition_sizes)
            if sum(partition_sizes) > 1_000
            else 0
        )
        return joined

    monkeypatch.setattr(site_templates, "lookup", lookup_spy)
    rows = [
        {
            "page_id": n,
            "url": f"http://hot.test/{n}",
            "html": wrap_in_template(n, make_story(n)),
        }
        for n in range(2_000)
    ]
    parsed = site_templates.parse_pages(
        read_table(spark, write_table(tmp_path, "pages", rows), "pages")
    )
    stripped = site_templates.strip_templates(
        parsed, site_templates.find_templates(parsed)
    )
    assert collect_tuples(stripped, "page_id", "full_text") == [
        (n, make_story(n)) for n in range(2_000)
    ]
    assert max(max_partition_shares) == pytest.approx(1 / 8, abs=0.1)
