"""Tests for main text extraction: shared token runs against brute force, and synthetic sites against known output."""

import html
import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import queries
from riskframe.llm.extraction import ExtractionRules, extract_main_text
from riskframe.llm.ragged import Ragged, lengths_to_bounds
from riskframe.llm.run_counts import GroupRuns, run_totals, shared_marks
from riskframe.llm.suffix_array import count_pages_sharing_runs, build_suffix_array
from riskframe.llm.words import split_words
from tests.llm.corpora import documents
from tests.support import assert_same_rows, read_rows, get_sample_data_path

PAGE_SCHEMA = "page_id long, url string, html string"


def generate_random_text(seed, n_words=30):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))


def make_non_semantic_page(*paragraphs):
    """Build an HTML page with no semantic markup to identify the article."""
    header = "<div><div>Home</div><div>News</div><div>About us</div></div><div>We use biscuits to count visitors.</div>"
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<html><body>{header}<div>{body}</div><div>All rights reserved by the owner of this site</div></body></html>"


def extract_texts_by_page(spark, rows, rules=None):
    return {
        row.page_id: row.text
        for row in extract_main_text(
            documents(spark, rows, PAGE_SCHEMA), rules
        ).collect()
    }


def test_suffix_array_is_lexicographically_sorted():
    tokens = np.random.default_rng(0).integers(3, size=300)
    expected = sorted(range(300), key=lambda start: tokens[start:].tolist())
    assert build_suffix_array(tokens, depth=300).values.tolist() == expected


@pytest.mark.parametrize("min_run", [1, 3, 5, 8])
def test_shared_runs_match_brute_force(min_run):
    rng = Random(min_run)
    pages = [rng.choices(range(2), k=length) for length in (0, 40, 2, 60, 25, 0, 40)]
    pages_by_run = defaultdict(set)
    for page_id, page in enumerate(pages):
        for start in range(len(page) - min_run + 1):
            pages_by_run[tuple(page[start : start + min_run])].add(page_id)
    expected = [
        max(
            1,
            *(
                len(pages_by_run[tuple(page[start:][:min_run])])
                for start in range(max(0, pos - min_run + 1), pos + 1)
            ),
        )
        for page in pages
        for pos in range(len(page))
    ]
    page_tokens = Ragged(
        np.array([token for page in pages for token in page]),
        lengths_to_bounds(list(map(len, pages))),
    )
    assert count_pages_sharing_runs(page_tokens, min_run).values.tolist() == expected


def compare_groups(groups, min_run, n_marks, n_buckets):
    """Compare runs across groups and return the per-token count of pages sharing a run, plus the bytes shuffled."""
    packet_sizes = []

    def simulate_shuffle(requests, reduce_fn):
        responses = [{} for _ in requests]
        for bucket in set().union(*requests):
            packets = {
                n: request[bucket]
                for n, request in enumerate(requests)
                if bucket in request
            }
            for n, packet in zip(
                packets, reduce_fn(list(packets.values())), strict=True
            ):
                responses[n] |= {bucket: packet} if packet else {}
        packet_sizes.extend(
            len(packet)
            for packets in requests + responses
            for packet in packets.values()
        )
        return responses

    tokens = [split_words(pa.array(pages)) for pages in groups]
    runs = [GroupRuns(words, min_run, n_marks, n_buckets) for words in tokens]
    shared_hashes = simulate_shuffle(
        [group_runs.marks() for group_runs in runs], shared_marks
    )
    totals = simulate_shuffle(
        [
            group_runs.counts(shared_hashes[n], [True] * len(groups[n]))
            for n, group_runs in enumerate(runs)
        ],
        run_totals,
    )
    within_group_counts = [
        count_pages_sharing_runs(words.codes, min_run).values for words in tokens
    ]
    cross_group_counts = [
        group_runs.in_host(totals[n])[0] for n, group_runs in enumerate(runs)
    ]
    return np.maximum(
        np.concatenate(within_group_counts), np.concatenate(cross_group_counts)
    ), sum(packet_sizes)


@pytest.mark.parametrize("min_run", [1, 2, 5, 8])
@pytest.mark.parametrize(
    ("n_marks", "n_buckets"), [(1, 1), (50, 70), (10**6, 1), (10**13, 7)]
)
def test_groups_find_all_shared_runs_despite_hash_collisions(
    min_run, n_marks, n_buckets
):
    rng = Random(min_run)
    pages = [" ".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(40)] + [
        "",
        "a",
    ]
    page_counts, _ = compare_groups(
        [pages[n : n + 4] for n in range(0, 42, 4)], min_run, n_marks, n_buckets
    )
    assert (
        page_counts.tolist()
        == count_pages_sharing_runs(
            split_words(pa.array(pages)).codes, min_run
        ).values.tolist()
    )


def test_finding_single_shared_run_shuffles_under_one_byte_per_word():
    pages = [
        generate_random_text(n, 500)
        + f" {generate_random_text('notice', 8)}" * (n in (0, 199))
        for n in range(200)
    ]
    page_counts, shuffle_bytes = compare_groups(
        [pages[n : n + 20] for n in range(0, 200, 20)], 8, 4 * 10**6, 1
    )
    assert (page_counts == 2).sum() == 16
    assert shuffle_bytes < len(page_counts)


@pytest.mark.parametrize("n_pages", [2, 300])
def test_removes_repeated_template_without_markup_even_when_host_spans_groups(
    spark, n_pages
):
    articles = {
        n: [generate_random_text(n), f"short{n}", generate_random_text(f"end {n}")]
        for n in range(n_pages)
    }
    rows = [
        (n, f"https://Site.example:{n}/{n}", make_non_semantic_page(*article))
        for n, article in articles.items()
    ]
    actual = extract_texts_by_page(
        spark, rows, ExtractionRules(group_pages=32, use_markup=False)
    )
    assert actual == {n: "\n\n".join(article) for n, article in articles.items()}


def test_rarely_repeated_block_is_removed_at_article_edge_but_kept_inside(spark):
    articles = [
        [
            generate_random_text(n),
            generate_random_text(f"quote {n // 2}", 12),
            generate_random_text(f"end {n}"),
        ]
        for n in range(40)
    ]
    adverts = [generate_random_text(f"advert {n % 20}", 12) for n in range(40)]
    rows = [
        (n, "http://site.example/", make_non_semantic_page(adverts[n], *articles[n]))
        for n in range(40)
    ]
    assert extract_texts_by_page(spark, rows) == {
        n: "\n\n".join(article) for n, article in enumerate(articles)
    }


def test_removes_rare_near_duplicate_notice_from_large_host(spark):
    notices = [
        [f"{generate_random_text(f'notice {n // 2}')} day{n}"] * (n < 20)
        for n in range(1000)
    ]
    rows = [
        (
            n,
            "http://site.example/",
            make_non_semantic_page(*notices[n], generate_random_text(n, 60)),
        )
        for n in range(1000)
    ]
    assert extract_texts_by_page(spark, rows) == {
        n: generate_random_text(n, 60) for n in range(1000)
    }


def test_removes_template_when_pages_exceed_group_size_limit(spark):
    script = f"<script>{'x' * (9 << 20)}</script>"
    rows = [
        (
            n,
            "http://site.example/",
            script + make_non_semantic_page(generate_random_text(n)),
        )
        for n in range(2)
    ]
    assert extract_texts_by_page(spark, rows) == {
        n: generate_random_text(n) for n in range(2)
    }


def test_result_is_independent_of_group_size(spark):
    articles = [
        [
            generate_random_text(n),
            generate_random_text(f"quote {n.bit_length()}", 12),
            generate_random_text(f"end {n}"),
        ]
        for n in range(60)
    ]
    pages = [
        make_non_semantic_page(generate_random_text(f"advert {n % 45}", 12), *article)
        for n, article in enumerate(articles)
    ]
    pages += [f"{pages[20]}<!-- {n} -->" for n in range(30)] + [None, "", "short"] * 3
    rows = [
        (n, f"http://site{host}.example/", page)
        for host in (1, 7)
        for n, page in enumerate(pages[::host])
    ]
    expected = extract_main_text(documents(spark, rows, PAGE_SCHEMA)).collect()
    for group_pages in (1, 16):
        grouped = extract_main_text(
            documents(spark, rows, PAGE_SCHEMA),
            ExtractionRules(group_pages=group_pages),
        )
        assert_same_rows(grouped.collect(), expected)


def test_ignores_repetition_across_hosts(spark):
    rows = [
        (n, f"http://host{n}.example/", make_non_semantic_page(generate_random_text(n)))
        for n in range(3)
    ]
    assert all(
        text.startswith("Home\n\nNews")
        for text in extract_texts_by_page(spark, rows).values()
    )


def test_preserves_article_on_duplicate_and_near_duplicate_pages(spark):
    articles = (
        [[generate_random_text(n, 100)] for n in range(8)]
        + [[generate_random_text(0, 100)]] * 20
        + [[generate_random_text(1, 100), "One more line."]]
    )
    rows = [
        (n, "http://site.example/", make_non_semantic_page(*article))
        for n, article in enumerate(articles)
    ]
    assert extract_texts_by_page(spark, rows) == {
        n: "\n\n".join(article) for n, article in enumerate(articles)
    }


def test_removes_only_site_wide_boilerplate_inside_article_tag(spark):
    quote = generate_random_text("quote")
    boilerplate = "Please tell all of your friends about this fine article today"
    articles = [[generate_random_text(n), *[quote] * (n < 4)] for n in range(10)]
    rows = [
        (
            n,
            "http://site.example/",
            f"<article><p>{'<p>'.join(article)}<p>{boilerplate}</article>",
        )
        for n, article in enumerate(articles)
    ]
    assert extract_texts_by_page(spark, rows) == {
        n: "\n\n".join(article) for n, article in enumerate(articles)
    }


@pytest.mark.parametrize(("n_words", "dated"), [(20, False), (200, True)])
def test_preserves_article_served_at_multiple_urls(spark, n_words, dated):
    articles = [
        [generate_random_text("only", n_words), *[f"Updated day{n}"] * dated]
        for n in range(10)
    ]
    rows = [
        (
            n,
            f"http://site.example/?v={n}",
            f"<aside>{generate_random_text(n)}</aside><article><p>{'<p>'.join(article)}</article>",
        )
        for n, article in enumerate(articles)
    ]
    assert extract_texts_by_page(spark, rows) == {
        n: "\n\n".join(article) for n, article in enumerate(articles)
    }


def test_handles_markup_and_edge_case_rows(spark):
    long_text = generate_random_text("long", 200_000)
    cases = {
        None: "",
        "": "",
        "plain  text &amp; a < b": "plain text & a < b",
        "<nav><a href='/'>Home</a></nav><footer>Only chrome</footer>": "",
        "<title>T</title><style>p{}</style><script>'</p>'</script><!-- <p>no -->"
        "<P>A<b>b</b>\n c<br>d<p>&#x45;&eacute;": ("Ab c d\n\nEé"),
        "<header>Site</header><main><p>Teaser<article><header><h1>Title</h1></header><p>Body <button>Like</button>text"
        "<div class='ad-slot'>Buy</div><ul><li>One<li><a href=x>Two</a></ul><footer>Tags</footer></article>"
        "<section id=readerComments><article>First!</article></section></main><aside>More</aside>": (
            "Title\n\nBody text\n\nOne\n\nTwo"
        ),
        "<body class='sidebar'><div class='page has-sidebar'><div><a href=a>Menu</a> <a href=b>Links</a></div>"
        "<p title='a > b'>Kept<p hidden>Unseen<form>Search</form><div role=dialog>Cookies</div></div>": "Kept",
        "<form>Search<div class='sidebar-layout'><main>Wrapped</main></div></form>": "Wrapped",
        "</div></p><div>Unclosed <b>tags<div>and a cut<a href='x": "Unclosed tags\n\nand a cut",
        "<div>" * 20_000 + "Deep" + "</span>" * 20_000: "Deep",
        f"<p>{long_text}": long_text,
    }
    rows = [(n, None if n % 2 else "no url", page) for n, page in enumerate(cases)]
    rows += [rows[2], (None, None, "no id")]
    expected = [(page_id, url, cases.get(page, page)) for page_id, url, page in rows]
    assert_same_rows(
        extract_main_text(documents(spark, rows, PAGE_SCHEMA))
        .drop("n_template_blocks")
        .collect(),
        expected,
    )


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page in read_rows(get_sample_data_path("sf0.1"), "pages"):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, get_sample_data_path("sf0.1"))
        .drop("n_template_blocks")
        .collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert not extract_texts_by_page(spark, [])
