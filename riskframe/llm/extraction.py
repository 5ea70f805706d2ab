"""Extract the main text of web pages by removing each host's repeated template.

The pages of a host are concatenated into one stream of tag and word tokens. A suffix array over it finds long
token runs shared by distinct pages. Blocks covered by these runs are removed as template; unique blocks are kept.

Repetition cannot detect boilerplate that differs on every page, such as reader comments, or any boilerplate on a
single-page host. The remaining blocks are therefore also filtered using the page's own markup.

To handle skew, each host is hash-partitioned into groups of at most a few hundred pages, which spreads large
hosts over many tasks. When a host has several groups, the page count of each run is aggregated across them. The
result is therefore equivalent to using one suffix array over the whole host, regardless of grouping.
"""

import json
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from riskframe.llm.html_blocks import Block, Zone, split_blocks
from riskframe.llm.ragged import Ragged, lengths_to_bounds
from riskframe.llm.run_counts import GroupRuns, Packets, run_totals, shared_marks
from riskframe.llm.suffix_array import count_pages_sharing_runs
from riskframe.llm.tasks import Columns, map_batches, map_partitions, text_or_empty
from riskframe.llm.words import Words, split_words
from riskframe.operators.relational import union_by_name
from riskframe.sources.scratch import Staged

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Only hosts with over 1/N of all pages or bytes are split, so at most 2N hosts are broadcast.
_MAX_SPLIT_HOSTS = 100_000
_GROUP_CHARACTERS = 8 << 20
# About 200 MB of typical web pages. Tasks get more pages once their number reaches what a shuffle handles well.
_PAGES_PER_TASK = 2048
_MAX_TASKS = 500_000
# A block counts as covered when shared runs cover at least this fraction of its word tokens.
_MIN_COVERAGE_RATIO = 0.8
_SITE_WIDE_MIN_RATIO = 0.8
_SITE_WIDE_MIN_PAGES = 5
# Up to this many frequent words count as template even if the page would be left with fewer words.
_TEMPLATE_WORDS = 80
# Size of the minimizer hash space per byte of a host's HTML, which gives a collision rate of about 1%.
_MINIMIZERS_PER_BYTE = 4
_GROUP_KEY_SCHEMA = "host string, part long, number long"
_PACKET_SCHEMA = f"{_GROUP_KEY_SCHEMA}, bucket long, packet binary"


class _BlockFrequency(IntEnum):
    """How many of a host's distinct pages share a block."""

    UNIQUE = 0
    SHARED = 1
    FREQUENT = 2
    SITE_WIDE = 3


@dataclass(frozen=True)
class ExtractionRules:
    """Thresholds for classifying shared runs of at least ``min_run`` tokens as template.

    Before and after a page's unique text, where rotating menus and ads appear, two distinct pages are enough.
    Within that text a run must occur on ``min_share`` of the host's pages, and within a marked-up article on nearly
    all of them, since articles quote and copy each other. ``use_markup=False`` classifies by repetition alone.
    """

    min_run: int = 8
    min_share: float = 0.1
    group_pages: int = 256
    use_markup: bool = True


class _PageGroup(NamedTuple):
    """Pages of one host that a task processes together. ``notes`` holds messages derived from the host's other groups."""

    host: str
    part: int
    number: int
    rows: list[dict]
    notes: list
    has_others: bool

    def pages(self) -> dict[bytes, list[Block]]:
        """Return the blocks of each distinct page, keyed by digest."""
        compressed = {row["digest"]: row["blocks"] for row in self.rows}
        return {
            digest: list(map(Block._make, json.loads(zlib.decompress(page))))
            for digest, page in compressed.items()
        }

    def runs(self, tokens: Words, rules: ExtractionRules) -> GroupRuns:
        return GroupRuns(
            tokens,
            rules.min_run,
            _MINIMIZERS_PER_BYTE * (self.rows[0]["bytes"] + 1),
            self.rows[0]["buckets"],
        )

    def answers(self) -> Packets:
        return {
            message["bucket"]: message["packet"]
            for message in self.notes
            if message["packet"]
        }

    def sending(self, packets: Packets) -> Columns:
        return {
            **self.address(len(packets)),
            "bucket": list(packets),
            "packet": list(packets.values()),
        }

    def address(self, n_rows: int) -> Columns:
        return {
            name: [getattr(self, name)] * n_rows for name in ("host", "part", "number")
        }


def extract_main_text(
    pages: DataFrame, rules: ExtractionRules | None = None
) -> DataFrame:
    """Return ``(page_id, url, text, n_template_blocks)`` for each input row of ``page_id``, ``url`` and ``html``.

    ``text`` contains the retained blocks in page order, separated by a blank line. ``n_template_blocks`` counts
    the blocks removed because they repeat across the host.

    Null or empty HTML produces empty text, and HTML is never truncated. Pages without a host are processed
    individually. Pages with identical blocks, including duplicate rows, count as one page and all get the same
    text. A marked-up article is kept even if it is the host's only one. Other columns are ignored, and empty
    input produces empty output.
    """
    rules = rules or ExtractionRules()
    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    html = text_or_empty("html")
    with_host = pages.select(
        "page_id", col("url").cast("string"), html.alias("html"), host.alias("host")
    )

    per_host = with_host.groupBy("host").agg(
        count("*").alias("count"), F.sum(octet_length("html")).alias("bytes")
    )
    host_sizes = Staged(per_host, pages=F.sum("count"), bytes=F.sum("bytes"))
    n_pages = host_sizes.totals["pages"] or 0
    n_bytes = host_sizes.totals["bytes"] or 0
    pages_per_part = max(rules.group_pages // 2, n_pages // _MAX_SPLIT_HOSTS, 1)
    n_parts = greatest(floor(col("count") / pages_per_part), lit(1))
    bytes_per_bucket = max(2 * _GROUP_CHARACTERS, n_bytes // _MAX_SPLIT_HOSTS)
    n_buckets = floor(col("bytes") / bytes_per_bucket) + 1
    hosts = host_sizes.frame.select(
        "host", "bytes", n_parts.alias("parts"), n_buckets.alias("buckets")
    )
    large_hosts = hosts.filter("parts > 1 OR buckets > 1")

    schema = "page_id long, url string, host string, characters long, digest binary, blocks binary"
    parsed = map_batches(with_host, _parse_batch, schema).join(
        broadcast(large_hosts), "host", "left"
    )
    page_hash = xxhash64("page_id", "url")
    salted = parsed.fillna(
        {"parts": 1, "buckets": 1, "bytes": bytes_per_bucket}
    ).withColumn("part", pmod(page_hash, "parts"))

    # The four passes below reuse this shuffle, and its deterministic order gives each of them the same groups.
    n_tasks = max(
        pages.sparkSession.sparkContext.defaultParallelism,
        min(n_pages // _PAGES_PER_TASK, _MAX_TASKS),
    )
    part_window = Window.partitionBy("host", "part").orderBy(
        page_hash, "digest", "characters"
    )
    ranked_pages = salted.repartition(n_tasks, "host", "part").withColumn(
        "place", row_number().over(part_window)
    )
    run_counts = _aggregate_host_run_counts(ranked_pages, rules, n_tasks)
    schema = "page_id long, url string, text string, n_template_blocks long"
    return map_partitions(
        _attach_group_messages(ranked_pages, run_counts, n_tasks),
        partial(_extract_partition, rules),
        schema,
    )


def _parse_batch(batch: pa.RecordBatch) -> Columns:
    parsed = {"characters": [], "digest": [], "blocks": []}
    for html in batch["html"].to_pylist():
        blocks = json.dumps(split_blocks(html), ensure_ascii=False).encode()
        parsed["characters"].append(len(html))
        parsed["digest"].append(xxh3_128_digest(blocks))
        parsed["blocks"].append(zlib.compress(blocks))
    return {name: batch[name] for name in ("page_id", "url", "host")} | parsed


def _attach_group_messages(
    ranked_pages: DataFrame, messages: DataFrame, n_tasks: int
) -> DataFrame:
    """Return the sorted pages, with all messages for a part's groups attached to the first row of that part."""
    # Co-partition the messages with the pages, so the join neither reshuffles the pages nor splits a part.
    partitioned = messages.repartition(n_tasks, "host", "part")
    per_part = partitioned.groupBy("host", "part").agg(
        collect_list(struct("number", "note")).alias("notes")
    )
    joined = ranked_pages.join(per_part.hint("merge"), ["host", "part"], "left")
    with_messages = joined.withColumn("notes", when(col("place") == 1, col("notes")))
    return with_messages.sortWithinPartitions("host", "part", "place")


def _find_cross_group_duplicates(
    sorted_pages: DataFrame, rules: ExtractionRules
) -> DataFrame:
    """Return, for each group, the digests of pages already counted by an earlier group of the same host."""
    digests = map_partitions(
        sorted_pages,
        partial(_emit_page_digests, rules),
        f"{_GROUP_KEY_SCHEMA}, digest binary",
    )
    occurrence = row_number().over(
        Window.partitionBy("host", "digest").orderBy("part", "number")
    )
    return digests.withColumn("turn", occurrence).filter("turn > 1")


def _emit_page_digests(
    rules: ExtractionRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for group in _read_groups(batches, rules):
        if group.has_others:
            digests = sorted({row["digest"] for row in group.rows})
            yield {**group.address(len(digests)), "digest": digests}


def _aggregate_host_run_counts(
    ranked_pages: DataFrame, rules: ExtractionRules, n_tasks: int
) -> DataFrame:
    """Return messages giving each group the host-wide counts of the runs it shares with other groups."""
    sorted_pages = ranked_pages.sortWithinPartitions("host", "part", "place")
    shared_minimizers = _exchange_packets(
        map_partitions(sorted_pages, partial(_emit_minimizers, rules), _PACKET_SCHEMA),
        shared_marks,
        n_tasks,
    )
    messages = union_by_name(
        [shared_minimizers, _find_cross_group_duplicates(sorted_pages, rules)]
    ).withColumn("note", struct("bucket", "packet", "digest"))
    group_counts = map_partitions(
        _attach_group_messages(ranked_pages, messages, n_tasks),
        partial(_count_runs, rules),
        _PACKET_SCHEMA,
    )
    return _exchange_packets(group_counts, run_totals, n_tasks).withColumn(
        "note", struct("bucket", "packet")
    )


def _emit_minimizers(
    rules: ExtractionRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for group in _read_groups(batches, rules):
        if group.has_others and (
            minimizers := group.runs(_tokens(group.pages().values())[0], rules).marks()
        ):
            yield group.sending(minimizers)


def _count_runs(
    rules: ExtractionRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for group in _read_groups(batches, rules):
        if group.has_others:
            pages, duplicate_digests = group.pages(), {
                message["digest"] for message in group.notes
            }
            runs = group.runs(_tokens(pages.values())[0], rules)
            yield group.sending(
                runs.counts(
                    group.answers(),
                    [digest not in duplicate_digests for digest in pages],
                )
            )


def _exchange_packets(packets: DataFrame, answer: Callable, n_tasks: int) -> DataFrame:
    """Shuffle packets by host and bucket and replace each with its response from ``answer``, dropping empty responses."""
    by_bucket = packets.repartition(n_tasks, "host", "bucket").sortWithinPartitions(
        "host", "bucket"
    )
    return map_partitions(
        by_bucket, partial(_process_packet_buckets, answer), _PACKET_SCHEMA
    )


def _process_packet_buckets(
    answer: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, bucket in groupby(rows, itemgetter("host", "bucket")):
        requests = list(bucket)
        packets = answer([row["packet"] for row in requests])
        responses = [
            row | {"packet": packet}
            for row, packet in zip(requests, packets, strict=True)
            if packet
        ]
        if responses:
            yield {name: [row[name] for row in responses] for name in responses[0]}


def _extract_partition(
    rules: ExtractionRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for group in _read_groups(batches, rules):
        pages = group.pages()
        results = dict(
            zip(pages, _extract_group(list(pages.values()), group, rules), strict=True)
        )
        texts, n_template_blocks = zip(
            *(results[row["digest"]] for row in group.rows), strict=True
        )
        passthrough = {
            name: [row[name] for row in group.rows] for name in ("page_id", "url")
        }
        yield {**passthrough, "text": texts, "n_template_blocks": n_template_blocks}


def _read_groups(
    batches: Iterator[pa.RecordBatch], rules: ExtractionRules
) -> Iterator[_PageGroup]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (host, part), pages in groupby(rows, itemgetter("host", "part")):
        groups = (
            _split_page_groups(pages, rules.group_pages)
            if host
            else ([page] for page in pages)
        )
        lookahead = list(islice(groups, 2))
        first_row = lookahead[0][0]
        has_other_groups = bool(host) and (first_row["parts"] > 1 or len(lookahead) > 1)
        for group_number, group in enumerate(chain(lookahead, groups)):
            messages = [
                entry["note"]
                for entry in first_row.get("notes") or ()
                if entry["number"] == group_number
            ]
            yield _PageGroup(
                host, part, group_number, group, messages, has_other_groups
            )


def _split_page_groups(pages: Iterable[dict], group_pages: int) -> Iterator[list[dict]]:
    """Split pages into groups, flushing half the buffer whenever it holds two groups' worth to avoid a tiny last group."""
    buffer, n_characters = [], 0
    for page in pages:
        buffer.append(page)
        n_characters += page["characters"]
        if len(buffer) >= 2 * group_pages or (
            n_characters >= 2 * _GROUP_CHARACTERS and len(buffer) > 1
        ):
            yield buffer[: len(buffer) // 2]
            buffer = buffer[len(buffer) // 2 :]
            n_characters = sum(page["characters"] for page in buffer)
    yield buffer


def _tokens(pages: Collection[Sequence[Block]]) -> tuple[Words, Ragged]:
    """Tokenize the pages and return the same tokens grouped by page and by block."""
    streams = [f"{block.tags} {block.text}" for page in pages for block in page]
    vocabulary, tokens = split_words(pa.array(streams, pa.string()))
    return (
        Words(
            vocabulary,
            Ragged(
                tokens.values,
                tokens.bounds[lengths_to_bounds([len(page) for page in pages])],
            ),
        ),
        tokens,
    )


def _extract_group(
    pages: Sequence[Sequence[Block]], group: _PageGroup, rules: ExtractionRules
) -> Iterator[tuple[str, int]]:
    page_bounds = lengths_to_bounds([len(page) for page in pages])
    page_tokens, block_tokens = _tokens(pages)
    page_counts, n_pages = count_pages_sharing_runs(
        page_tokens.codes, rules.min_run
    ).values, len(pages)
    if totals := group.answers():
        host_counts, n_host_pages = group.runs(page_tokens, rules).in_host(totals)
        page_counts, n_pages = np.maximum(page_counts, host_counts), max(
            n_pages, n_host_pages
        )
    n_tags = np.array(
        [len(block.tags.split()) for page in pages for block in page], np.int64
    )
    is_word = block_tokens.places() >= np.repeat(n_tags, block_tokens.lengths)
    n_words = block_tokens.lengths - n_tags

    def is_covered(min_pages: float) -> np.ndarray:
        return (
            Ragged(is_word & (page_counts >= min_pages), block_tokens.bounds).sums()
            >= _MIN_COVERAGE_RATIO * n_words
        )

    frequent_threshold = max(2, rules.min_share * n_pages)
    site_wide_threshold = max(
        frequent_threshold, _SITE_WIDE_MIN_PAGES, _SITE_WIDE_MIN_RATIO * n_pages
    )
    frequency = np.sum(
        [
            is_covered(min_pages)
            for min_pages in (2, frequent_threshold, site_wide_threshold)
        ],
        axis=0,
    )
    for page, (start, end) in zip(pages, pairwise(page_bounds), strict=True):
        yield _extract_page(
            page, frequency[start:end], n_words[start:end], rules.use_markup
        )


def _extract_page(
    blocks: Sequence[Block],
    frequency: np.ndarray,
    n_words: np.ndarray,
    use_markup: bool,
) -> tuple[str, int]:
    is_content, is_article = np.ones(len(blocks), bool), False
    if use_markup:
        zones = np.array([block.zone for block in blocks], np.int8)
        content_zone = zones.max(initial=Zone.UNMARKED)
        is_article = content_zone == Zone.ARTICLE
        is_content = (zones == content_zone) & (
            is_article | ~np.array([block.mostly_links for block in blocks], bool)
        )

    is_unique = is_content & (frequency == _BlockFrequency.UNIQUE)
    at_edge = ~(
        np.logical_or.accumulate(is_unique)
        & np.logical_or.accumulate(is_unique[::-1])[::-1]
    )
    is_template = np.zeros(len(blocks), bool)

    def is_near_duplicate(candidates: np.ndarray, word_limit: int) -> bool:
        """Check whether the page would lose too many words, which indicates a near-duplicate rather than template."""
        n_removed = n_words[is_content & candidates].sum()
        n_remaining = n_words[is_content & ~candidates & ~is_template].sum()
        return not n_remaining or n_removed > max(n_remaining, word_limit)

    is_site_wide = frequency == _BlockFrequency.SITE_WIDE
    is_template |= is_site_wide & ~(
        is_content & (is_article and is_near_duplicate(is_site_wide, _TEMPLATE_WORDS))
    )
    weak_signals = [
        (frequency == _BlockFrequency.FREQUENT, _TEMPLATE_WORDS),
        (at_edge & (frequency == _BlockFrequency.SHARED), 0),
    ]
    for candidates, word_limit in weak_signals:
        is_template |= candidates & ~(
            is_content & (is_article or is_near_duplicate(candidates, word_limit))
        )
    retained_texts = (
        block.text
        for block, is_retained in zip(blocks, is_content & ~is_template, strict=True)
        if is_retained
    )
    return "\n\n".join(retained_texts), int(is_template.sum())
