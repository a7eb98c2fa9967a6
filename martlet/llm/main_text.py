"""Extract the main text of web pages, learning each host's boilerplate from its own pages.

Pages are parsed into blocks, skipping elements that the markup identifies as boilerplate. The token
streams of a host's distinct pages are then concatenated, a suffix array finds the long substrings
shared by several pages, and boilerplate is removed to leave each page's own content.

To bound memory, a large host is split into shards, each with its own suffix array. Every shard
counts the pages in each of its suffix intervals. The counts are summed per host and interval hash
before anything is removed, so the output does not depend on the sharding.
"""

from collections.abc import Callable
from itertools import compress, pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from martlet.llm.batches import (
    compress_bytes,
    decompress_bytes,
    dense_ids,
    map_texts,
    find_true_runs,
    split_words,
    window_coverage_mask,
)
from martlet.llm.host_counts import (
    FINGERPRINTS_SCHEMA,
    PACKED_COUNTS_SCHEMA,
    HashCounts,
    host_totals,
    build_fingerprint_rows,
    pack_counts,
    filter_repeat_candidates,
    find_shared_fingerprints,
    unpack_counts,
)
from martlet.llm.html_blocks import HEADINGS, read_page
from martlet.llm.suffix_array import count_owners_per_ngram
from martlet.operators.keyed import lookup_join, union_all
from martlet.sources.scratch import checkpoint_table

# Minimum number and fraction of a host's distinct pages on which a repeat counts as template text.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.8
# A boundary block found on TEMPLATE_PAGES pages is a section notice. If it has the same layout as
# the main text it may be a quotation, so it must also be a boundary block on this fraction of the
# host's pages.
SECTION_SHARE = 0.2
# A page with a lower fraction of unique words is a near-duplicate, not an article in a template.
OWN_SHARE = 0.2

_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_ARROW_CONTENT = pa.struct({"stream": pa.binary(), "marked": pa.bool_()})
# Sentinel hash, counted once per distinct page, whose total is the host's page count.
_EVERY_PAGE = 0


class _PageContent(NamedTuple):
    """The parsed content of a page. Pages of one host with equal content are duplicates."""

    stream: str
    marked: bool

    def digest(self) -> int:
        return _digest(f"{self.marked} {self.stream}")

    def whole_text(self) -> str:
        return "\n\n".join(line.partition(" ")[2] for line in self.stream.split("\n"))


class _TokenWindows(NamedTuple):
    """The ``tokens`` of several pages, with the ``starts`` and ``hashes`` of in-page windows."""

    tokens: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


class _ResidualBlock(NamedTuple):
    """A block after template removal. ``unique`` counts its ``words`` outside cross-page repeats."""

    layout: str
    words: list[str]
    unique: int

    def tag(self) -> str:
        return self.layout[1:].partition(":")[0]

    def digest(self) -> int:
        return _digest(" ".join([self.layout, *self.words]))


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    shard_pages: int = 256,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each row of ``pages``, parsing its ``html`` in full.

    Tokens are the words plus one layout marker per block; a repeat spans at least ``min_tokens``.
    The host's template is removed wherever it occurs. Less frequent repeats may be quotations, so
    they are removed only from pages with no article markup, and only as whole blocks that precede
    or follow the main text and differ from it in layout. A whole block that many pages share, in
    the same layout, at the boundary of their main text is a section notice. It is removed from
    marked-up articles too, unless it is a title or a block quote. Duplicate pages count once, and
    a marked-up article is never reduced to an empty text.

    Blocks are separated by a blank line. Null html yields an empty text. Pages without a host share
    no boilerplate. Duplicate rows and null ids each get a result; other columns are ignored.
    """
    if min_tokens < 2:
        raise ValueError("a repeat has at least two tokens")
    host = coalesce(lower(regexp_extract("url", _HOST, 1)), lit(""))
    with_host = pages.select("page_id", "url", "html", host.alias("host"))
    num_shards = greatest(
        count("*") / shard_pages, F.sum(octet_length("html")) / shard_bytes
    )
    shards_per_host = with_host.groupBy("host").agg(ceil(num_shards).alias("shards"))
    parsed = with_host.select(
        "page_id",
        "url",
        "host",
        xxhash64("page_id", "url", "html").alias("draw"),
        map_texts(_token_streams, "stream binary, marked boolean", "html").alias(
            "content"
        ),
    )
    with_shard_count = lookup_join(
        parsed, checkpoint_table(shards_per_host.where("shards > 1")), "host"
    ).fillna({"shards": 1})
    shard_id = pmod("draw", "shards").alias("shard")
    sharded = with_shard_count.select(
        "page_id", "url", "host", shard_id, "shards", "content.*"
    )

    def fingerprint_windows(shard: pa.Table) -> pa.Table:
        pages = _distinct_site_pages(shard) if shard["shards"][0].as_py() > 1 else []
        return build_fingerprint_rows(
            shard, np.append(_hash_token_windows(pages, min_tokens).hashes, _EVERY_PAGE)
        )

    def count_windows(shard: pa.Table, metadata: pa.Table) -> pa.Table:
        assigned_digests = set(metadata["digest"].drop_null().to_pylist())
        counts = _window_counts(
            _distinct_site_pages(shard), assigned_digests, min_tokens
        )
        return pack_counts(
            shard,
            filter_repeat_candidates(
                shard, counts, metadata.filter(pc.is_valid(metadata["marks"]))
            ),
        )

    def count_boundary_blocks(shard: pa.Table, totals: pa.Table) -> pa.Table:
        return pack_counts(
            shard,
            _boundary_block_counts(
                _distinct_site_pages(shard), unpack_counts(totals), min_tokens
            ),
        )

    def extract_texts(shard: pa.Table, totals: pa.Table) -> pa.Table:
        texts = _extract_shard_texts(
            _shard_contents(shard), unpack_counts(totals), min_tokens
        )
        return shard.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    shared_fingerprints = find_shared_fingerprints(
        sharded.groupBy("host", "shard").applyInArrow(
            fingerprint_windows, FINGERPRINTS_SCHEMA
        )
    )
    shard_metadata = union_all([_assign_counting_shards(sharded), shared_fingerprints])
    window_totals = host_totals(
        _apply_per_shard(sharded, shard_metadata, count_windows, PACKED_COUNTS_SCHEMA)
    )
    boundary_totals = host_totals(
        _apply_per_shard(
            sharded, window_totals, count_boundary_blocks, PACKED_COUNTS_SCHEMA
        )
    )
    schema = StructType(with_host.schema.fields[:2]).add("text", "string")
    return _apply_per_shard(
        sharded, window_totals.union(boundary_totals), extract_texts, schema
    )


def _apply_per_shard(
    sharded: DataFrame,
    side_input: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each shard and its ``side_input`` rows. All passes share one page shuffle."""
    # Re-alias the columns so that Spark does not confuse the two sides of the cogroup.
    grouped = [
        df.toDF(*df.columns).groupBy("host", "shard") for df in (sharded, side_input)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(func, schema)


def _assign_counting_shards(sharded: DataFrame) -> DataFrame:
    """Return ``(host, digest, shard)``, assigning each distinct page to one shard for counting."""

    def compute_page_digests(shard: pa.Table) -> pa.Table:
        digests = pa.array(
            [page.digest() for page in _distinct_site_pages(shard)], pa.int64()
        )
        return shard.select(["host", "shard"])[: len(digests)].append_column(
            "digest", digests
        )

    schema = "host string, shard long, digest long"
    shard_digests = sharded.groupBy("host", "shard").applyInArrow(
        compute_page_digests, schema
    )
    return shard_digests.groupBy("host", "digest").agg(F.min("shard").alias("shard"))


def _token_streams(htmls: pa.Array) -> pa.Array:
    """Serialise each page as one line per block: a layout marker followed by the block's words.

    For example, ``<p:3>`` marks a paragraph at depth 3.
    """
    streams = [
        (
            "\n".join(f"<{tag}:{depth}> {text}" for tag, depth, text in page.blocks),
            page.marked,
        )
        for page in map(read_page, htmls.to_pylist())
    ]
    contents = [(compress_bytes(stream.encode()), marked) for stream, marked in streams]
    return pa.array(contents, _ARROW_CONTENT)


def _shard_contents(shard: pa.Table) -> list[_PageContent]:
    streams = (
        decompress_bytes(stream).decode() for stream in shard["stream"].to_pylist()
    )
    return list(map(_PageContent, streams, shard["marked"].to_pylist()))


def _distinct_pages(contents: list[_PageContent]) -> list[_PageContent]:
    return [page for page in dict.fromkeys(contents) if page.stream]


def _distinct_site_pages(shard: pa.Table) -> list[_PageContent]:
    """Return the distinct pages to learn boilerplate from, or none if the shard has no host."""
    return _distinct_pages(_shard_contents(shard)) if shard["host"][0].as_py() else []


def _digest(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - 2**63


def _hash_token_windows(pages: list[_PageContent], window_size: int) -> _TokenWindows:
    """Hash each window of ``window_size`` tokens. Equal windows get the same hash in every shard."""
    # Words never contain a no-break space, so this gives each page a unique terminator token.
    terminated = [f"{page.stream} \xa0{index}" for index, page in enumerate(pages)]
    words, page_indices = split_words(pa.array(terminated, pa.large_string()))
    encoded = pc.dictionary_encode(words.cast(pa.large_binary()))
    tokens = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    token_hashes = pd.util.hash_array(vocabulary, categorize=False)[tokens]

    hashes = np.zeros(max(len(tokens) - window_size, 0), np.uint64)
    for offset in range(window_size):
        hashes = pd.util.hash_array(
            hashes ^ token_hashes[offset : offset + len(hashes)]
        )
    starts = np.flatnonzero(page_indices[: len(hashes)] == page_indices[window_size:])
    return _TokenWindows(tokens, page_indices, starts, hashes[starts].view(np.int64))


def _window_counts(
    pages: list[_PageContent], assigned_digests: set[int], window_size: int
) -> HashCounts:
    """Count the pages containing each window, considering only pages in ``assigned_digests``.

    Windows of the other pages are listed too, so that the shard receives their host totals.
    """
    is_assigned = np.array([page.digest() in assigned_digests for page in pages], bool)
    tokens, page_indices, starts, hashes = _hash_token_windows(pages, window_size)
    page_counts = np.zeros(len(tokens), np.int64)
    token_mask = is_assigned[page_indices]
    if token_mask.any():
        page_counts[token_mask] = count_owners_per_ngram(
            dense_ids(tokens[token_mask]), page_indices[token_mask], window_size
        )
    distinct_hashes, hash_ids = np.unique(
        np.append(hashes, _EVERY_PAGE), return_inverse=True
    )
    pages_per_hash = np.zeros(len(distinct_hashes), np.int64)
    np.maximum.at(
        pages_per_hash, hash_ids, np.append(page_counts[starts], is_assigned.sum())
    )
    return HashCounts(distinct_hashes, pages_per_hash)


def _boundary_block_counts(
    pages: list[_PageContent], totals: HashCounts, min_tokens: int
) -> HashCounts:
    """Count, for each boundary block, the ``pages`` that have it before or after their main text."""
    digests = [
        digest
        for blocks in _residual_blocks_by_page(pages, totals, min_tokens).values()
        for digest in set(_boundary_block_digests(blocks, min_tokens).values())
    ]
    return HashCounts(*np.unique(np.array(digests, np.int64), return_counts=True))


def _extract_shard_texts(
    contents: list[_PageContent], totals: HashCounts, min_tokens: int
) -> list[str]:
    residual_blocks = _residual_blocks_by_page(
        _distinct_pages(contents), totals, min_tokens
    )
    boundary_digests = {
        page: _boundary_block_digests(blocks, min_tokens)
        for page, blocks in residual_blocks.items()
    }
    digests = [
        digest
        for page_digests in boundary_digests.values()
        for digest in page_digests.values()
    ]
    pages_per_digest = dict(zip(digests, totals.of(digests)))
    (host_page_count,) = totals.of([_EVERY_PAGE])

    texts = {}
    for page, blocks in residual_blocks.items():
        boundary_counts = {
            index: pages_per_digest[digest]
            for index, digest in boundary_digests[page].items()
        }
        content_blocks = _drop_notices(blocks, boundary_counts, host_page_count)
        if content_blocks or not page.marked:
            content_blocks = (
                content_blocks if page.marked else _trim_to_main_content(content_blocks)
            )
            texts[page] = "\n\n".join(" ".join(block.words) for block in content_blocks)
    return [texts[page] if page in texts else page.whole_text() for page in contents]


def _residual_blocks_by_page(
    pages: list[_PageContent], totals: HashCounts, min_tokens: int
) -> dict[_PageContent, list[_ResidualBlock]]:
    """Map each page that contains a repeat to the blocks left after removing the host's template."""
    _, page_indices, starts, hashes = _hash_token_windows(pages, min_tokens)
    page_counts = np.zeros(len(page_indices), np.int64)
    page_counts[starts] = totals.of(hashes)
    (host_page_count,) = totals.of([_EVERY_PAGE])
    repeated = window_coverage_mask(page_counts > 1, min_tokens)
    template = window_coverage_mask(
        page_counts >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * host_page_count), min_tokens
    )

    page_offsets = np.searchsorted(page_indices, np.arange(len(pages) + 1))
    spans = (slice(start, end - 1) for start, end in pairwise(page_offsets))
    return {
        page: _strip_template(page, repeated[span], template[span], min_tokens)
        for page, span in zip(pages, spans)
        if repeated[span].any()
    }


def _strip_template(
    page: _PageContent, repeated: np.ndarray, template: np.ndarray, min_tokens: int
) -> list[_ResidualBlock]:
    """Remove template text from a page, given its ``repeated`` and ``template`` token masks."""
    blocks, end = [], 0
    for layout, *words in map(str.split, page.stream.split("\n")):
        start, end = end + 1, end + 1 + len(words)
        keep_mask = ~_removal_mask(template[start:end], min_tokens)
        if keep_mask.any():
            unique_count = np.count_nonzero(keep_mask & ~repeated[start:end])
            blocks.append(
                _ResidualBlock(layout, list(compress(words, keep_mask)), unique_count)
            )
    return blocks


def _unique_block_indices(blocks: list[_ResidualBlock]) -> list[int]:
    """Return the indices of the mostly unique blocks. A near-duplicate page has none."""
    if sum(b.unique for b in blocks) < OWN_SHARE * sum(len(b.words) for b in blocks):
        return []
    return [
        index
        for index, block in enumerate(blocks)
        if 2 * block.unique > len(block.words)
    ]


def _boundary_block_digests(
    blocks: list[_ResidualBlock], min_tokens: int
) -> dict[int, int]:
    """Map block index to digest for the fully repeated blocks before and after the main text.

    Headings and short lines such as dates do not delimit the main text, because a notice may
    follow the title.
    """
    unique_indices = _unique_block_indices(blocks)
    body_indices = [
        i
        for i in unique_indices
        if blocks[i].unique >= min_tokens and blocks[i].tag() not in HEADINGS
    ]
    body_indices = body_indices or unique_indices
    boundary_indices = (
        [*range(body_indices[0]), *range(body_indices[-1] + 1, len(blocks))]
        if body_indices
        else []
    )

    def is_notice_candidate(block: _ResidualBlock) -> bool:
        is_repeat = not block.unique and len(block.words) >= min_tokens
        return is_repeat and block.tag() not in ("h1", "blockquote")

    return {
        index: blocks[index].digest()
        for index in boundary_indices
        if is_notice_candidate(blocks[index])
    }


def _drop_notices(
    blocks: list[_ResidualBlock], boundary_counts: dict[int, int], host_page_count: int
) -> list[_ResidualBlock]:
    """Drop section notices.

    ``boundary_counts`` maps a block's index to the number of pages that have it as a boundary block.
    """
    content_layouts = {blocks[index].layout for index in _unique_block_indices(blocks)}

    def notice_threshold(block: _ResidualBlock) -> float:
        return max(
            TEMPLATE_PAGES,
            SECTION_SHARE * host_page_count if block.layout in content_layouts else 0,
        )

    return [
        block
        for index, block in enumerate(blocks)
        if boundary_counts.get(index, 0) < notice_threshold(block)
    ]


def _trim_to_main_content(blocks: list[_ResidualBlock]) -> list[_ResidualBlock]:
    """Keep the range of mostly unique blocks, plus adjacent titles and same-layout blocks."""
    unique_indices = _unique_block_indices(blocks)
    if not unique_indices:
        return blocks
    content_layouts = {blocks[index].layout for index in unique_indices}

    def is_content(block: _ResidualBlock) -> bool:
        return block.layout in content_layouts or block.layout.startswith("<h1:")

    leading = list(takewhile(is_content, reversed(blocks[: unique_indices[0]])))
    return [
        *leading[::-1],
        *blocks[unique_indices[0] : unique_indices[-1]],
        *takewhile(is_content, blocks[unique_indices[-1] :]),
    ]


def _removal_mask(template: np.ndarray, min_tokens: int) -> np.ndarray:
    """Return a mask of the words to remove from a block.

    A block that is mostly template with only short gaps is removed entirely. Otherwise only
    template runs of at least ``min_tokens`` are removed.
    """
    if not template.any():
        return template
    gap_starts, gap_ends = find_true_runs(~template)
    if template.mean() > 0.5 and (gap_ends - gap_starts < min_tokens).all():
        return np.ones_like(template)
    mask = np.zeros_like(template)
    for start, end in zip(*find_true_runs(template)):
        mask[start:end] = end - start >= min_tokens
    return mask
