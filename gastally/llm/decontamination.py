"""Detect and remove benchmark passages in training documents.

Each task splits its documents into shards of bounded size and builds an FM-index per shard. Benchmark
phrases are matched by backward search, and their occurrences are located and merged into spans where they
overlap. Documents are read once and never shuffled, and each index is reused for all benchmark blocks.
A benchmark of up to 32 MB is broadcast as word ids. Tasks read a larger one from the shared scratch directory
one block at a time, which requires a file system that Arrow supports.

A word is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gastally.llm.arrays import expand_ranges, group_into_lists, run_start_mask
from gastally.llm.fm_index import FMIndex
from gastally.llm.frames import unique_column_name
from gastally.llm.text import (
    NON_ALPHANUMERICS,
    SPAN_FIELDS,
    TokenizedTexts,
    slice_by_bytes,
    split_words,
)
from gastally.storage import ScratchSpace

_SHARD_BYTES = 4 << 20
_BLOCK_BYTES = 2 << 20
_BROADCAST_BYTES = 32 << 20
_ITEMS_PER_READ = 4_096
# A block of benchmark items: (item ids, vocabulary, flattened word ids, item offsets into the word ids).
_BenchmarkBlock = tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = _SHARD_BYTES,
    block_bytes: int = _BLOCK_BYTES,
    broadcast_bytes: int = _BROADCAST_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, items and spans for each row of ``docs`` (doc_id, text).

    A window is ``window_words`` consecutive words of an item in ``benchmark`` (item_id, text), or the whole
    item if it is shorter. ``n_hit`` counts the words inside any occurrence of a window. ``spans`` lists the maximal
    runs of those words as half-open word and UTF-8 byte offsets, and ``items`` the sorted ids of the matched items.

    Null and empty texts have no words. Rows are processed independently, so duplicate rows and null ids are
    preserved. Duplicate items count once; an item with a null id still matches but is omitted from ``items``. A text
    longer than ``shard_bytes`` gets its own shard. Other columns are ignored, and either input may be empty.
    """
    texts = docs.select("doc_id", "text")
    annotated_df, col_name = _with_contamination(
        texts, benchmark, window_words, shard_bytes, block_bytes, broadcast_bytes
    )
    contamination = F.col(col_name)
    hit_count = F.aggregate(
        contamination["spans"],
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop_word - span.start_word,
    )
    return annotated_df.select(
        "doc_id",
        f"{col_name}.n_words",
        hit_count.alias("n_hit"),
        f"{col_name}.items",
        f"{col_name}.spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Filter ``docs`` to the rows in which ``find_contamination`` finds no match, leaving them unchanged."""
    annotated_df, col_name = _with_contamination(docs, benchmark, window_words)
    return annotated_df.where(F.size(f"{col_name}.spans") == 0).drop(col_name)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return all rows of ``docs``, with the spans reported by ``find_contamination`` removed from their texts."""
    annotated_df, col_name = _with_contamination(docs, benchmark, window_words)
    spans = F.col(f"{col_name}.spans")
    text_bytes = F.col("text").cast("binary")
    clean_parts = F.zip_with(
        F.array_prepend(spans["stop_byte"], F.lit(0).cast("bigint")),
        F.array_append(spans["start_byte"], F.length(text_bytes).cast("bigint")),
        lambda start, stop: F.substring(
            text_bytes, (start + 1).cast("int"), (stop - start).cast("int")
        ).cast("string"),
    )
    return annotated_df.withColumn(
        "text", F.when(text_bytes.isNotNull(), F.array_join(clean_parts, ""))
    ).drop(col_name)


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int = _SHARD_BYTES,
    block_bytes: int = _BLOCK_BYTES,
    broadcast_bytes: int = _BROADCAST_BYTES,
) -> tuple[DataFrame, str]:
    """Add a struct column of n_words, items and spans to ``docs``. Return the DataFrame and the column name."""
    if window_words < 1:
        raise ValueError("A window must have at least one word.")
    items = benchmark.select("item_id", "text")
    load_blocks = _distribute_benchmark(items, block_bytes, broadcast_bytes)
    id_type = items.schema[0].dataType
    empty_matches = pa.table(
        {
            "document": pa.array([], pa.int64()),
            "item": pa.array([], to_arrow_type(id_type)),
        }
    )

    @F.arrow_udf(
        f"n_words bigint, items array<{id_type.simpleString()}>, spans array<struct<{SPAN_FIELDS}>>"
    )
    def search_shards(texts: pa.Array) -> pa.Array:
        shards = slice_by_bytes(texts, shard_bytes)
        return pa.concat_arrays(
            [
                _search_shard(texts[shard], load_blocks(), window_words, empty_matches)
                for shard in shards
            ]
        )

    col_name = unique_column_name(docs, "found")
    # Mark the UDF nondeterministic so Spark does not inline it into a filter on its result and run the search twice.
    return (
        docs.withColumn(col_name, search_shards.asNondeterministic()("text")),
        col_name,
    )


def _distribute_benchmark(
    items: DataFrame, block_bytes: int, broadcast_bytes: int
) -> Callable[[], Iterable[_BenchmarkBlock]]:
    """Broadcast the benchmark or stage it as Parquet, and return a function that loads its blocks in a task."""
    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1)
        ).first()[0]
        or 0
    )
    if total_bytes <= broadcast_bytes:
        blocks = list(
            _iter_benchmark_blocks(
                items.toArrow().combine_chunks().to_batches(), block_bytes
            )
        )
        broadcast_blocks = items.sparkSession.sparkContext.broadcast(blocks)
        return lambda: broadcast_blocks.value
    staging_dir = ScratchSpace(items.sparkSession).child("benchmark")
    items.write.parquet(staging_dir.path)
    uri = staging_dir.arrow_uri
    scan_options = {"batch_size": _ITEMS_PER_READ, "use_threads": False}
    return lambda: _iter_benchmark_blocks(
        dataset(uri).to_batches(**scan_options), block_bytes
    )


def _iter_benchmark_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    for items in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], block_bytes)
    ):
        words = split_words(items["text"], NON_ALPHANUMERICS)
        yield pa.concat_arrays(
            [items["item_id"]]
        ), words.vocabulary, words.ids, words.bounds


def _search_shard(
    texts: pa.Array,
    blocks: Iterable[_BenchmarkBlock],
    window_words: int,
    matches: pa.Table,
) -> pa.StructArray:
    words = split_words(texts, NON_ALPHANUMERICS)
    index = FMIndex(words.ids, words.bounds, len(words.vocabulary))
    starts = stops = np.zeros(0, np.int64)
    for block in blocks:
        block_starts, block_stops, block_matches = _search_block(
            words, index, block, window_words
        )
        starts, stops = _merge_spans(
            words, np.append(starts, block_starts), np.append(stops, block_stops)
        )
        matches = pa.concat_tables([matches, block_matches])
    matches = (
        matches.drop_null()
        .group_by(["document", "item"], use_threads=False)
        .aggregate([])
    )
    matches = matches.sort_by([("document", "ascending"), ("item", "ascending")])
    spans = pa.record_batch(words.spans(starts, stops)).to_struct_array()
    return pa.record_batch(
        {
            "n_words": np.diff(words.bounds),
            "items": group_into_lists(
                matches["item"].combine_chunks(),
                matches["document"].to_numpy(),
                len(texts),
            ),
            "spans": group_into_lists(spans, words.texts_of(starts), len(texts)),
        }
    ).to_struct_array()


def _search_block(
    words: TokenizedTexts, index: FMIndex, block: _BenchmarkBlock, window_words: int
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the start and stop word offsets of the block's matches in the shard, and the (``document``, ``item``) pairs."""
    item_ids, vocabulary, word_ids, bounds = block
    widths = np.clip(np.diff(bounds), 1, window_words)
    item_idx, window_starts = expand_ranges(bounds[:-1], bounds[1:] - widths + 1)
    shard_word_ids = (
        pc.index_in(vocabulary, words.vocabulary).fill_null(-1).to_numpy()[word_ids]
    )
    start_rows, stop_rows = index.search(
        sliding_window_view(np.pad(shard_word_ids, (0, window_words)), window_words)[
            window_starts
        ],
        widths[item_idx],
    )

    # Identical windows (e.g. an instruction shared by many items) have the same row range; deduplicate to locate them once.
    has_match = start_rows < stop_rows
    windows = np.stack([start_rows, stop_rows, widths[item_idx]])
    phrases, window_to_phrase = np.unique(
        windows[:, has_match], return_inverse=True, axis=1
    )
    phrase_idx, rows = expand_ranges(phrases[0], phrases[1])
    starts = index.locate(rows)
    stops = starts + phrases[2][phrase_idx]

    lookup_phrases, lookup_items = np.divmod(
        np.unique(window_to_phrase << 32 | item_idx[has_match]), 1 << 32
    )
    doc_idx, phrase_idx = np.divmod(
        np.unique(words.texts_of(starts) << 32 | phrase_idx), 1 << 32
    )
    pair_idx, lookup_idx = expand_ranges(
        np.searchsorted(lookup_phrases, phrase_idx),
        np.searchsorted(lookup_phrases, phrase_idx, "right"),
    )
    return (
        starts,
        stops,
        pa.table(
            {
                "document": doc_idx[pair_idx],
                "item": item_ids.take(lookup_items[lookup_idx]),
            }
        ),
    )


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each document."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_span_start = run_start_mask(words.texts_of(starts))
    is_span_start[1:] |= starts[1:] > max_stops[:-1]
    return starts[is_span_start], max_stops[np.roll(is_span_start, -1)]
