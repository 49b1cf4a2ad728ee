"""Detect exact and edited copies of benchmark items in training documents by seeding and alignment.

A first pass finds benchmark n-grams in the documents. These seeds join a passage to an item and
give their relative offset, and Smith-Waterman alignment then scores the item against that passage.
Every n-gram is used as a seed, because a common one may be all that remains of a widespread leak.
Coincidental overlaps are pruned before alignment using an upper bound on their score. Items with
identical words are deduplicated first, so each group is aligned only once per passage.

If the benchmark is small enough to broadcast, the first pass also applies that bound, and only
candidate documents are shuffled. Nothing that grows with the corpus is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.llm import arrays
from costloom.llm.alignment import (
    MATCH,
    compute_local_alignments,
    compute_score_upper_bounds,
)
from costloom.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    to_keyed_rows,
    sanitise_text,
    join_results,
)
from costloom.llm.hot_keys import explode_salts, with_salt, collect_salts, join_lookup
from costloom.llm.runtime import (
    Batches,
    map_batches,
    materialise,
    materialise_with_metrics,
)
from costloom.llm.words import ngram_hashes, letters_and_digits, word_hashes
from costloom.operators.joins import fits_broadcast, estimate_size_bytes

# Cap the bitmap filter at 2^28 bits (32 MB), regardless of the benchmark size.
_MAX_BITMAP_HASH_BITS = 28

# A document is matched against benchmark shards of about this many words, which bounds the row size.
_SHARE_WORDS = 1 << 20

_CELL_BATCH_SIZE = 1 << 16

# Passage length as a multiple of the item length: the seed may fall anywhere within one item length,
# and there is room for one item length of inserted words on either side.
_PASSAGE_LENGTH_FACTOR = 4

_ITEM_COLUMNS = ("item", "item_id", "n_items", "words")

# The flattened word hashes of several texts, and each text's offset into them.
_WordHashes = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MatchSettings:
    """Seed length and the alignment score thresholds for a match."""

    seed_words: int = 3
    # A match must score the equivalent of this fraction of the item's words, and at least ``least_words``
    # (all words of a shorter item). The required score is capped at ``enough_words`` matching words.
    least_share: float = 0.5
    least_words: int = 6
    enough_words: int = 13

    def __post_init__(self) -> None:
        if self.seed_words < 1 or not 0 < self.least_share <= 1:
            raise ConfigurationError(
                "Seeds need a word at least, and shares must lie between 0 and 1"
            )

    def least_score(self, item_length: int) -> float:
        return MATCH * min(
            self.enough_words,
            max(self.least_share * item_length, min(self.least_words, item_length)),
        )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """The ``words`` of all items, plus an inverted index from sorted ``grams`` to their ``item`` and ``offset``."""

    words: _WordHashes
    grams: np.ndarray
    item: np.ndarray
    offset: np.ndarray


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add a ``contaminated`` flag, the number of matched items (``n_items``), and the best match.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Words are lower-cased runs of letters and
    digits. The best match is described by its ``item_id``, its ``similarity`` (1 for a verbatim copy of
    the whole item), and its ``start_word`` and ``end_word``; these are null for a clean document.
    Ties in similarity are broken by the lowest item id.

    An item shorter than a seed only matches a document consisting of exactly those words. Null or empty
    items never match. Duplicate items count once, and items with a null id count like any other. Each
    row of ``docs`` is checked using its own text, even if its id is null or duplicated.
    """
    match = F.struct(
        (-F.col("similarity")).alias("distance"), "item_id", "start_word", "end_word"
    )
    per_item = (
        _find_matches(docs, benchmark, settings)
        .groupBy(*KEY_COLUMNS, "item", "n_items")
        .agg(F.min(match).alias("best"))
    )
    per_document = per_item.groupBy(KEY_COLUMNS).agg(
        F.sum("n_items").alias("n_items"), F.min("best").alias("best")
    )
    similarity = (-F.col("best.distance")).alias("similarity")
    results = per_document.select(
        *KEY_COLUMNS,
        "n_items",
        "best.item_id",
        similarity,
        "best.start_word",
        "best.end_word",
    )
    summary_cols = {
        "contaminated": F.isnotnull("n_items"),
        "n_items": F.zeroifnull("n_items"),
    }
    return join_results(docs, results).withColumns(summary_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that ``with_benchmark_matches`` would flag, leaving the rest unchanged."""
    return (
        to_keyed_rows(docs)
        .join(
            _find_matches(docs, benchmark, settings).select(KEY_COLUMNS),
            KEY_COLUMNS,
            "left_anti",
        )
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return every item-passage alignment that meets the score threshold."""
    items, metrics = materialise_with_metrics(
        _deduplicate_items(benchmark, settings),
        words=F.zeroifnull(F.sum(F.size("words"))),
        size=estimate_size_bytes(),
    )
    texts = docs.select(*key_columns(), sanitise_text())
    benchmark_index = (
        _broadcast_benchmark_index(items) if fits_broadcast(metrics["size"]) else None
    )
    seeded_docs = _find_seeds(
        texts,
        _broadcast_bitmap_filter(items, metrics["words"]),
        benchmark_index,
        settings,
    )
    candidate_docs = (
        texts if benchmark_index is None else seeded_docs.select(*KEY_COLUMNS, "text")
    )
    pairs = join_lookup(
        with_salt(_find_candidate_passages(seeded_docs, items), *KEY_COLUMNS),
        items.select(*_ITEM_COLUMNS),
        "item",
    )
    shard = F.pmod(F.xxhash64("item"), metrics["words"] // _SHARE_WORDS + 1)
    sharded_pairs = pairs.groupBy(*KEY_COLUMNS, shard).agg(
        F.collect_list(F.struct(*_ITEM_COLUMNS, "cells")).alias("pairs")
    )
    matches = map_batches(
        candidate_docs.join(sharded_pairs.select(*KEY_COLUMNS, "pairs"), KEY_COLUMNS),
        partial(_align_batches, settings=settings),
        "doc long, version long, item long, item_id long, n_items long, "
        "similarity double, start_word long, end_word long",
    )
    return materialise(matches)


def _deduplicate_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return one row per word sequence, with a surrogate key ``item``, the count ``n_items`` and the lowest ``item_id``."""
    items = map_batches(
        benchmark.select(
            F.col("item_id").cast("long").alias("item_id"), sanitise_text()
        ).distinct(),
        partial(_tokenize_item_batches, size=settings.seed_words),
        "item_id long, words array<long>, grams array<long>",
    )
    # Wrap the id in a struct so that min treats null as the lowest value instead of skipping it.
    min_id = F.min(F.struct("item_id"))["item_id"].alias("item_id")
    deduplicated = items.groupBy("words", "grams").agg(
        min_id, F.count("*").alias("n_items")
    )
    return deduplicated.withColumn("item", F.monotonically_increasing_id())


def _broadcast_bitmap_filter(items: DataFrame, words: int) -> Broadcast[np.ndarray]:
    """Broadcast a bitmap of all n-gram hash prefixes. The subsequent join removes false positives."""
    hash_bits = min(words.bit_length() + 13, _MAX_BITMAP_HASH_BITS)
    slots = items.select(F.explode("grams").alias("gram")).select(
        F.shiftrightunsigned("gram", 64 - hash_bits).alias("slot")
    )
    blocks = slots.groupBy(F.shiftright("slot", 6).alias("place"))
    blocks = blocks.agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << hash_bits - 6, "<i8")
    bitmap[blocks["place"].to_numpy()] = blocks["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _broadcast_benchmark_index(items: DataFrame) -> Broadcast[_BenchmarkIndex]:
    """Build and broadcast the benchmark index. The caller must check that ``items`` is small enough."""
    table = items.select("words", "grams").toArrow()
    grams, offsets = arrays.get_values_and_offsets(table["grams"].combine_chunks())
    order = np.argsort(grams)
    item = arrays.offsets_to_parent_indices(offsets)[order]
    index = _BenchmarkIndex(
        arrays.get_values_and_offsets(table["words"].combine_chunks()),
        grams[order],
        item,
        order - offsets[item],
    )
    return items.sparkSession.sparkContext.broadcast(index)


def _find_seeds(
    texts: DataFrame,
    sieve: Broadcast,
    screen: Broadcast | None,
    settings: MatchSettings,
) -> DataFrame:
    """Return the documents that contain seeds, with each seed's ``gram`` and ``position``.

    ``sieve`` is the bitmap filter. ``text`` is null unless the benchmark index ``screen`` is provided.
    """
    seeded_docs = map_batches(
        texts,
        partial(_prefilter_batches, sieve=sieve, screen=screen, settings=settings),
        "doc long, version long, text string, gram array<long>, position array<long>",
    )
    return materialise(seeded_docs)


def _find_candidate_passages(seeded_docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``cells`` (item-length windows) in which a match could start, per document and item."""
    hits = with_salt(
        seeded_docs.select(*KEY_COLUMNS, F.inline(F.arrays_zip("gram", "position"))),
        *KEY_COLUMNS,
        "position",
    )
    grams = items.select(
        "item",
        F.size("words").alias("item_words"),
        F.posexplode("grams").alias("offset", "gram"),
    )
    seeds = explode_salts(grams.join(hits.groupBy("gram").agg(collect_salts()), "gram"))
    cell = F.floor((F.col("position") - F.col("offset")) / F.col("item_words"))
    return (
        hits.join(seeds, ["gram", "salt"])
        .groupBy(*KEY_COLUMNS, "item")
        .agg(F.collect_set(cell).alias("cells"))
    )


def _tokenize_item_batches(batches: Batches, size: int) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "text"):
        words, word_offsets = word_hashes(batch["text"], letters_and_digits)
        grams, gram_offsets = ngram_hashes(words, word_offsets, size)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": arrays.list_column(words.view(np.int64), word_offsets),
                "grams": arrays.list_column(grams.view(np.int64), gram_offsets),
            }
        )


def _prefilter_batches(
    batches: Batches,
    sieve: Broadcast[np.ndarray],
    screen: Broadcast[_BenchmarkIndex] | None,
    settings: MatchSettings,
) -> Batches:
    bitmap = sieve.value
    hash_bits = (8 * len(bitmap)).bit_length() - 1
    for batch in arrays.rebatch_by_size(batches, "text"):
        words, word_offsets = word_hashes(batch["text"], letters_and_digits)
        grams, gram_offsets = ngram_hashes(words, word_offsets, settings.seed_words)
        slots = (grams >> 64 - hash_bits).view(np.int64)
        hits = np.flatnonzero(
            bitmap.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1
        )
        gram = grams[hits].view(np.int64)
        row = arrays.offsets_to_parent_indices(np.searchsorted(hits, gram_offsets))
        position = hits - gram_offsets[row]
        if screen is not None:
            is_candidate = _flag_candidate_hits(
                (words, word_offsets), row, gram, position, screen.value, settings
            )
            hits = hits[is_candidate]
            gram = gram[is_candidate]
            position = position[is_candidate]
        offsets = np.searchsorted(hits, gram_offsets)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in KEY_COLUMNS},
                "text": (
                    pa.nulls(len(batch), batch["text"].type)
                    if screen is None
                    else batch["text"]
                ),
                "gram": arrays.list_column(gram, offsets),
                "position": arrays.list_column(position, offsets),
            }
        ).filter(np.diff(offsets) > 0)


def _flag_candidate_hits(
    texts: _WordHashes,
    row: np.ndarray,
    gram: np.ndarray,
    position: np.ndarray,
    screen: _BenchmarkIndex,
    settings: MatchSettings,
) -> np.ndarray:
    """Flag a hit for each item and cell that may contain a match. Additional hits there are redundant seeds."""
    seed_starts = np.searchsorted(screen.grams, gram)
    seed_counts = np.searchsorted(screen.grams, gram, "right") - seed_starts
    _, item_offsets = screen.words
    is_candidate = np.zeros(len(gram), bool)
    for start, end in arrays.iter_slice_bounds(
        arrays.lengths_to_offsets(seed_counts), _CELL_BATCH_SIZE
    ):
        hit = np.repeat(np.arange(start, end), seed_counts[start:end])
        seed = arrays.concat_ranges(seed_starts[start:end], seed_counts[start:end])
        item = screen.item[seed]
        cell = (position[hit] - screen.offset[seed]) // (
            item_offsets[item + 1] - item_offsets[item]
        )
        is_first = (
            ~pd.DataFrame({"row": row[hit], "item": item, "cell": cell})
            .duplicated()
            .to_numpy()
        )
        hit = hit[is_first]
        item = item[is_first]
        cell = cell[is_first]
        for pair_idx, _, _ in _iter_candidate_matches(
            texts, screen.words, row[hit], item, cell, settings
        ):
            is_candidate[hit[pair_idx]] = True
    return is_candidate


def _iter_candidate_matches(
    texts: _WordHashes,
    items: _WordHashes,
    row: np.ndarray,
    item: np.ndarray,
    cell: np.ndarray,
    settings: MatchSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the item-passage pairs whose score upper bound meets the match threshold.

    Each pair is an ``item`` and a ``cell`` in the text at ``row``. Pairs are batched by item length
    and yielded as (pair indices, item words, passage words).
    """
    (words, word_offsets), (item_words, item_offsets) = texts, items
    lengths = item_offsets[item + 1] - item_offsets[item]
    for length in np.unique(lengths).tolist():
        group_idx = np.flatnonzero(lengths == length)
        width = _PASSAGE_LENGTH_FACTOR * length
        for pair_idx in np.array_split(
            group_idx,
            min(len(group_idx), len(group_idx) * width // _CELL_BATCH_SIZE + 1),
        ):
            text_start = word_offsets[row[pair_idx], None]
            text_end = word_offsets[row[pair_idx] + 1, None]
            word_idx = (
                text_start + (cell[pair_idx, None] - 1) * length + np.arange(width)
            )
            in_bounds = (word_idx >= text_start) & (word_idx < text_end)
            passages = np.where(
                in_bounds, words.view(np.int64).take(word_idx, mode="clip"), 0
            )
            queries = item_words[item_offsets[item[pair_idx], None] + np.arange(length)]
            is_candidate = compute_score_upper_bounds(
                queries, passages
            ) >= settings.least_score(length)
            if is_candidate.any():
                yield pair_idx[is_candidate], queries[is_candidate], passages[
                    is_candidate
                ]


def _align_batches(batches: Batches, settings: MatchSettings) -> Batches:
    for batch in arrays.rebatch_by_size(batches, "text", 4 * arrays.SLICE_BYTES):
        texts = word_hashes(batch["text"], letters_and_digits)
        item, item_id, n_items, word_lists, cell_lists = (
            batch["pairs"].flatten().flatten()
        )
        item_words, item_offsets = arrays.get_values_and_offsets(word_lists)
        cells, cell_offsets = arrays.get_values_and_offsets(cell_lists)
        item_idx = arrays.offsets_to_parent_indices(cell_offsets)
        row = arrays.offsets_to_parent_indices(batch["pairs"].offsets.to_numpy())[
            item_idx
        ]
        lengths = np.diff(item_offsets)[item_idx]
        passage_starts = (cells - 1) * lengths
        score, start, end = np.zeros((3, len(row)), np.int64)
        is_match = np.zeros(len(row), bool)
        for pair_idx, queries, passages in _iter_candidate_matches(
            texts, (item_words, item_offsets), row, item_idx, cells, settings
        ):
            score[pair_idx], start[pair_idx], end[pair_idx] = compute_local_alignments(
                queries, passages
            )
            is_match[pair_idx] = score[pair_idx] >= settings.least_score(
                queries.shape[1]
            )
        columns = {
            **{name: batch[name].take(row) for name in KEY_COLUMNS},
            "item": item.take(item_idx),
            "item_id": item_id.take(item_idx),
            "n_items": n_items.take(item_idx),
            "similarity": score / (MATCH * lengths),
            "start_word": passage_starts + start,
            "end_word": passage_starts + end,
        }
        yield pa.record_batch(columns).filter(is_match)
