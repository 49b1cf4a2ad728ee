"""Deduplicate lines or paragraphs (units) across a corpus, keeping the first occurrence of each.

Whole-line matching misses passages pasted into the middle of a line. To catch these, each unit's
sentences are also hashed and grouped, and long runs of duplicate sentences are removed.
"""

from __future__ import annotations

import hashlib
import re
import string
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.errors import ConfigurationError
from costloom.llm.arrays import rebatch_by_size
from costloom.llm.documents import KEY_COLUMNS, key_columns, join_results
from costloom.llm.hot_keys import with_salt, with_group_totals
from costloom.llm.runtime import Batches, map_batches, materialise
from costloom.llm.spans import merge_spans, empty_spans, remove_spans

# Unit delimiters: a newline for lines, one or more blank lines for paragraphs.
_SEPARATORS = {
    "line": re.compile(rb"\n|\Z"),
    "paragraph": re.compile(rb"\n(?:[ \t\r]*\n)+|\Z"),
}

# A sentence shorter than 20 bytes is merged into the previous one.
_SENTENCE_END = re.compile(rb"[.!?]\s++(?=[^.!?]{20})")

_WHITE_SPACE = re.compile(rb"\s*")

_PUNCTUATION = string.punctuation.encode()


def find_duplicate_units(
    docs: DataFrame,
    unit: str = "line",
    least_bytes: int = 20,
    sentences: bool = True,
    rank: Column | None = None,
    least_documents: int = 3,
) -> DataFrame:
    """Find lines or paragraphs that duplicate an earlier one, including their sentences if ``sentences`` is set.

    Units are compared after NFKC normalisation, case folding, removing ASCII punctuation and collapsing
    whitespace. Punctuation-only units are compared verbatim, and blank units are ignored.

    Units shorter than ``least_bytes`` after normalisation may match by chance. They are reported only if
    they appear in at least ``least_documents`` documents, or if only whitespace separates them from another
    duplicate. Set ``least_documents=1`` to report them all. Short sentences only match other sentences.

    The first occurrence has the lowest numeric ``rank`` (nulls last), then the lowest ``doc_id`` (nulls last),
    then the lowest offset; a hash of the text breaks ties between texts that share an id.

    Returns the document's ``KEY_COLUMNS``, ``start`` and ``end`` (UTF-8 byte offsets into its text), ``is_whole``
    (false for a sentence within a unit), and the ``first_doc_id`` and ``first_start`` of the first occurrence.
    """
    if unit not in _SEPARATORS:
        raise ConfigurationError(f"The unit must be one of: {', '.join(_SEPARATORS)}")
    ranked = docs.select(
        F.coalesce(
            (F.lit(0) if rank is None else rank).cast("double"), F.lit(float("inf"))
        ).alias("rank"),
        F.isnull("doc_id").alias("unnamed"),
        *key_columns(),
        F.col("text").cast("binary").alias("text"),
    )
    units = map_batches(
        ranked,
        partial(
            _hash_unit_batches,
            separator=_SEPARATORS[unit],
            least_bytes=least_bytes,
            sentences=sentences,
        ),
        "rank double, unnamed boolean, doc long, version long, "
        "start long, end long, gap long, is_whole boolean, is_short boolean, digest binary",
    )
    # Most digests are unique, so filter by count first: counting is a narrow hash aggregate, ranking a wide sort.
    repeated = with_group_totals(
        with_salt(materialise(units), *KEY_COLUMNS, "start"),
        "digest",
        having=F.col("occurrences") > 1,
        occurrences=F.count("*"),
    )
    sort_key = F.struct("rank", "unnamed", *KEY_COLUMNS, "start")
    doc_frequency = F.count_distinct(F.when(F.col("is_short"), F.struct(*KEY_COLUMNS)))
    with_stats = with_group_totals(
        with_salt(materialise(repeated), *KEY_COLUMNS, "start"),
        "digest",
        having=F.lit(True),
        first=F.min(sort_key),
        holders=doc_frequency,
    )
    first_doc_id = F.when(~F.col("first.unnamed"), F.col("first.doc")).alias(
        "first_doc_id"
    )
    # Deduplicate first so that copies of the same row do not count as adjacent units.
    duplicates = (
        with_stats.filter(sort_key != F.col("first"))
        .drop("digest", "rank")
        .distinct()
        .withColumn("in_run", _has_adjacent_unit())
    )
    duplicates = duplicates.filter(
        ~F.col("is_short") | (F.col("holders") >= least_documents) | F.col("in_run")
    )
    return duplicates.select(
        *KEY_COLUMNS,
        "start",
        "end",
        "is_whole",
        first_doc_id,
        F.col("first.start").alias("first_start"),
    )


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    least_bytes: int = 20,
    passage_bytes: int | None = 50,
    rank: Column | None = None,
    least_documents: int = 3,
) -> DataFrame:
    """Remove ``find_duplicate_units`` matches from ``text`` and record their original offsets in ``removed_spans``.

    Lines and paragraphs are removed with their trailing line breaks. Runs of duplicate sentences are
    removed if they span at least ``passage_bytes``; pass ``None`` to remove whole units only. Rows with
    the same id and text count as one document and get the same result. Null text stays null.
    """
    span = F.struct("start", "end")
    is_whole = F.col("is_whole")
    sentence_runs = merge_spans(F.collect_set(F.when(~is_whole, span)))
    passages = F.filter(
        sentence_runs, lambda run: run["end"] - run["start"] >= F.lit(passage_bytes)
    )
    spans = merge_spans(F.concat(F.collect_set(F.when(is_whole, span)), passages))
    duplicates = find_duplicate_units(
        docs, unit, least_bytes, passage_bytes is not None, rank, least_documents
    )
    docs_with_spans = join_results(
        docs,
        materialise(duplicates.groupBy(KEY_COLUMNS).agg(spans.alias("removed_spans"))),
    )
    deduped_text = remove_spans(F.col("text"), F.col("removed_spans"))
    return docs_with_spans.withColumns(
        {
            "text": deduped_text,
            "removed_spans": F.coalesce("removed_spans", empty_spans()),
        }
    )


def normalise_unit(unit: bytes) -> bytes:
    if not unit.isascii():
        unit = (
            unicodedata.normalize("NFKC", unit.decode(errors="replace"))
            .casefold()
            .encode()
        )
    return b" ".join(unit.lower().translate(None, _PUNCTUATION).split())


def _has_adjacent_unit() -> Column:
    """Check whether a unit, plus its trailing whitespace ``gap``, adjoins or overlaps another in the same document."""
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    padded_end = F.col("end") + F.col("gap")
    adjoins_previous = F.max(padded_end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= F.col("start")
    return adjoins_previous | (F.lead("start").over(doc_window) <= padded_end)


def _iter_unit_spans(
    text: bytes, separator: re.Pattern[bytes], sentences: bool
) -> Iterator[tuple[int, int, bool]]:
    start = 0
    for delimiter in separator.finditer(text):
        yield start, delimiter.end(), True
        if sentences and (
            boundaries := [
                match.end()
                for match in _SENTENCE_END.finditer(text, start, delimiter.start())
            ]
        ):
            for sentence_start, sentence_end in pairwise(
                [start, *boundaries, delimiter.start()]
            ):
                yield sentence_start, sentence_end, False
        start = delimiter.end()


def _hash_units(
    text: bytes, separator: re.Pattern[bytes], least_bytes: int, sentences: bool
) -> Iterator[tuple]:
    for start, end, is_whole in _iter_unit_spans(text, separator, sentences):
        if content := normalise_unit(text[start:end]) or text[start:end].strip():
            is_short = len(content) < least_bytes
            hash_domain = b"sentence" if is_short and not is_whole else b""
            digest = hashlib.blake2b(
                content, digest_size=16, person=hash_domain
            ).digest()
            yield start, end, _WHITE_SPACE.match(
                text, end
            ).end() - end, is_whole, is_short, digest


def _hash_unit_batches(
    batches: Batches, separator: re.Pattern[bytes], least_bytes: int, sentences: bool
) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        units = [
            (row_idx, *unit)
            for row_idx, text in enumerate(batch["text"].fill_null(b"").to_pylist())
            for unit in _hash_units(text, separator, least_bytes, sentences)
        ]
        if units:
            row_indices, *columns = map(pa.array, zip(*units))
            doc_columns = {
                name: batch[name].take(row_indices)
                for name in ("rank", "unnamed", *KEY_COLUMNS)
            }
            names = "start", "end", "gap", "is_whole", "is_short", "digest"
            yield pa.record_batch({**doc_columns, **dict(zip(names, columns))})
