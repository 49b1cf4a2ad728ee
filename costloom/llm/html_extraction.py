"""Extract the main text of web pages by labelling their leaf blocks with a conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm import arrays
from costloom.llm.crf import LinearChainCRF, fit_crf, viterbi
from costloom.llm.documents import deterministic_sample, sanitise_text
from costloom.llm.html_blocks import (
    FEATURES,
    BOILERPLATE_MASK,
    ROLE_FEATURES,
    TAG_FEATURES,
    Block,
    feature_mask,
    leaf_blocks,
)
from costloom.llm.runtime import Batches, batch_column, map_batches

TRAINING_PAGES = 400

# Initial weights, as log-odds of being content. They matter most for markup absent from the training data.
_PRIOR_WEIGHTS = {
    "in_article": 5,
    "in_main": 4,
    "in_named_content": 4,
    "outside_content": -14,
    "in_furniture": -28,
    "in_named_furniture": -28,
    "in_form": -28,
    "in_article_header": -28,
    "in_paragraph": 1,
    "in_heading": 1,
    "always": 2,
    "up_to_3_words": -1,
    "up_to_50_words": 1,
    "over_50_words": 2,
    "mostly_links": -7,
    "ends_sentence": 1,
    "has_copyright": -5,
    "repeats_page_title": 4,
    "outside_densest": -9,
}
PRIOR_MODEL = LinearChainCRF(
    np.array([_PRIOR_WEIGHTS.get(name, 0) for name in FEATURES], float), np.eye(2)
)

_REGULARISATION_STRENGTH = 0.003

# Training pages are split into chains of at most this many blocks.
_BLOCKS_PER_CHAIN = 32

# Train on each page three times: with all features, without role features, and with text features
# only. This helps the model generalise to pages with less semantic markup.
_FEATURE_DROPOUT_MASKS = (
    0,
    feature_mask(*ROLE_FEATURES),
    feature_mask(*ROLE_FEATURES, *TAG_FEATURES),
)


def fit_extractor(
    pages: DataFrame, main_text: str | None = None, training_pages: int = TRAINING_PAGES
) -> LinearChainCRF:
    """Train a CRF on at most ``training_pages`` pages, sampled by a hash of their ``html``.

    ``main_text`` names a column of ground-truth text, one block per line; pages where it is null are
    skipped. If omitted, labels are inferred from pages with an ``article`` or ``main`` element, whose
    non-boilerplate blocks count as content. Pages are parsed and labelled on the executors, and only
    block features and labels are collected. Returns ``PRIOR_MODEL`` if no page is labelled.
    """
    ground_truth = (
        F.lit(None).cast("string") if main_text is None else sanitise_text(main_text)
    )
    eligible = pages if main_text is None else pages.filter(F.isnotnull(main_text))
    sample = deterministic_sample(
        eligible.select(sanitise_text("html"), ground_truth.alias("truth")),
        training_pages,
        "html",
        "truth",
    )
    labelled = (
        map_batches(
            sample, _label_batches, "features array<long>, labels array<boolean>"
        )
        .toArrow()
        .to_pydict()
    )
    chains = [
        [(features & ~dropout_mask, label) for features, label in chain]
        for page in sorted(zip(labelled["features"], labelled["labels"]))
        for chain in batched(zip(*page), _BLOCKS_PER_CHAIN)
        for dropout_mask in _FEATURE_DROPOUT_MASKS
    ]
    masks, labels = np.zeros((2, _BLOCKS_PER_CHAIN, len(chains)), np.int64)
    for index, chain in enumerate(chains):
        masks[: len(chain), index], labels[: len(chain), index] = zip(*chain)
    unique_masks, mask_ids = np.unique(masks, return_inverse=True)
    return fit_crf(
        np.where(masks > 0, mask_ids, -1),
        _build_feature_matrix(unique_masks),
        labels,
        PRIOR_MODEL,
        _REGULARISATION_STRENGTH,
    )


def with_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks that the model labels as content, joined by newlines.

    The text is empty if the HTML is null, empty or has no content blocks. Each row is parsed in full,
    independently of other rows and columns, and no shuffle is required.
    """
    text = batch_column(
        pages.sparkSession,
        partial(_extract_batches, model=model),
        "string",
        sanitise_text("html"),
    )
    return pages.withColumn("text", text)


def _build_feature_matrix(masks: np.ndarray) -> np.ndarray:
    return (masks[:, None] >> np.arange(len(FEATURES)) & 1).astype(float)


def _label_blocks(blocks: list[Block], ground_truth: str | None) -> list[bool] | None:
    if ground_truth is not None:
        lines = {" ".join(line.split()) for line in ground_truth.split("\n")}
        return [block.text in lines for block in blocks]
    content_mask = feature_mask("in_article", "in_main")
    exclude_mask = BOILERPLATE_MASK | feature_mask("outside_content")
    labels = [
        bool(block.features & content_mask) and not block.features & exclude_mask
        for block in blocks
    ]
    return labels if any(labels) else None


def _label_batches(batches: Batches) -> Batches:
    schema = pa.schema(
        {"features": pa.list_(pa.int64()), "labels": pa.list_(pa.bool_())}
    )
    for batch in arrays.rebatch_by_size(batches, "html"):
        rows = [
            {"features": [block.features for block in blocks], "labels": labels}
            for blocks, ground_truth in zip(
                map(leaf_blocks, batch["html"].to_pylist()), batch["truth"].to_pylist()
            )
            if (labels := _label_blocks(blocks, ground_truth))
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_main_texts(
    pages: list[list[Block]], model: LinearChainCRF
) -> Iterator[str]:
    masks = np.array([block.features for blocks in pages for block in blocks], np.int64)
    emission_scores = (
        (_build_feature_matrix(masks) * model.weights).sum(axis=1).tolist()
    )
    for blocks, (start, end) in zip(
        pages, pairwise(arrays.lengths_to_offsets([len(blocks) for blocks in pages]))
    ):
        labels = viterbi(emission_scores[start:end], model.transitions)
        yield "\n".join(
            block.text for block, is_content in zip(blocks, labels) if is_content
        )


def _extract_batches(batches: Batches, model: LinearChainCRF) -> Iterator[pa.Array]:
    for batch in arrays.rebatch_by_size(batches, "html"):
        yield pa.array(
            _extract_main_texts(
                [leaf_blocks(page) for page in batch["html"].to_pylist()], model
            ),
            pa.string(),
        )
