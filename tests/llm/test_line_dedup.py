from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from costloom.llm.line_dedup import (
    find_duplicate_units,
    normalise_unit,
    remove_repeated_units,
)
from tests.llm.support import make_documents, sort_rows, make_edge_case_rows, prose


def split_lines_and_sentences(text):
    """Yield ``(start, end, is_whole_line, content)`` for each non-blank line and the sentences within it."""
    for line in re.finditer(rb"[^\n]*\n?", text):
        sentences = re.sub(
            rb"[.!?]\s++(?=[^.!?]{20})", rb"\g<0>\0", line[0].rstrip(b"\n")
        ).split(b"\0")
        start = line.start()
        if line[0].strip():
            yield start, line.end(), True, normalise_unit(line[0]) or line[0].strip()
        for sentence in sentences if len(sentences) > 1 else []:
            yield start, start + len(sentence), False, normalise_unit(
                sentence
            ) or sentence.strip()
            start += len(sentence)


def brute_force(rows):
    """Yield the expected deduplicated ``(doc_id, text)`` rows, scanning in id order. Ids must be unique."""
    texts = {doc_id: (text or "").encode() for doc_id, text in sorted(rows)}
    doc_ids_by_unit = defaultdict(set)
    duplicates = defaultdict(list)
    for doc_id, text in texts.items():
        for start, end, is_whole_line, content in split_lines_and_sentences(text):
            doc_ids = doc_ids_by_unit[content, is_whole_line or len(content) >= 20]
            if doc_ids:
                duplicates[doc_id].append((start, end, is_whole_line, content, doc_ids))
            doc_ids.add(doc_id)

    for doc_id, text in texts.items():
        removed_offsets, sentence_offsets = set(), set()
        for start, end, is_whole_line, content, doc_ids in duplicates[doc_id]:
            is_adjacent = (
                not text[min(end, other_end) : max(start, other_start)].strip()
                for other_start, other_end, *_ in duplicates[doc_id]
            )
            if len(content) >= 20 or len(doc_ids) >= 3 or sum(is_adjacent) > 1:
                (removed_offsets if is_whole_line else sentence_offsets).update(
                    range(start, end)
                )
        for is_duplicate, run in groupby(
            range(len(text)), sentence_offsets.__contains__
        ):
            if is_duplicate and len(run := list(run)) >= 50:
                removed_offsets.update(run)
        yield doc_id, bytes(
            byte for offset, byte in enumerate(text) if offset not in removed_offsets
        ).decode()


@pytest.mark.usefixtures("scattered")
def test_keeps_only_first_occurrence_even_when_line_is_in_every_document(spark):
    rng = random.Random(1)
    line_pool = [prose(seed, seed % 9) for seed in range(60)]
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    *rng.choices(line_pool, k=4),
                    prose(99, 8),
                    *rng.choices(line_pool, k=2),
                ]
            ),
        )
        for doc_id in range(80)
    ]
    deduped_df = remove_repeated_units(make_documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert sort_rows(deduped_df.collect()) == sort_rows(brute_force(rows))


def test_removes_normalised_duplicates_and_reports_original_offsets(spark):
    line = "All rights are reserved, finally."
    variant = " ＡＬＬ rights\tare reserved ﬁnally\r"
    rows = [(2, f"é\n{variant}\nYes.\n{line}"), (1, f"Yes.\n{line}\n"), (None, line)]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_units(make_documents(spark, rows)).collect()
    }
    assert [results_by_id[doc_id].text for doc_id in (1, 2, None)] == [
        rows[1][1],
        "é\n",
        "",
    ]
    removed = [
        rows[0][1].encode()[start:end].decode()
        for start, end in results_by_id[2].removed_spans
    ]
    assert removed == [f"{variant}\nYes.\n{line}"]
    assert (
        sort_rows(
            find_duplicate_units(make_documents(spark, rows))
            .select("first_doc_id", "first_start")
            .collect()
        )
        == [(1, 0)] + [(1, 5)] * 3
    )


def test_removes_short_lines_with_high_document_frequency(spark):
    lines = ["All rights reserved."] * 66 + ["Menu"] * 3 + ["* * *"] * 3 + ["---"]
    rows = [
        (n, f"{prose(n, 9)}\n{line}\n{prose(100 + n, 9)}")
        for n, line in enumerate(lines)
    ]
    expected = [
        (n, text if n == lines.index(lines[n]) else text.replace(f"{lines[n]}\n", ""))
        for n, text in rows
    ]
    deduped_df = remove_repeated_units(make_documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert sort_rows(deduped_df.collect()) == sort_rows(expected)


@pytest.mark.usefixtures("scattered")
def test_removes_consecutive_short_duplicates_but_keeps_isolated_matches(spark):
    poem = "".join(f"verse {n} ends\n" + "\n" * (n % 3) for n in range(20))
    passage = f"{prose(1, 12)}.\nIndeed.\nSo. {prose(2, 12)}. "
    rows = [
        (1, f"{poem}Yes.\n{prose(3, 9)}. {passage}{prose(4, 9)}"),
        (2, f"Top\n{poem}Bottom"),
        (3, f"{prose(5, 9)}. {passage}{prose(6, 9)}"),
        *[(4, "Well?\nYes.\nSo.")] * 3,
    ]
    deduped_df = remove_repeated_units(make_documents(spark, rows)).select(
        "doc_id", "text"
    )
    blank_lines = "\n" * poem.splitlines().count("")
    shortened_rows = [
        (2, f"Top\n{blank_lines}Bottom"),
        (3, f"{prose(5, 9)}. \n{prose(6, 9)}"),
    ]
    assert sort_rows(deduped_df.collect()) == [rows[0], *shortened_rows, *rows[3:]]


def test_removes_inline_passage_from_first_full_sentence_but_keeps_short_phrase(spark):
    first = f"{prose(1, 8)}. "
    rest = f"{prose(2, 7)}! So. {prose(3, 7)}? "
    phrase = "Thank you for reading this. "
    rows = [
        (
            n,
            f"{prose(10 + n, 5)} {first}{rest}{prose(20 + n, 9)}. {phrase}{prose(30 + n, 9)}\nEnd",
        )
        for n in range(2)
    ]
    deduped_df = remove_repeated_units(make_documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert sort_rows(deduped_df.collect()) == [
        rows[0],
        (1, rows[1][1].replace(rest, "")),
    ]
    lines_only_df = remove_repeated_units(
        make_documents(spark, rows), passage_bytes=None
    )
    assert sort_rows(lines_only_df.select("doc_id", "text").collect()) == rows


def test_keeps_duplicate_paragraph_in_best_ranked_document(spark):
    paragraph = f"{prose(1, 6)}\n{prose(2, 6)}"
    rows = [
        (1, f"{paragraph}\n \n\n{prose(1, 6)}"),
        (2, f"Title\n\n{paragraph}"),
        (3, paragraph),
    ]
    rank = F.when(F.col("doc_id") > 1, 5)
    deduped_df = remove_repeated_units(
        make_documents(spark, rows), "paragraph", rank=rank
    ).select("doc_id", "text")
    assert sort_rows(deduped_df.collect()) == [(1, prose(1, 6)), rows[1], (3, "")]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_duplicate_lines_are_unchanged(spark, rows):
    docs_df = make_documents(spark, rows)
    deduped_df = (
        remove_repeated_units(docs_df)
        .filter("size(removed_spans) = 0")
        .drop("removed_spans")
    )
    assert sort_rows(deduped_df.collect()) == sort_rows(docs_df.collect())
