from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from costloom.errors import ConfigurationError
from costloom.llm.quality_rules import COUNT_COLUMNS, Rule, with_rule_results
from tests.llm.support import make_documents, sort_rows, make_edge_case_rows, prose


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_brute_force(spark):
    rng, alphabet = random.Random(1), [*"abA#é\U0001f600 ", *"    \n\n\t\r\v"]
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([5, 40, 300, 3000])))
        for _ in range(80)
    ]
    rows = [
        *enumerate([*texts, "a a a", "a a a a", "a bc d x ab c d", "na " * 20_000]),
        *make_edge_case_rows(),
    ]
    actual_df = with_rule_results(
        make_documents(spark, rows).withColumnRenamed("rank", "n_words")
    ).select("doc_id", *COUNT_COLUMNS)
    assert sort_rows(actual_df.collect()) == sort_rows(
        (doc_id, *brute_force(text or "")) for doc_id, text in rows
    )


def test_each_default_rule_flags_its_violation(spark):
    # Synthetic prose, modified so that each failing case violates exactly one rule.
    lines = [prose(seed, 10) for seed in range(10)]
    text = "\n".join(lines)
    cases = {
        (): text,
        ("too_short",): prose(1, 49),
        ("repetitive",): f"{prose(1, 30)} {prose(1, 30)}",
        ("odd_word_length",): f"{text} {'x' * 1000}",
        ("many_symbols",): text + "#" * 11,
        ("shouting",): f"{text} {'X' * 300}",
        ("few_stop_words",): " ".join(word for word in text.split() if len(word) > 4)
        + " "
        + prose(2, 200).replace(" ", "x "),
        ("duplicate_lines",): "\nMore\n".join(lines),
        ("bullet_list",): "\n".join(f" - {line}" for line in lines),
        ("cut_off_lines",): "... \n".join(lines),
    }
    rows = [*enumerate(cases.values()), (20, prose(1, 50)), (21, text + "#" * 10)]
    actual = with_rule_results(make_documents(spark, rows)).orderBy("doc_id").collect()
    assert [tuple(row.failed_rules) for row in actual] == [*cases, (), ()]
    assert [row.doc_id for row in actual if row.kept] == [0, 20, 21]


def test_rules_run_in_single_pass_without_python_udf_or_shuffle(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    valid_df = with_rule_results(docs, [Rule("long", "n_words", most=100)]).filter(
        "kept"
    )
    plan = valid_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("split(") == 1
    assert 0 < max(row.n_words for row in valid_df.collect()) <= 100


def test_empty_rules_empty_input_and_unknown_metric(spark):
    assert with_rule_results(make_documents(spark, [(1, None)]), []).first().kept
    assert with_rule_results(make_documents(spark, [])).collect() == []
    with pytest.raises(ConfigurationError):
        Rule("typo", "n_word", least=1)
