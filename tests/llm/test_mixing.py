"""Test source mixing against targets computed with exact fractions."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starwright.llm.mixing import cyclic_weights, mix_sources, repeat_documents
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    words_of,
)


def exact_targets(sizes: dict, weights: dict, max_epochs: int) -> dict:
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()),
            sum(weights[name] for name in remaining_sources),
        )
        capped_sources = {
            name
            for name in remaining_sources
            if weights[name] * budget_per_weight > max_epochs * sizes[name]
        }
        targets |= {
            name: min(weights[name] * budget_per_weight, max_epochs * sizes[name])
            for name in capped_sources or remaining_sources
        }
        remaining_sources -= targets.keys()
    return targets


def test_sources_meet_targets_using_full_epochs_first(spark, many_partitions, capsys):
    rng, rows = random.Random(11), list(EDGE_CASE_ROWS)
    for index, (source, count) in enumerate(
        {"Z": 4, "a": 600, "b": 90, "c": 70, "é": 200, None: 150}.items()
    ):
        rows += make_document_rows(
            (generate_text(rng, rng.randint(0, 40)) for _ in range(count)),
            source=source,
            first=1000 * index,
        )
    sizes = Counter(row[3] for row in rows for _ in words_of(row[1]))
    targets = exact_targets(
        sizes, {"Z": 5, "a": 2, "b": 1, "c": 5, "é": 2, None: 1}, max_epochs=3
    )
    assert (
        targets["Z"] == 3 * sizes["Z"]
        and targets["c"] == 3 * sizes["c"]
        and targets["a"] < sizes["a"]
    )

    df = documents(spark, rows)
    mixed_df = mix_sources(df, cyclic_weights(df, (5, 2, 1)))
    assert collect_sorted(mixed_df, "doc_id", "size", "key") == sort_rows(
        (row[0], len(words_of(row[1])), "mine") for row in rows
    )
    mixed_rows = mixed_df.collect()
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies - target // sizes[source] for row in source_rows} <= {0, 1}
    assert all(
        row.taken == row.copies * row.size and row.copies <= 3 for row in mixed_rows
    )
    expected = sort_rows(
        (row.doc_id, row.text) for row in mixed_rows for _ in range(row.copies)
    )
    assert collect_sorted(repeat_documents(mixed_df), "doc_id", "text") == expected

    rerun_df = mix_sources(
        documents(spark, rows[::-1]).repartition(5), cyclic_weights(df, (5, 2, 1))
    )
    assert collect_sorted(rerun_df) == collect_sorted(mixed_df)
    mixed_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_samples_documents_in_proportion_to_quality(spark):
    df = documents(
        spark,
        make_document_rows(["word"] * 6000)
        + make_document_rows(["unweighted"] * 10, source="b", first=6000),
    )
    quality = F.array(F.lit(1.0), F.lit(4.0), F.lit(None))[
        (F.col("doc_id") % 3).cast("int")
    ]
    weights_df = create_df(spark, "source string, weight double", ("a", 1.0))
    mixed_df = mix_sources(df, weights_df, budget_share=0.05, quality=quality)
    sample_counts = Counter(
        (source, doc_id % 3)
        for source, doc_id in collect_sorted(
            mixed_df.where("copies > 0"), "source", "doc_id"
        )
    )
    assert (
        sample_counts.keys() == {("a", 0), ("a", 1)}
        and 2.7 < sample_counts["a", 1] / sample_counts["a", 0] < 5
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS[:3], []], ids=["no words", "empty"])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    df = documents(spark, rows)
    assert collect_sorted(
        mix_sources(df, cyclic_weights(df, (5, 2, 1))), "target", "taken"
    ) == [(0, 0)] * len(rows)
