"""End-to-end pipeline tests on a corpus with an injected test case for each stage."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from starwright.sources.snapshot import materialize
from tests.building import create_df
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
JUNK, COPY, NEAR_COPY, FIRST_QUOTE, SECOND_QUOTE, BARE_QUOTE = range(500, 506)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)
    clean_rows = make_document_rows(generate_text(rng, 150) + "\n" for _ in range(150))
    clean_rows += make_document_rows(
        (generate_text(rng, 150) for _ in range(150)), source="b", first=150
    )
    passage = generate_text(rng, 60)
    unique_text = generate_text(rng, 100)
    # The first of these texts is deliberately corrupted.
    injected_texts = [
        unique_text.replace(" ", "## "),
        clean_rows[0][1],
        clean_rows[1][1].upper(),
        f"{unique_text} {passage}",
    ]
    injected_texts += [f"{passage} {generate_text(rng, 100)}", passage]
    create_df(
        spark, LABELS_SCHEMA, *((row[0], 1, 0) for row in clean_rows[::2])
    ).write.parquet(str(tmp_path / "labels.parquet"))

    results = [
        documents(
            spark,
            clean_rows
            + make_document_rows(injected_texts, first=JUNK)
            + [clean_rows[2]]
            + EDGE_CASE_ROWS[:3],
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path)), None))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert set(collect_sorted(results[-2], *CONFLICTING_COLUMNS)) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }

    raw, filtered, deduped, substring_deduped, mixed = (
        Counter(row[0] for row in collect_sorted(result, "doc_id"))
        for result in results[:-1]
    )
    assert sorted(raw - filtered) == [JUNK, 9001, 9002, 9003]
    assert sorted(filtered - deduped) == [2, COPY, NEAR_COPY] and sorted(
        deduped - substring_deduped
    ) == [BARE_QUOTE]
    texts = {
        doc_id: (text, n_chars)
        for doc_id, text, n_chars in collect_sorted(
            results[3], "doc_id", "text", "n_chars"
        )
    }
    assert texts[FIRST_QUOTE] == (f"{unique_text} ", len(unique_text) + 1) and all(
        texts[row[0]][0] == row[1] for row in clean_rows
    )
    assert (
        min(mixed[doc_id] for doc_id in range(150))
        == max(mixed[doc_id] for doc_id in range(150, 300))
        == 1
    )
    assert max(mixed.values()) == 2 and len(mixed) < len(substring_deduped)
    assert (
        Counter(
            row[0] for row in collect_sorted(results[-1].filter("piece = 0"), "doc_id")
        )
        == mixed
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).select(*COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")], spark)
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert (
        sequences_df.columns == ["sequence_id", "ids", "doc_ids", "offsets"]
        and sequences_df.isEmpty()
    )
