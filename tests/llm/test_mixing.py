import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.support import create_df, index_by_key, collect_records
from tillbook.llm import mixing
from tillbook.llm.jobs import source_mix_report

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    """With a 600-word budget, B hits its cap immediately and b only after redistribution."""
    sizes = {"B": 10, "a": 200, "b": 90, None: 100}
    rows = [
        (n, "w\x0b" * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    plan = index_by_key(
        mixing.build_mix_plan(create_df(spark, SCHEMA, rows), (3, 1, 2), 1.5, 2),
        "source",
    )
    assert {source: row["source_size"] for source, row in plan.items()} == sizes
    targets = {source: row["target"] for source, row in plan.items()}
    assert targets == pytest.approx({"B": 20, "a": 200, "b": 180, None: 200})
    assert [plan[source]["copies"] for source in sizes] == [2, 1, 2, 2]


@pytest.mark.parametrize("broadcast_bytes", [mixing.MAX_BROADCAST_BYTES, 0])
def test_copy_counts_use_stochastic_rounding_of_sampling_rate(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    sources = ["web"] * 4000 + ["books"] * 1000 + ["unlisted"] * 1000
    input_df = create_df(
        spark, SCHEMA, [(n, "one two", source) for n, source in enumerate(sources)]
    )
    mixed = index_by_key(
        mixing.mix_sources(input_df, {"web": 1, "books": 3}, budget=0.5),
        "doc_id",
        "copy",
    )
    copies = Counter(doc_id for doc_id, _ in mixed)
    assert {copies[n] for n in range(4000)} == {0, 1}
    assert {copies[n] for n in range(4000, 5000)} == {2, 3}
    source_counts = Counter(row["source"] for row in mixed.values())
    assert source_counts == pytest.approx({"web": 750, "books": 2250}, abs=75)


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "w " * 100_000, "a"),
        (None, "w", "a"),
    ]
    df = create_df(spark, SCHEMA, [*rows, rows[2]])
    df = df.withColumns(
        {name: lit("extra") for name in ("rate", "size", "copy", "row")}
    )
    mixed = collect_records(mixing.mix_sources(df, (1,), budget=2).drop("text"))
    assert Counter(row["doc_id"] for row in mixed) == {1: 2, 3: 4, None: 2}
    assert {(row["rate"], row["size"], row["row"]) for row in mixed} == {("extra",) * 3}
    assert {row["copy"] for row in mixed} == {0, 1}


def test_report_is_deterministic_and_within_tolerance_of_targets(spark, small_data):
    report = index_by_key(source_mix_report(spark, small_data), "doc_id")
    assert report == index_by_key(source_mix_report(spark, small_data), "doc_id")
    targets = {row["source"]: row["target"] for row in report.values()}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in report.values())
    )
    for source, target in targets.items():
        source_rows = [row for row in report.values() if row["source"] == source]
        max_std = math.hypot(*(row["size"] for row in source_rows)) / 2
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 4 * max_std
        assert all(row["taken"] <= 2 * row["size"] for row in source_rows)


def test_more_draws_reduce_error_for_small_sources_without_bias(spark):
    """Each of the 50 sources has documents of 1 to 40 words and a target of half its 820 words."""
    df = create_df(
        spark, SCHEMA, [(n, "w " * (1 + n // 50), f"s{n % 50}") for n in range(2000)]
    )
    input_df = df.withColumns({name: lit("extra") for name in ("draw", "misses")})
    errors = {}
    for draws in (1, 32):
        plan = collect_records(
            mixing.build_mix_plan(input_df, (1,), budget=0.5, draws=draws)
        )
        sampled_words = Counter()
        for row in plan:
            sampled_words[row["source"]] += row["size"] * row["copies"]
        errors[draws] = {
            source: abs(words / 410 - 1) for source, words in sampled_words.items()
        }
        for is_long in (False, True):
            copies = sum(row["copies"] for row in plan if (row["size"] > 20) == is_long)
            assert copies == pytest.approx(500, abs=60)
    assert all(errors[32][source] <= error for source, error in errors[1].items())
    assert max(errors[32].values()) < 0.05 < 0.2 < max(errors[1].values())
