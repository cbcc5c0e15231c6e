"""Tests for operators against Python reference results, on the default and skew-handling paths."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_last, desc

from tests.brute_force import brute_force_evaluation
from tests.support import create_df, index_by_key, get_physical_plan, collect_records
from tillbook.operators.classification import evaluate, count_outcomes_by_score
from tillbook.operators.joins import (
    join_aggregate,
    skew_safe_left_join,
    lookup,
    cross_join_aggregates,
)
from tillbook.operators.ordered import latest, with_row_numbers, with_running_sums
from tillbook.operators.quantiles import exact_quantiles


@pytest.fixture(params=["window", "sliced"])
def either_path(request):
    if request.param == "sliced":
        request.getfixturevalue("slice_hot_groups")
    return request.param


def get_executed_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


@pytest.mark.parametrize("group_by", [["team"], []])
def test_running_sums_match_brute_force(spark, either_path, group_by):
    rng = random.Random(1)
    teams = [None, None, None, "hot", "hot", "hot", "a", "b"]
    rows = [(n, rng.choice(teams), rng.choice([None, -3, 0, 2, 7])) for n in range(600)]
    rng.shuffle(rows)

    result_df = with_running_sums(
        create_df(spark, "id int, team string, units int", rows),
        group_by,
        [desc("id")],
        so_far="units",
    )

    assert ("_slice" in get_executed_plan(result_df)) == (either_path == "sliced")
    actual = index_by_key(result_df, "id")
    assert len(actual) == len(rows)
    for row_id, team, _ in rows:
        group = [
            (n, units or 0)
            for n, row_team, units in rows
            if row_team == team or not group_by
        ]
        assert actual[row_id]["so_far"] == sum(
            units for n, units in group if n >= row_id
        )
        assert actual[row_id]["total_so_far"] == sum(units for _, units in group)


def test_row_numbers_use_code_point_order_with_nulls_last(spark, either_path):
    names = ["B", "a", "b", "é", "￿", "😀", None]
    df = create_df(spark, "name string", [(name,) for name in reversed(names)])
    actual = index_by_key(
        with_row_numbers(df, [], [asc_nulls_last("name")], "place"), "place"
    )
    assert [actual[index + 1]["name"] for index in range(len(names))] == names


def test_running_sums_handle_empty_input(spark, either_path):
    assert (
        with_running_sums(create_df(spark, "id int", []), [], ["id"], n="1").count()
        == 0
    )


def test_exact_quantiles_match_numpy(spark, either_path):
    rng = random.Random(2)
    rows = [
        (
            rng.gauss(0, 1),
            rng.choice([0.1, 0.1, 0.1, 0.7, None]),
            5 if n == 0 else None,
            None,
        )
        for n in range(501)
    ]
    probabilities = [0, 0.05, 0.5, 0.75, 0.999, 1]
    columns = ["spread", "tied", "single", "empty"]
    schema = "spread double, tied double, single int, empty double"

    actual = exact_quantiles(create_df(spark, schema, rows), columns, probabilities)

    for index, column in enumerate(columns[:3]):
        values = [row[index] for row in rows if row[index] is not None]
        assert actual[column] == pytest.approx(
            np.quantile(values, probabilities), abs=1e-12
        )
    assert actual["tied"][2] == 0.1
    assert actual["empty"] == [None] * len(probabilities)


def test_quantiles_of_large_input_stay_exact_after_range_narrowing(spark):
    rng = np.random.default_rng(0)
    table = pa.table(
        {
            "spread": rng.lognormal(size=250_001),
            "tied": np.where(rng.random(250_001) < 0.6, 0.25, rng.random(250_001)),
            "sparse": pa.array(rng.random(250_001), mask=np.arange(250_001) >= 10),
        }
    )
    probabilities = [0.95, 0, 0.0005, 0.5, 0.5004, 0.123456, 1]
    actual = exact_quantiles(
        spark.createDataFrame(table), table.column_names, probabilities
    )
    for column in table.column_names:
        expected = np.quantile(table[column].drop_null().to_numpy(), probabilities)
        assert actual[column] == pytest.approx(expected, rel=1e-12)


def test_latest_returns_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tie"),
        ("a", 2, 2, None),
        (None, 1, 1, "only"),
    ]
    versions_df = create_df(spark, "key string, day int, number int, note string", rows)
    actual = index_by_key(
        latest(versions_df, ["key"], ["day", "number"], seen="count(*)"), "key"
    )
    assert actual["a"] == {"key": "a", "day": 2, "number": 2, "note": None, "seen": 3}
    assert actual[None]["note"] == "only"


def test_evaluation_matches_brute_force_threshold_search(spark, either_path):
    rng = random.Random(3)
    scores = [round(rng.random(), 1) for _ in range(200)]
    groups = {
        "informative": [(score, rng.random() < score**2) for score in scores],
        "never precise": [(score, rng.random() < 0.1) for score in scores],
        "no positives": [(0.2, False), (0.6, False)],
        "no negatives": [(0.2, True), (0.6, True)],
        "just precise": [(0.5, n < 11) for n in range(20)] + [(0.1, False)],
    }
    rows = [(name, *case) for name, cases in groups.items() for case in cases]
    scored_df = create_df(spark, "name string, score double, outcome boolean", rows)

    actual = index_by_key(
        evaluate(
            count_outcomes_by_score(scored_df, "score", "outcome", ["name"]), ["name"]
        ),
        "name",
    )

    for name, cases in groups.items():
        assert actual[name] == pytest.approx(
            {"name": name, **brute_force_evaluation(cases)}
        )
    assert actual["never precise"]["precision"] < 0.55
    assert (
        evaluate(
            count_outcomes_by_score(scored_df.limit(0), "score", "outcome")
        ).count()
        == 0
    )


def test_cross_join_aggregates_preserves_nulls(spark):
    left_df = spark.sql("SELECT 1 AS a, int(NULL) AS b")
    right_df = spark.sql("SELECT 'x' AS c")
    assert collect_records(cross_join_aggregates(left_df, right_df)) == [
        {"a": 1, "b": None, "c": "x"}
    ]


class TestHotJoinKeys:
    """With broadcast joins disabled and low skew thresholds, AQE must split the skewed partition."""

    ROWS = 60_000

    @pytest.fixture(autouse=True)
    def shuffled_joins(self, configure):
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "32",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            }
        )

    @pytest.fixture
    def skewed(self, spark):
        key_expr = "nullif(if(id % 3 = 0, 0, id % 997), 5)"
        return spark.range(self.ROWS, numPartitions=8).selectExpr(
            "id", f"{key_expr} AS key"
        )

    def test_lookup_splits_skewed_partition(self, spark, skewed):
        lookup_df = spark.range(997).selectExpr("id AS key", "string(id) AS name")
        assert "skew=true" in get_executed_plan(
            lookup(skewed, lookup_df, "key", "name")
        )

    def test_join_aggregate_splits_skewed_partition(self, skewed):
        counts_df = skewed.groupBy("key").count()
        assert "skew=true" not in get_executed_plan(
            skewed.join(counts_df, "key", "left")
        )
        joined_df = join_aggregate(skewed, counts_df, ["key"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert joined_df.count() == self.ROWS

    def test_left_join_splits_skewed_right_partition(self, spark, skewed):
        joined_df = skew_safe_left_join(
            spark.range(1000).selectExpr("id AS key"), skewed, "key"
        )
        assert "skew=true" in get_executed_plan(joined_df)
        assert {row.key for row in joined_df.filter("id IS NULL").collect()} == {
            5,
            997,
            998,
            999,
        }
