"""Test the generic operators against hand-computed results or brute-force implementations."""

import logging
import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, crc32, spark_partition_id, when

from tests.support import get_executed_plan, to_sorted_tuples
from tramita.operators import joins, shaping, similarity
from tramita.operators.components import connected_components
from tramita.operators.lookup import LookupRule, apply_rules
from tramita.operators.quantiles import exact_median
from tramita.operators.similarity import find_fuzzy_matches, find_fuzzy_pairs
from tramita.operators.timelines import merge_sessions, join_nearest_facts
from tramita.sources.scratch import materialize


class TestShaping:
    def test_headers_are_normalized_and_collisions_raise(self, spark):
        df = spark.createDataFrame([(1, 2)], ["Ap. Paterno", "RUT-DV"])
        assert shaping.normalize_columns(df).columns == ["ap_paterno", "rut_dv"]
        with pytest.raises(ValueError, match="same name: rut"):
            shaping.normalize_columns(df.toDF("R.U.T.", "Rut"))

    def test_missing_columns_are_skipped_unless_required(self, spark):
        df = spark.createDataFrame([(1, 2)], ["a", "b"])
        assert shaping.select_existing_columns(df, ["b", "x", "a"]).columns == [
            "b",
            "a",
        ]
        with pytest.raises(ValueError, match="roster lacks required columns: x, y"):
            shaping.require_columns(df, ["a", "x", "y"], "roster")

    def test_nan_becomes_null_only_in_numeric_columns(self, spark):
        df = spark.createDataFrame(
            [(float("nan"), "NaN"), (1.5, "a")], "x double, y string"
        )
        assert to_sorted_tuples(shaping.nan_to_null(df)) == [(None, "NaN"), (1.5, "a")]

    def test_computed_column_is_not_inlined_into_downstream_filters(self, spark):
        df = shaping.with_computed_columns(
            spark.range(9), digest=crc32(col("id").cast("string"))
        )
        assert (
            get_executed_plan(df.filter("digest % 2 = 0 AND digest > 7")).count("crc32")
            == 1
        )


class TestLookup:
    @pytest.fixture
    def run(self, spark):
        labels = [
            ("place", "Ñu", "Sur"),
            ("place", "Nu ", "Norte"),
            ("zone", "Norte", "N"),
        ]
        labels_df = spark.createDataFrame(
            labels, "dictionary string, code string, label string"
        )
        df = spark.createDataFrame([("Ñu",), ("nu",), (None,)], "place string")
        return lambda *rules: to_sorted_tuples(apply_rules(df, labels_df, rules))

    def test_accent_insensitive_match_uses_min_label_and_keeps_unmatched_values(
        self, run
    ):
        assert run(LookupRule("place")) == [(None,), ("Norte",), ("nu",)]

    def test_exact_match_writes_to_new_column(self, run):
        rule = LookupRule("place", on_miss="null", folded=False, output="name")
        assert run(rule) == [(None, None), ("nu", None), ("Ñu", "Sur")]

    def test_chained_rules_use_earlier_outputs(self, run):
        rules = LookupRule("place", output="name"), LookupRule("name", "zone", "null")
        assert run(*rules) == [(None, None), ("nu", None), ("Ñu", "N")]

    def test_strict_lookup_raises_with_unmatched_value(self, run):
        with pytest.raises(SparkRuntimeException, match="no code for place = nu"):
            run(LookupRule("place", on_miss="error"))

    def test_rule_with_missing_column_is_logged_and_skipped(self, run, caplog):
        with caplog.at_level(logging.INFO, "tramita"):
            run(LookupRule("union"), LookupRule("place"))
        assert caplog.messages == [
            "dictionary union skipped: no column union",
            "dictionary place applied to place",
        ]

    def test_hot_key_uses_aqe_skew_join_for_large_lookup_table(
        self, spark, configure, monkeypatch
    ):
        monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
        configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
        df = spark.range(100_000, numPartitions=8).selectExpr(
            "id", "least(id, 9000) AS place"
        )
        labels_df = spark.createDataFrame(
            [("place", "9000", "Sur")], ["dictionary", "code", "label"]
        )
        assert "skew=true" in get_executed_plan(
            apply_rules(df, labels_df, [LookupRule("place")])
        )

    def test_unknown_on_miss_policy_raises(self):
        with pytest.raises(ValueError, match="on_miss"):
            LookupRule("place", on_miss="drop")


class TestJoins:
    @pytest.fixture
    def everything_is_large(self, configure, monkeypatch):
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr(joins, "ONE_TASK_BYTES", 0)
        monkeypatch.setattr(joins, "ONE_TASK_MULTIPLIED_BYTES", 0)

    @pytest.fixture
    def many_keys_are_hot(self, everything_is_large, monkeypatch):
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
        monkeypatch.setattr(joins, "PROBE_SHARE", 1.0)

    @pytest.mark.parametrize("null_safe", [False, True])
    @pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
    def test_salted_join_matches_plain_join(
        self, spark, many_keys_are_hot, how, null_safe
    ):
        def make_df(id_column, key_counts):
            keys = Counter(key_counts).elements()
            return spark.createDataFrame(
                list(enumerate(keys)), f"{id_column} int, key string"
            )

        left_df = make_df(
            "l", {"both": 20, "left": 30, "right": 2, "alone": 12, "x": 1, None: 11}
        )
        right_df = make_df(
            "r", {"both": 14, "left": 2, "right": 90, "unused": 12, None: 7}
        )
        condition = (
            left_df.key.eqNullSafe(right_df.key)
            if null_safe
            else left_df.key == right_df.key
        )
        expected_df = left_df.join(right_df, condition, how).drop(right_df.key)

        if how == "left_anti":
            actual_df = joins.anti_join(left_df, right_df, ["key"], null_safe=null_safe)
        else:
            actual_df = joins.balanced_join(
                left_df, right_df, ["key"], how, null_safe=null_safe
            )
        assert "_slice_of_left" in get_executed_plan(actual_df)
        assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)

    @pytest.mark.parametrize("join", [joins.balanced_join, joins.lookup_join])
    def test_hot_key_is_split_across_partitions(
        self, spark, configure, everything_is_large, join
    ):
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
        skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
        left_df = spark.range(1_500_000, numPartitions=16).select(
            skewed_key.alias("key")
        )
        joined_df = join(left_df, spark.range(1000).toDF("key"), ["key"], "left")
        by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        hot_key_counts = [
            count for _, count in by_partition.agg(count_if(col("key") == 0)).collect()
        ]
        assert sum(hot_key_counts) == 500_000 and max(hot_key_counts) < 250_000

    @pytest.mark.parametrize("sizes", [(4000, 4000), (20_000, 50), (50, 20_000)])
    def test_high_fanout_key_is_split_across_partitions(
        self, spark, configure, everything_is_large, sizes
    ):
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
        left_df, right_df = (
            spark.range(size, numPartitions=1)
            .select(col("id") * 0, "id")
            .toDF("key", id_column)
            for size, id_column in zip(sizes, "lr")
        )
        joined_df = joins.balanced_join(
            materialize(left_df), materialize(right_df), ["key"], "left"
        )
        partition_counts_df = (
            joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        row_counts = [count for _, count in partition_counts_df.collect()]
        assert (
            sum(row_counts) == sizes[0] * sizes[1]
            and max(row_counts) < sum(row_counts) / 2
        )

    def test_overlapping_non_key_columns_raise(self, spark):
        df = spark.createDataFrame([(1, 2)], ["key", "name"])
        with pytest.raises(ValueError, match="both sides of the join have: name"):
            joins.balanced_join(df, df, ["key"])

    def test_only_small_tables_get_broadcast_hint(self, spark, configure):
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")

        def get_join_plan(row_count):
            lookup_df = joins.broadcast_if_small(spark.range(row_count))
            return get_executed_plan(spark.range(5).join(lookup_df, "id"))

        assert "BroadcastHashJoin" in get_join_plan(100)
        assert "BroadcastHashJoin" not in get_join_plan(2_000_000)


@pytest.mark.parametrize("days_before, days_after", [(0, 9), (4, 4)])
def test_join_nearest_facts_matches_brute_force(spark, days_before, days_after):
    rng = random.Random(1)

    def sample_key_and_date():
        return rng.choice("abc"), date(2025, 1, 1) + timedelta(rng.randrange(120))

    probes = [sample_key_and_date() for _ in range(150)]
    facts = [(*sample_key_and_date(), rng.choice([None, 1, 2, 3])) for _ in range(120)]

    def find_nearest(key, day):
        gaps = [
            ((fact_day - day).days, value)
            for k, fact_day, value in facts
            if k == key and value
        ]
        candidates = [
            (abs(gap), value)
            for gap, value in gaps
            if -days_before <= gap <= days_after
        ]
        return min(candidates, default=None)

    actual_df = join_nearest_facts(
        spark.createDataFrame(probes, "key string, day date"),
        spark.createDataFrame(facts, "key string, day date, fact int"),
        ["key"],
        days_before=days_before,
        days_after=days_after,
    )
    assert to_sorted_tuples(actual_df) == [
        (*probe, find_nearest(*probe)) for probe in sorted(set(probes))
    ]


def test_batch_and_incremental_sessionization_match_sequential_reference(spark):
    rng = random.Random(2)
    start = datetime(2025, 9, 6, 23)
    times = [start + timedelta(seconds=rng.randrange(0, 9000, 15)) for _ in range(250)]
    expected = []
    for ts in sorted(times):
        if expected and (ts - expected[-1][2]).total_seconds() <= 60:
            key, session_start, _, event_count = expected.pop()
            expected.append((key, session_start, ts, event_count + 1))
        else:
            expected.append(("k", ts, ts, 1))

    def make_events(timestamps):
        schema = "key string, start timestamp_ntz, end timestamp_ntz, n long"
        return spark.createDataFrame([("k", ts, ts, 1) for ts in timestamps], schema)

    def sessionize(df):
        return merge_sessions(df, ["key"], 60, {"n": F.sum})

    assert to_sorted_tuples(sessionize(make_events(times))) == expected
    assert (
        to_sorted_tuples(
            sessionize(
                sessionize(make_events(times[:150])).union(make_events(times[150:]))
            )
        )
        == expected
    )


def test_exact_median_matches_python_median(spark):
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "far apart": [1.0, 1e9],
        "close": [1000 + rng.random() for _ in range(50)],
        "signs": [rng.choice([-1e6, -2.5, 0.0, 0.0, 1e-9, 7.0]) for _ in range(31)],
        None: [rng.uniform(-9, 9) for _ in range(40)],
    }
    counts = Counter(
        (key, value) for key, values in groups.items() for value in [*values, None]
    )
    histogram_df = spark.createDataFrame(
        [(*pair, n) for pair, n in counts.items()], "key string, value double, n long"
    )
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(exact_median(histogram_df, ["key"], "value").collect()) == expected


class TestSimilarity:
    @staticmethod
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(
                    min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y))
                )
        return row[-1]

    @pytest.fixture(
        params=list(product([similarity.LARGE_BLOCK, 100, 0], [similarity.CROWD, 1]))
    )
    def texts(self, request, monkeypatch):
        """Return (block, text) rows within three random edits of base strings of varied lengths."""
        monkeypatch.setattr(similarity, "LARGE_BLOCK", request.param[0])
        monkeypatch.setattr(similarity, "CROWD", request.param[1])
        rng = random.Random(4)
        alphabet = "abñ😀 "
        rows = set()
        for length in [*range(9), 11, 14, 23]:
            base_text = "".join(rng.choices(alphabet, k=length))
            for _ in range(30):
                text = base_text
                for _ in range(rng.randrange(4)):
                    pos = rng.randrange(len(text) + 1)
                    text = (
                        text[:pos]
                        + rng.choice(["", *alphabet])
                        + text[pos + rng.randrange(2) :]
                    )
                rows.add((rng.choice([1, 1, 1, 2]), text))
        return sorted(rows)

    def test_all_fuzzy_pairs_are_found_exactly_once(self, spark, texts):
        actual_df = find_fuzzy_pairs(
            spark.createDataFrame(texts, "block int, text string"), ["block"]
        )
        pairs = [(x, a, b) for (x, a), (y, b) in combinations(texts, 2) if x == y]
        expected = [
            (x, a, b, distance)
            for x, a, b in pairs
            if (distance := self.edits(a, b)) <= 2
        ]
        assert (
            sorted(
                (x, *sorted([a, b]), distance)
                for x, a, b, distance in actual_df.collect()
            )
            == expected
        )

    def test_all_fuzzy_matches_are_found(self, spark, texts):
        queries, references = texts[::2], texts[::3]
        dfs = [
            spark.createDataFrame(rows, "block int, text string")
            for rows in (queries, references)
        ]
        pairs = [(x, a, b) for x, a in queries for y, b in references if x == y]
        expected = [
            (x, a, b, distance)
            for x, a, b in pairs
            if (distance := self.edits(a, b)) <= 2
        ]
        assert to_sorted_tuples(find_fuzzy_matches(*dfs, ["block"])) == expected

    def test_candidate_pairs_stay_bounded_for_names_with_common_prefix(self, spark):
        rng = random.Random(6)
        surnames = {
            "".join(rng.choices("abcdefghijklmnopqrstu", k=8)) for _ in range(3000)
        }
        rows = [(1, f"maria jose soto {surname}") for surname in surnames]
        names_df = spark.createDataFrame(rows, "block int, text string")
        pairs_df = similarity.generate_candidate_pairs(
            names_df, names_df, ["block"], range(3)
        ).filter("text != other")
        assert pairs_df.count() < 20 * len(rows)

    def test_fuzzy_pairs_match_brute_force_for_names_with_long_common_prefix(
        self, spark
    ):
        rng = random.Random(7)
        prefix = "".join(rng.choices("abcdefgh ", k=2994))
        suffixes = sorted({"".join(rng.choices("abcd", k=6)) for _ in range(200)})
        names_df = spark.createDataFrame(
            [(1, prefix + suffix) for suffix in suffixes], "block int, text string"
        )
        actual = [
            sorted([a[-6:], b[-6:]])
            for _, a, b, _ in find_fuzzy_pairs(names_df, ["block"]).collect()
        ]
        assert sorted(actual) == [
            [a, b] for a, b in combinations(suffixes, 2) if self.edits(a, b) <= 2
        ]


class TestComponents:
    @pytest.mark.parametrize("edges_per_task", [300, 10_000])
    def test_long_chains_and_hubs(self, spark, configure, monkeypatch, edges_per_task):
        monkeypatch.setattr(
            "tramita.operators.components.EDGES_PER_CHUNK", edges_per_task
        )
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
        chain_edges = [(f"chain {n:04}", f"chain {n + 1:04}") for n in range(1500)]
        star_edges = [(f"star {n}", "star hub") for n in range(700)]
        isolated_edges = [(f"couple{n} a", f"couple{n} b") for n in range(50)]
        edges = (
            chain_edges
            + star_edges
            + isolated_edges
            + isolated_edges
            + [("loop", "loop")]
        )
        labels = dict(
            connected_components(spark.createDataFrame(edges, ["a", "b"])).collect()
        )

        assert set(labels) == {node for edge in edges for node in edge} - {"loop"}
        assert all(
            node.split()[0] == label.split()[0] for node, label in labels.items()
        )
        assert len(set(labels.values())) == 52

    def test_no_edges(self, spark):
        assert (
            connected_components(
                spark.createDataFrame([], "a string, b string")
            ).count()
            == 0
        )
