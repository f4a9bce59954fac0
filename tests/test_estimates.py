"""Test that each estimate is within its documented error bound of the exact result."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, expr, posexplode

from tests.support import collect_rows, run_sql
from usagerank.learning.design import explode_features
from usagerank.operators.metrics import roc_auc
from usagerank.operators.quantiles import estimate_roc_auc
from usagerank.operators.sketches import estimate_top_partner
from usagerank.queries import blocks_sql, estimates
from usagerank.queries.matrices import build_training_design
from usagerank.queries.shared_sql import LOGS, MATRICES, auc_by


@pytest.fixture(params=["mixed_dir", "larger_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, width=2):
    rows = collect_rows(table)
    rows_by_key = {row[:width]: row[width:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_distinct_counts_close(actual, exact):
    """Compare two {key: (row count, distinct count)} mappings; row counts must match exactly."""
    assert {key: row[0] for key, row in actual.items()} == {
        k: row[0] for k, row in exact.items()
    }
    approx_counts, exact_counts = np.array(
        [(actual[key][1], exact[key][1]) for key in exact]
    ).T
    error = abs(approx_counts - exact_counts)
    assert approx_counts.min() >= 1
    assert np.mean(error <= np.maximum(1, 0.05 * exact_counts)) >= 0.99
    assert all(error[exact_counts >= 100] <= 0.15 * exact_counts[exact_counts >= 100])


def test_cardinality(spark, folder):
    sql = f"SELECT field, uid, value_count, unique_count FROM ({blocks_sql.CARDINALITIES})"
    actual = index_by_key(estimates.approx_cardinality(spark, folder))
    assert_distinct_counts_close(actual, index_by_key(run_sql(sql, folder)))


def test_site_reach(spark, folder):
    sql = f"""WITH {LOGS} SELECT wa_name, period, count(*), count(DISTINCT uid)
    FROM (SELECT *, unnest(['all', 'week_' || (load_day + 6) // 7]) AS period FROM wa)
    WHERE wa_name IS NOT NULL GROUP BY ALL"""
    actual = index_by_key(estimates.approx_site_reach(spark, folder))
    assert_distinct_counts_close(actual, index_by_key(run_sql(sql, folder)))


def test_medians(spark, folder):
    sql = f"""WITH {LOGS} SELECT uid, measure, list(value) FILTER (value IS NOT NULL)
    FROM (SELECT uid, 'voice_dura' AS measure, duration AS value FROM voice UNION ALL
          SELECT uid, unnest(['visit_cnt', 'visit_dura', 'up_flow', 'down_flow']),
                 unnest([visit_cnt, visit_dura, up_flow, down_flow]) FROM wa)
    GROUP BY ALL"""
    actual = index_by_key(estimates.approx_medians(spark, folder))
    exact = index_by_key(run_sql(sql, folder))
    assert actual.keys() == exact.keys()
    for key, (count, median) in actual.items():
        values = np.array(exact[key][0] or [])
        assert count == len(values)
        if count:
            assert min(np.mean(values <= median), np.mean(values >= median)) >= 0.49
        else:
            assert median is None


def test_top_partner(spark, folder):
    sql = f"""WITH {LOGS} SELECT channel, uid, list(opp_num) FROM contacts
    WHERE opp_num IS NOT NULL AND opp_head IS NOT NULL GROUP BY ALL"""
    actual = index_by_key(estimates.approx_top_partner(spark, folder))
    exact = index_by_key(run_sql(sql, folder))
    assert actual.keys() == exact.keys()
    for key, (row_count, partner, estimate) in actual.items():
        counts = Counter(exact[key][0])
        assert row_count == counts.total() and partner in counts
        assert abs(estimate - max(counts.values())) <= 0.01 * row_count
        assert counts[partner] >= max(counts.values()) - 0.01 * row_count


def test_top_partner_with_more_partners_than_sketch_counters(spark):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS user", "string(IF(id % 50 = 0, -1, id)) AS partner"
    )
    actual = index_by_key(estimate_top_partner(df, ["user"], "partner"), width=1)
    assert actual[0,] == (100_000, "-1", pytest.approx(4000, abs=200))
    row_count, partner, estimate = actual[1,]
    assert row_count == 100_000 and int(partner) % 2 == 1 and 1 <= estimate <= 200


def test_auc_per_feature(spark, folder):
    exact = index_by_key(
        run_sql(f"WITH {MATRICES} {auc_by('feature', 'training_cells')}", folder), 1
    )
    actual = index_by_key(estimates.approx_roc_auc(spark, folder), 1)
    assert actual == {key: pytest.approx(row, abs=0.0025) for key, row in exact.items()}


def test_auc_on_adversarial_distributions(spark):
    users_df = spark.range(100_000).selectExpr(
        "id", "int(id % 50 = 0) AS label", "rand(1) AS noise"
    )
    distribution_exprs = [
        "IF(label = 1, 0.5 + noise * 1e-9, IF(id % 3 = 0, 0.5 + noise * 3e-10, noise))",
        "IF(noise < 0.9, 0, label + noise)",
        "exp(50 * noise + 5 * label)",
        "floor(noise * 3 + label / 2)",
    ]
    values = posexplode(array(*map(expr, distribution_exprs))).alias("feature", "value")
    long_df = users_df.select("label", values)
    exact = index_by_key(roc_auc(long_df, ["feature"], "value"), 1)
    actual = index_by_key(estimate_roc_auc(long_df), 1)
    assert actual == {key: pytest.approx(row, abs=0.0025) for key, row in exact.items()}


def test_quantile_bins(spark, folder):
    design = build_training_design(spark, folder, with_folds=False)
    feature_values = explode_features(design.rows, "label").toArrow().to_pandas()
    actual = (
        estimates.quantile_bins(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("cut_index")
    )
    assert len(actual) == 31 * len(design.features)
    for index, name in enumerate(design.features):
        values, labels = (
            feature_values.loc[feature_values.feature == index, ["value", "label"]]
            .to_numpy()
            .T
        )
        cuts = actual[actual.feature == name]
        assert list(cuts.cut_index) == list(range(1, 32))
        assert cuts.cut.is_monotonic_increasing
        for _, cut_index, cut, user_count, positive_count in cuts.itertuples(
            index=False
        ):
            assert cut in values
            assert (
                np.mean(values < cut) - 0.01
                <= cut_index / 32
                <= np.mean(values <= cut) + 0.01
            )
            assert (user_count, positive_count) == (
                np.sum(values <= cut),
                np.sum(labels[values <= cut]),
            )
