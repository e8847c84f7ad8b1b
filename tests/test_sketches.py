"""Tests that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from nextstop.queries import quality
from tests.support import Database, data_dir, group_rows


@pytest.fixture(scope="module", params=["large", "odd"])
def folder(request, odd_dir):
    return data_dir("sf0.1") if request.param == "large" else odd_dir


def assert_quantile(values, estimate, quantile, tolerance):
    low_rank = bisect_left(values, estimate)
    high_rank = bisect_right(values, estimate)
    assert low_rank < high_rank
    assert (
        low_rank / len(values) <= quantile + tolerance
        and high_rank / len(values) >= quantile - tolerance
    )


def test_quantile_cuts(spark, folder):
    source_tables = {
        "leg_distance": "stop_distances",
        "promise_deliver_time": "delivery_orders",
        "estimate_pick_time": "delivery_orders",
        "courier_speed": "courier_days",
    }
    actual = group_rows(
        sorted(quality.approx_feature_quantiles(spark, folder).collect()), "feature"
    )
    for name, table in source_tables.items():
        values = Database(folder).value(
            f"SELECT list({name} ORDER BY {name}) FROM {table} WHERE {name} IS NOT NULL"
        )
        cuts = actual[(name,)]
        assert [(c.cut_no, c.n_values) for c in cuts] == [
            (i, len(values)) for i in range(1, 255)
        ]
        assert [cut.cut_value for cut in cuts] == sorted(cut.cut_value for cut in cuts)
        for cut in cuts:
            assert_quantile(values, cut.cut_value, cut.cut_no / 255, 0.001)


def test_courier_percentiles(spark, folder):
    exact = Database(folder).rows(
        "SELECT courier_id, list(leg_distance ORDER BY leg_distance) FROM stop_distances "
        "WHERE courier_id IS NOT NULL AND leg_distance IS NOT NULL GROUP BY 1 ORDER BY 1"
    )
    actual = sorted(quality.approx_courier_leg_percentiles(spark, folder).collect())
    for row, (courier_id, values) in zip(actual, exact, strict=True):
        assert (row.courier_id, row.n_legs, row.max_distance) == (
            courier_id,
            len(values),
            values[-1],
        )
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_quantile(values, value, quantile, 0.005)


def test_distinct_keys(spark, folder):
    actual = group_rows(
        sorted(quality.approx_distinct_keys(spark, folder).collect()), "column_name"
    )
    for name in ("tracking_id", "aoi_id", "shop_id"):
        exact = Database(folder).rows(
            f"SELECT coalesce(file_date, 'all'), count({name}), count(DISTINCT {name}) "
            "FROM delivery_orders GROUP BY ROLLUP (file_date) ORDER BY 1"
        )
        for row, (day, n_values, n_distinct) in zip(
            actual[(name,)], exact, strict=True
        ):
            assert (row.file_date, row.n_values) == (day, n_values)
            assert row.n_distinct == pytest.approx(n_distinct, rel=0.05)


def test_heavy_hitters(spark, folder):
    actual = group_rows(
        quality.approx_heavy_keys(spark, folder).collect(), "column_name"
    )
    for name, table in (
        ("courier_id", "stop_distances"),
        ("shop_id", "delivery_orders"),
    ):
        query = f"SELECT {name}::VARCHAR, count({name}) FROM {table} GROUP BY 1"
        counts = dict(Database(folder).rows(query))
        total = sum(counts.values())
        heavy_hitters = {
            value for value, n_rows in counts.items() if n_rows >= 0.01 * total
        }
        assert heavy_hitters and heavy_hitters <= {
            row.key_value for row in actual[(name,)]
        }
        for row in actual[(name,)]:
            assert row.n_values == total and counts[row.key_value] >= 0.005 * total
            assert abs(row.n_rows - counts[row.key_value]) <= 0.005 * total


def test_binned_auc(spark, folder):
    feature_exprs = {
        "courier_speed": "courier_speed",
        "leg_distance": "leg_distance",
        "pick_slack": "estimate_pick_time - last_time",
        "promise_slack": "promise_deliver_time - last_time",
    }
    actual = sorted(quality.approx_roc_auc(spark, folder).collect())
    for row, (name, expr) in zip(actual, feature_exprs.items(), strict=True):
        (negatives,), (positives,) = Database(folder).rows(
            f"SELECT list({expr} ORDER BY {expr}) FROM feature_rows "
            f"WHERE dataset = 'train' AND {expr} IS NOT NULL GROUP BY target ORDER BY target"
        )
        u_statistic = (
            sum(
                bisect_left(positives, x) + bisect_right(positives, x)
                for x in negatives
            )
            / 2
        )
        auc = pytest.approx(u_statistic / len(positives) / len(negatives), abs=0.003)
        assert row == (name, len(positives), len(negatives), auc)
