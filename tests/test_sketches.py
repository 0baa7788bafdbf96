"""Test that approximate queries stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from reelmill.plans.profile import NUMERIC_FEATURES
from reelmill.queries import preparation, profiles, reports
from tests.support import read_input_rows, collect_tuples, write_input


@pytest.fixture(scope="module")
def long_tailed_tables(tmp_path_factory):
    """Create tables whose cardinality exceeds every sketch's capacity, with the most frequent titles last."""
    rng = np.random.default_rng(0)
    input_dir = tmp_path_factory.mktemp("long_tailed")
    num_rows = 300_000
    titles = [
        f"t{value}" for value in sorted(rng.zipf(1.1, num_rows).tolist(), reverse=True)
    ]
    write_input(
        input_dir,
        "episodes",
        [(n, n // 3, title, None, n % 3) for n, title in enumerate(titles)],
        files=5,
    )
    values = rng.lognormal(size=100_000).tolist()
    rows = [
        (n, 1, v, "", None, float(n), 1.0, float(n % 4), -v, v * v)
        for n, v in enumerate(values)
    ]
    write_input(input_dir, "feature_rows", rows, files=5)
    return str(input_dir)


@pytest.fixture(
    params=["small_tables", "odd_tables", "long_tailed_tables", "empty_tables"]
)
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, tables):
    episodes = read_input_rows(tables, "episodes")
    groups = {("all", None): episodes}
    for row in episodes:
        groups.setdefault(("year", row["release_year"]), []).append(row)
    result = collect_tuples(reports.approx_distinct_titles(spark, tables))
    assert Counter(row[:2] for row in result) == Counter(groups.keys())
    for scope, year, count, *estimates in result:
        assert count == len(groups[scope, year])
        for name, estimate in zip(("episode_title", "movie_id"), estimates):
            exact_count = len({row[name] for row in groups[scope, year]} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_top_titles_finds_heavy_hitters_within_error_bound(spark, tables):
    exact_counts = Counter(
        row["episode_title"]
        for row in read_input_rows(tables, "episodes")
        if row["episode_title"] is not None
    )
    total = exact_counts.total()
    result = collect_tuples(reports.approx_top_titles(spark, tables))
    assert {title for title, count in exact_counts.items() if count >= total / 500} <= {
        row[0] for row in result
    }
    for title, estimate, non_null_count in result:
        assert non_null_count == total
        assert exact_counts[title] >= total / 1000
        assert abs(estimate - exact_counts[title]) <= total / 1000


def test_approx_frequency_encode_is_within_error_bound_and_deterministic(
    spark, tables, settings
):
    titles = {
        row["episode_id"]: row["episode_title"]
        for row in read_input_rows(tables, "episodes")
    }
    exact_counts = Counter(titles.values())
    result = sorted(collect_tuples(preparation.approx_frequency_encode(spark, tables)))
    assert [key for key, _ in result] == sorted(titles)
    assert len({(titles[key], freq) for key, freq in result}) == len(exact_counts)
    for key, freq in result:
        assert (freq is None) == (titles[key] is None)
        assert freq is None or (
            0 < freq <= 1
            and abs(freq - exact_counts[titles[key]] / len(titles)) <= 0.0001
        )
    settings("spark.sql.shuffle.partitions", "3")
    assert (
        sorted(collect_tuples(preparation.approx_frequency_encode(spark, tables)))
        == result
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, tables):
    rows = read_input_rows(tables, "feature_rows")
    result = sorted(collect_tuples(profiles.approx_feature_quartiles(spark, tables)))
    assert [row[:2] for row in result] == [
        (name, k) for name in sorted(NUMERIC_FEATURES) for k in (1, 2, 3)
    ]
    for name, quartile, count, estimate in result:
        values = np.array([row[name] for row in rows if row[name] is not None])
        assert count == len(values)
        assert (estimate is None) == (count == 0)
        if count:
            assert (values < estimate).sum() <= (quartile / 4 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (quartile / 4 - 0.001) * count - 1
