"""Tests for report exports, user-supplied SQL and report query plans."""

import pytest
from pyspark.errors import AnalysisException

from reelmill import schemas
from reelmill.plans import parse, report
from reelmill.queries import reports
from reelmill.sources.inputs import read_catalog
from tests.sample_listing import LINES, create_lines_df
from tests.support import read_csv_rows, get_executed_plan, create_df, collect_tuples


def test_exports_expected_reports_for_sample_listing(spark, tmp_path):
    report.export_reports(
        report.listing_reports(parse.parse_entries(create_lines_df(spark, LINES))),
        str(tmp_path),
    )
    expected_episode_counts = (
        {("title", "episode_count")},
        [("Harbor", "2"), ("Café Nord", "1")],
    )
    assert {path.name: read_csv_rows(path) for path in tmp_path.iterdir()} == {
        "total_movies": ({("total_movies",)}, [("6",)]),
        "total_episodes": ({("total_episodes",)}, [("3",)]),
        "episodes_per_movie": expected_episode_counts,
        "movies_by_release_year": (
            {("release_year", "movie_count")},
            [("1998", "1"), ("2001", "5")],
        ),
        "episodes_by_release_year": (
            {("release_year", "episode_count")},
            [("1998", "1"), ("2001", "2")],
        ),
        "top_movies_with_most_episodes": expected_episode_counts,
        "average_episodes_per_movie": ({("average_episodes",)}, [("0.5",)]),
    }


def test_multi_file_report_preserves_sort_order(
    spark, tmp_path, small_tables, as_if_large
):
    report.run_reports(*read_catalog(spark, small_tables), str(tmp_path))
    records = read_csv_rows(tmp_path / "episodes_per_movie")[1]
    assert len(list((tmp_path / "episodes_per_movie").glob("*.csv"))) > 1
    assert records == sorted(records, key=lambda record: (-int(record[1]), record[0]))


def test_empty_report_writes_no_file_and_clears_stale_output(spark, tmp_path):
    report.export_reports({"stale": spark.range(3)}, str(tmp_path))
    updated_reports = {
        "stale": spark.range(0),
        "empty": spark.range(0),
        "full": spark.range(1),
    }
    exported_names = report.export_reports(updated_reports, str(tmp_path))
    assert exported_names == ["full"]
    assert not (tmp_path / "empty").exists()
    assert not list(tmp_path.glob("stale/**/*.csv"))


def test_failing_report_raises_unless_on_error_is_skip(spark, tmp_path):
    report_dfs = {
        "failing": spark.range(3).selectExpr("1 DIV id AS figure"),
        "sound": spark.range(1),
    }
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        report.export_reports(report_dfs, f"{tmp_path}/strict")
    assert report.export_reports(
        report_dfs, f"{tmp_path}/lenient", on_error="skip"
    ) == ["sound"]


def test_parameter_binding_prevents_sql_injection(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR 1 = 1 --"
    tables = {
        "movies": create_df(
            spark, [(1, payload, None, None), (2, "x", None, None)], schemas.MOVIES
        )
    }
    result_df = report.run_sql(
        spark,
        "SELECT movie_id, '{}' FROM movies WHERE title = :title",
        tables,
        {"title": payload},
    )
    assert collect_tuples(result_df) == [(1, "{}")]


@pytest.mark.parametrize(
    "text", ["SELEC 1", "SELECT nothing FROM movies", "SELECT :missing FROM movies"]
)
def test_invalid_sql_raises(spark, text):
    with pytest.raises(AnalysisException):
        report.run_sql(spark, text, {"movies": create_df(spark, [], schemas.MOVIES)})


def test_reports_use_column_pruning_and_predicate_pushdown(spark, tiny_tables):
    top_movies_plan = get_executed_plan(
        reports.top_movies_with_most_episodes(spark, tiny_tables)
    )
    assert (
        "ReadSchema: struct<movie_id:bigint>" in top_movies_plan
        and "TakeOrderedAndProject" in top_movies_plan
    )
    assert "title" not in get_executed_plan(
        reports.average_episodes_per_movie(spark, tiny_tables)
    )
    assert "GreaterThanOrEqual(release_year,1990)" in get_executed_plan(
        reports.sql_query(spark, tiny_tables)
    )
