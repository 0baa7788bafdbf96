"""Tests for data cleaning, feature output and encoder persistence."""

from datetime import datetime

import pytest

from reelmill import schemas
from reelmill.plans import parse, prepare
from reelmill.plans.clean import Cleaning, audit_cleaning
from reelmill.plans.features import (
    FeatureEncoder,
    build_listing_features,
    with_season_and_episode,
)
from reelmill.queries import preparation
from reelmill.sources.inputs import read_catalog
from tests.sample_listing import LINES, create_lines_df
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    get_executed_plan,
    create_df,
    collect_tuples,
    write_input,
)


@pytest.fixture(scope="module")
def entries(spark):
    return parse.parse_entries_with_ids(
        parse.partition_by_line_order(create_lines_df(spark, LINES))
    )


def test_cleaning_drops_id_when_first_row_is_incomplete(spark):
    rows = [(1, 1, None, 1990), (2, 1, "a", 1990), (3, 2, "b", None), (4, 3, "c", 2000)]
    cleaning = Cleaning.of_movies(
        create_df(spark, rows, "n int, movie_id int, title string, release_year int"),
        "n",
    )
    assert_rows_equal(cleaning.cleaned(), [(3, 2, "b", 2000.0), (4, 3, "c", 2000.0)])
    assert collect_tuples(audit_cleaning(movies=cleaning)) == [
        ("movies", 4, 1, 1, 2, 1, 2000.0)
    ]


def test_parsed_catalog_has_all_zero_labels_by_default(spark, entries):
    features_df = prepare.fit_catalog(
        parse.select_movies(entries), parse.select_episodes(entries)
    ).features()
    actual_df = features_df.select(
        "episode_id",
        "season",
        "episode",
        "movie_age",
        "title_freq_enc",
        "episode_title_freq_enc",
    )
    zeros = (0.0, 0.0, 0.0)
    assert_rows_equal(
        actual_df,
        [
            (1, *zeros, 2 / 3, 2 / 3),
            (2, *zeros, 2 / 3, 1 / 3),
            (3, *zeros, 1 / 3, 2 / 3),
        ],
    )


def test_catalog_features_match_listing_features_with_aired_year_and_any_number_format(
    spark, entries
):
    catalog_dfs = parse.select_movies(entries), parse.select_episodes(entries)
    features_df = prepare.fit_catalog(
        *catalog_dfs, episode_year="aired", number_format="any"
    ).features()
    assert_rows_equal(
        features_df.select("episode_id", "movie_age"), [(1, 0.0), (2, 2.0), (3, 1.0)]
    )
    assert_rows_equal(features_df, build_listing_features(entries))
    with pytest.raises(ValueError):
        prepare.fit_catalog(*catalog_dfs, episode_year="guessed")


def test_prepare_job_reports_findings_and_writes_all_feature_columns(spark, tmp_path):
    movies_df = create_df(spark, [(1, "Harbor", 2001, None)], schemas.MOVIES)
    episode_rows = [
        (1, 1, "Early", "", 1999),
        (2, 1, "Late", "S1E2", 2005),
        (3, 1, None, "1.1", 2001),
        (4, 9, "Lost", "1.1", None),
    ]
    features_df = prepare.prepare_features(
        movies_df, create_df(spark, episode_rows, schemas.EPISODES), str(tmp_path)
    )
    findings = dict(read_csv_rows(tmp_path / "findings")[1])
    assert (
        findings["episodes_repeated_rows"],
        findings["episodes_incomplete_rows"],
    ) == ("0", "1")
    assert (
        findings["episodes_before_their_movie"],
        findings["movie_age_value_count"],
    ) == ("1", "3")
    assert (findings["movie_age_q3"], findings["movie_age_maximum"]) == ("2.0", "4.0")
    positive_sample_df = spark.read.parquet(f"{tmp_path}/report").filter(
        "section = 'positive_sample'"
    )
    assert collect_tuples(positive_sample_df.select("episode_title", "movie_age")) == [
        ("Late", 4.0)
    ]
    assert read_csv_rows(tmp_path / "features")[0] == {tuple(schemas.FEATURES.names)}
    assert_rows_equal(
        features_df.select("episode_number", "release_year_movie"),
        [("", 0.0), ("S1E2", 0.0), ("1.1", None)],
    )


def test_reloaded_encoder_matches_fitted_encoder(spark, tmp_path, odd_tables):
    with pytest.raises(FileNotFoundError):
        FeatureEncoder.load(spark, str(tmp_path))
    fitted = prepare.fit_catalog(*read_catalog(spark, odd_tables), number_format="any")
    fitted.encoder.save(str(tmp_path))
    loaded_encoder = FeatureEncoder.load(spark, str(tmp_path))
    assert_rows_equal(
        loaded_encoder.encode(fitted.movies, fitted.episodes),
        fitted.features(),
        tolerance=0,
    )


def test_zero_variance_season_is_centered_but_not_scaled(spark, tmp_path):
    write_input(tmp_path, "movies", [(1, "Harbor", 2001, None)])
    write_input(
        tmp_path,
        "episodes",
        [(n, 1, "Part", f"S01E{n:02}", 2001 + n % 3) for n in range(98)],
        files=2,
    )
    write_input(tmp_path, "staged_movies", [])
    write_input(
        tmp_path,
        "staged_episodes",
        [(1, 99, 1, "Part", "S02E01", 2002, datetime(2025, 3, 1))],
    )
    assert preparation.encode_new_episodes(spark, str(tmp_path)).first().season == 1.0


def test_season_and_episode_default_to_zero_without_episode_number_column(spark):
    assert collect_tuples(with_season_and_episode(spark.range(1))) == [(0, 0, 0)]


def test_feature_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_tables, as_if_large
):
    plan = get_executed_plan(
        prepare.fit_catalog(*read_catalog(spark, small_tables)).features()
    )
    assert not any(
        node in plan
        for node in ("Python", "NestedLoop", "Cartesian", "SinglePartition")
    )


def test_hot_key_detection_excludes_single_episode_movies(spark, monkeypatch):
    movies_df = create_df(
        spark,
        [(movie_id, "Show", 2000, "2000") for movie_id in range(4)],
        schemas.MOVIES,
    )
    episodes_df = create_df(
        spark,
        [
            (episode_id, min(episode_id, 3), "Part", "1.1", 2001)
            for episode_id in range(9)
        ],
        schemas.EPISODES,
    )
    captured_counts = []
    original_encode = FeatureEncoder.encode

    def encode_spy(encoder, movies, episodes, with_title, per_movie):
        captured_counts.extend(collect_tuples(per_movie))
        return original_encode(encoder, movies, episodes, with_title, per_movie)

    monkeypatch.setattr(FeatureEncoder, "encode", encode_spy)
    assert (
        prepare.fit_catalog(movies_df, episodes_df)
        .features()
        .filter("title_freq_enc = 1")
        .count()
        == 9
    )
    assert captured_counts == [(3, 6)]
