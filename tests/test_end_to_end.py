"""End-to-end tests for the five pipeline stages, run together and individually through the CLI."""

import numpy as np
import pytest

from reelmill import cli, schemas
from reelmill.queries import listing
from reelmill.sources import database
from reelmill.sources.tables import open_catalog
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    read_input_rows,
    collect_tuples,
    write_input,
)

# Synthetic listing of 4 series with 15 episodes each.
LISTING_LINES = [
    f'"Show {n % 4}" (199{n % 4}) {{Part {n % 7} (#{n // 10 + 1}.{n})}}\t{2000 + n // 10}'
    for n in range(60)
]


def test_listing_to_model(spark, small_tables):
    files = sorted(
        (row["file_id"], row["content"])
        for row in read_input_rows(small_tables, "listing_files")
    )
    entries = brute_force.parse_numbered_entries([content for _, content in files])
    valid_entries = [
        entry for entry in entries if len(entry[1]) <= 255 and len(entry[6] or "") <= 10
    ]
    ages = [max(int(entry[3][:4]) - entry[2], 0) for entry in valid_entries if entry[6]]

    [summary] = listing.listing_to_model(spark, small_tables).collect()

    assert summary[:4] == (
        len(entries) - len(valid_entries),
        len(valid_entries),
        len(ages),
        len({entry[1] for entry in valid_entries}),
    )
    assert summary.mean_age == pytest.approx(np.mean(ages))
    assert summary[5:8] == tuple(brute_force.split_sizes(len(ages)).values())
    assert summary.mae <= summary.rmse == pytest.approx(summary.mse**0.5)
    assert summary.mse < summary.test_variance


@pytest.mark.parametrize("episodes", [0, 2])
def test_too_few_episodes_returns_counts_and_null_error_metrics(
    spark, tmp_path, episodes
):
    write_input(
        tmp_path,
        "listing_files",
        [
            (
                1,
                "a",
                "\n".join(['"Show 0" (1990) 1990', *LISTING_LINES[:episodes]]).encode(),
            )
        ],
    )
    [summary] = listing.listing_to_model(spark, str(tmp_path)).collect()
    assert (summary.movie_count, summary.episode_count, summary.train_rows) == (
        episodes + 1,
        episodes,
        0,
    )
    assert summary[-4:] == (None, None, None, 0.0 if episodes else None)


def test_cli_runs_each_stage(spark, tmp_path, odd_tables, settings):
    def run_cli(command_line, *extra_args):
        return cli.main([*command_line.format(tmp=tmp_path).split(), *extra_args])

    (tmp_path / "titles.list").write_text("\n".join(LISTING_LINES))
    for command_line in (
        "parse {tmp}/titles.list {tmp}/parsed",
        "load {tmp}/parsed/movies {tmp}/parsed/episodes {tmp}/catalog",
        "append-listing {tmp}/titles.list {tmp}/catalog again",
        "report {tmp}/catalog {tmp}/reports",
        "prepare {tmp}/catalog {tmp}/prepared --episode-year aired --number-format any",
        "profile {tmp}/prepared/features {tmp}/profile",
        "train {tmp}/prepared/features {tmp}/learned --network small --exclude episode_id,movie_id --epochs 3",
        "tune {tmp}/prepared/features {tmp}/tuned 1x8,2x8 --test-share 0.5 --seed 3",
        "score {tmp}/prepared/features {tmp}/learned/model {tmp}/scored",
    ):
        assert run_cli(command_line) == 0
    assert read_csv_rows(tmp_path / "reports/total_episodes")[1] == [("120",)]
    assert [
        len(read_csv_rows(tmp_path / job / "history")[1])
        for job in ("learned", "tuned")
    ] == [3, 3]
    assert len(read_csv_rows(tmp_path / "profile/label_histogram")[1]) == 100
    assert spark.read.parquet(f"{tmp_path}/scored/predictions").dropna().count() == 120

    query = "SELECT count(*) AS n FROM movies WHERE title = :title"
    run_cli(
        "--save {tmp}/answer sql {tmp}/catalog",
        query,
        '--parameters={"title": "Show 1"}',
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [(30,)]

    with database.embedded_database(spark) as embedded_db:
        settings(f"{database.SETTINGS_PREFIX}url", embedded_db.url)
        assert run_cli("publish {tmp}/catalog") == 0
        assert run_cli("fetch {tmp}/fetched") == 0
    for name in ("movies", "episodes"):
        assert_rows_equal(
            *(
                open_catalog(spark, f"{tmp_path}/{catalog_dir}").read(name)
                for catalog_dir in ("fetched", "catalog")
            )
        )

    (tmp_path / "no_movies.csv").write_text(",".join(schemas.MOVIES.names))
    assert run_cli("load {tmp}/no_movies.csv {tmp}/parsed/episodes {tmp}/catalog") == 1
    assert open_catalog(spark, f"{tmp_path}/catalog").read("movies").count() == 120

    for command in ("append-staged", "upsert-staged", "load-staged"):
        assert run_cli(command, odd_tables, f"{tmp_path}/catalog") == 0


def test_cli_runs_queries_and_streams_by_name_and_rejects_unknown_names(
    spark, tiny_tables, tmp_path, capsys
):
    assert cli.main(["query", "total_movies", tiny_tables]) == 0
    assert str(len(read_input_rows(tiny_tables, "movies"))) in capsys.readouterr().out
    assert cli.main(["stream", "year_counts", tiny_tables, f"{tmp_path}/years"]) == 0
    assert "episode_count" in capsys.readouterr().out
    with pytest.raises(ValueError, match="total_movies"):
        cli.main(["query", "no_such_query", tiny_tables])
    with pytest.raises(FileNotFoundError):
        cli.main(["report", f"{tmp_path}/absent", f"{tmp_path}/reports"])
