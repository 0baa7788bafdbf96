"""Profile the label and features before training."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reelmill.operators.describe import STATISTICS, describe
from reelmill.operators.distribution import (
    density_curve,
    first_distinct,
    histogram,
    explode_scopes,
)
from reelmill.operators.numbering import top_n_rows
from reelmill.operators.sizing import materialize_summary, materialize_for_join
from reelmill.operators.split import SPLITS, TEST, Split
from reelmill.operators.stacking import union_with_labels
from reelmill.plans.link import count_airings, with_age
from reelmill.schemas import FEATURES, LABEL

NUMERIC_FEATURES = tuple(
    field.name for field in FEATURES if isinstance(field.dataType, DoubleType)
)


def label_scopes() -> dict[str, Column]:
    """Return filters for ``all`` and ``positive`` labels, which are profiled separately as the label is often 0."""
    return {"all": F.lit(True), "positive": F.col(LABEL) > 0}


def count_labels(features: DataFrame, split: Split) -> DataFrame:
    """Return the ``rows`` count and minimum ``episode_id`` per label and ``split`` (null for incomplete rows).

    This lets a training run derive all its reported statistics and distributions from one pass over the features.
    """
    completeness_checks = [F.isnotnull(name) for name in features.columns]
    completeness_checks += [
        ~F.isnan(name)
        for name, dtype in features.dtypes
        if dtype in ("float", "double")
    ]
    grouped = features.groupBy(
        F.when(reduce(and_, completeness_checks), split.column).alias("split"), LABEL
    )
    return materialize_summary(
        grouped.agg(F.count("*").alias("rows"), F.min("episode_id").alias("episode_id"))
    )


def label_profile(features: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute label statistics and the percentage of zeros per scope. ``weight`` is passed to ``describe``."""
    scopes = label_scopes()
    scoped_labels = explode_scopes(
        features, LABEL, scopes, *([weight] if weight else [])
    )
    stats = describe(
        scoped_labels, "value", ["scope"], weight=weight, groups=list(scopes)
    )
    return stats.select("scope", "value_count", *STATISTICS, "zero_percent")


def label_by_split(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute label statistics for the train, validation and test sets, grouping by the ``split`` column."""
    stats = describe(df, LABEL, ["split"], weight=weight, groups=SPLITS)
    return stats.select("split", "value_count", *STATISTICS)


def distinct_labels_by_split(features: DataFrame, split: Split) -> DataFrame:
    """Return the first distinct labels in each split and whether the list was truncated."""
    distinct_labels = features.groupBy(split.column.alias("split"), LABEL).agg(
        F.min("episode_id").alias("episode_id")
    )
    distinct_labels = materialize_for_join(distinct_labels)
    samples = {
        name: first_distinct(
            distinct_labels.filter(F.col("split") == name), LABEL, "episode_id"
        )
        for name in SPLITS
    }
    return union_with_labels(samples, "split")


def positive_label_sample(features: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows with a positive label, including the two years it was derived from."""
    columns = ("episode_id", "release_year_movie", "release_year_episode", LABEL)
    positive_df = features.filter(F.col(LABEL) > 0).select(*columns)
    return top_n_rows(positive_df, ["episode_id"], limit).select("position", *columns)


def label_reports(features: DataFrame) -> dict[str, DataFrame]:
    """Return all label reports, keyed by name. The histogram and density curve are sorted for plotting."""
    return {
        "label_profile": label_profile(features),
        "label_histogram": histogram(features, LABEL, label_scopes()).orderBy(
            "scope", "bin"
        ),
        "label_density": density_curve(features, LABEL, label_scopes()).orderBy(
            "scope", "point"
        ),
        "first_distinct_labels": first_distinct(features, LABEL, "episode_id"),
        "positive_label_sample": positive_label_sample(features),
    }


def label_sections(features: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Build the label report for a training run, keyed by ``section`` and ``position``.

    ``histogram`` and ``density`` give a ``value`` for each ``age``; they and ``positive_sample`` cover all rows.
    ``test_labels`` has the first distinct labels of the test set, and ``train_labels`` those of the train and
    validation sets. ``label_counts`` is the output of ``count_labels`` for ``features``.
    """
    all_scope = {"all": F.lit(True)}
    is_test = F.col("split") == TEST

    def get_first_labels(df: DataFrame) -> DataFrame:
        return first_distinct(df, LABEL, "episode_id").withColumnRenamed(LABEL, "label")

    sections = {
        **distribution_sections(label_counts, all_scope, "age", weight="rows"),
        "positive_sample": positive_label_sample(features).withColumnRenamed(
            LABEL, "age"
        ),
        "train_labels": get_first_labels(label_counts.filter(~is_test)),
        "test_labels": get_first_labels(label_counts.filter(is_test)),
    }
    return union_with_labels(sections, "section")


def distribution_sections(
    df: DataFrame, scope: dict[str, Column], age_column: str, weight: str | None = None
) -> dict[str, DataFrame]:
    """Return the label's ``histogram`` and ``density`` for one scope, with a ``value`` per ``position`` and age."""
    histogram_df = histogram(df, LABEL, scope, weight=weight)
    density_df = density_curve(df, LABEL, scope, weight=weight)
    return {
        "histogram": histogram_df.selectExpr(
            "bigint(bin) AS position",
            f"lower_edge AS {age_column}",
            "double(row_count) AS value",
        ),
        "density": density_df.selectExpr(
            "bigint(point) AS position", f"x AS {age_column}", "density AS value"
        ),
    }


def age_by_title(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute age-at-airing statistics for every title that has episodes."""
    ages = with_age(count_airings(movies, episodes).filter("title IS NOT NULL"))
    stats = describe(ages, LABEL, ["title"], weight="episodes")
    return stats.selectExpr(
        "title", "value_count AS episode_count", "zero_percent", *STATISTICS
    )
