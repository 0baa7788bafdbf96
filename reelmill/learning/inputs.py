"""Convert feature rows to numeric feature vectors and labels for the network."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelmill.functions.episodes import decimal_or_zero
from reelmill.schemas import LABEL, require_label

KEY_COLUMN = "episode_id"
ID_COLUMNS = ("episode_id", "movie_id")


def get_feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> tuple[str, ...]:
    """Return all columns except the label and ``exclude``, in schema order. Raise KeyError if the label is missing."""
    require_label(df.columns)
    if unknown_columns := set(exclude) - set(df.columns):
        raise ValueError(f"cannot exclude {sorted(unknown_columns)}: no such columns")
    return tuple(name for name in df.columns if name != LABEL and name not in exclude)


def cast_to_doubles(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Cast columns to double. Strings that are not unsigned decimals become 0; nulls are preserved."""
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return [
        (
            decimal_or_zero(F.col(name))
            if name in string_columns
            else F.col(name).cast("double")
        )
        for name in columns
    ]


def assemble_features_and_label(
    df: DataFrame, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return each row's key, ``features`` array, ``label``, and a ``complete`` flag (true if no feature is null)."""
    features = F.array(*cast_to_doubles(df, get_feature_columns(df, exclude)))
    vectors_df = df.select(
        KEY_COLUMN, features.alias("features"), F.col(LABEL).alias("label")
    )
    return vectors_df.withColumn(
        "complete", F.forall("features", lambda value: value.isNotNull())
    )
