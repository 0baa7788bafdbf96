"""Explicit schemas for all tables that the jobs read or write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


MOVIES = struct(movie_id=BIGINT, title=STRING, release_year=INT, additional_info=STRING)
EPISODES = struct(
    episode_id=BIGINT,
    movie_id=BIGINT,
    episode_title=STRING,
    episode_number=STRING,
    release_year=INT,
)

STAGED_MOVIES = struct(
    row_no=BIGINT, **get_column_types(MOVIES), exported_at=TimestampType()
)
STAGED_EPISODES = struct(
    row_no=BIGINT, **get_column_types(EPISODES), exported_at=TimestampType()
)

LISTING_FILES = struct(file_id=BIGINT, file_name=STRING, content=BinaryType())
LISTING_LINES = struct(line_no=BIGINT, feed=STRING, line=STRING)
CSV_LINES = struct(line_id=BIGINT, delivery_id=BIGINT, file_name=STRING, line=STRING)

FEATURES = struct(
    episode_id=BIGINT,
    movie_id=BIGINT,
    release_year_episode=DOUBLE,
    episode_number=STRING,
    release_year_movie=DOUBLE,
    season=DOUBLE,
    episode=DOUBLE,
    movie_age=DOUBLE,
    title_freq_enc=DOUBLE,
    episode_title_freq_enc=DOUBLE,
)
LABEL = "movie_age"

_VECTOR = ArrayType(DOUBLE)
LAYER = struct(
    kind=STRING,
    activation=STRING,
    rate=DOUBLE,
    kernel=ArrayType(_VECTOR),
    bias=_VECTOR,
    gamma=_VECTOR,
    beta=_VECTOR,
    moving_mean=_VECTOR,
    moving_variance=_VECTOR,
)
MODELS = struct(model_name=STRING, inputs=ArrayType(STRING), layers=ArrayType(LAYER))
PREPARATION_REPORT = struct(
    section=STRING,
    position=BIGINT,
    movie_id=BIGINT,
    episode_id=BIGINT,
    title=STRING,
    episode_title=STRING,
    episode_number=STRING,
    release_year_movie=DOUBLE,
    release_year_episode=DOUBLE,
    movie_age=DOUBLE,
    value=DOUBLE,
)

INPUT_TABLES = {
    "listing_files": LISTING_FILES,
    "listing_lines": LISTING_LINES,
    "csv_lines": CSV_LINES,
    "movies": MOVIES,
    "episodes": EPISODES,
    "staged_movies": STAGED_MOVIES,
    "staged_episodes": STAGED_EPISODES,
    "feature_rows": FEATURES,
    "stored_models": MODELS,
}


def require_label(columns: list[str]) -> None:
    if LABEL not in columns:
        raise KeyError(f"the label column {LABEL!r} is missing from {columns}")
