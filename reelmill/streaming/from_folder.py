"""Streaming jobs over a data directory whose tables receive new Parquet files."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reelmill.learning.training import DEEP
from reelmill.session import clone_session
from reelmill.sources.inputs import read_input, stream_input
from reelmill.sources.models import load_network
from reelmill.streaming import jobs
from reelmill.streaming.sinks import StreamJob

# Spark keeps one state store per shuffle partition. A few hundred year keys need only a few, regardless of cluster size.
YEAR_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class FolderStreams:
    """Builds a streaming job from the tables in ``data_dir``. Reusing ``output`` resumes from its checkpoint."""

    spark: SparkSession
    data_dir: str
    output: str
    files_per_batch: int | None = None

    def _stream(self, table_name: str) -> DataFrame:
        return stream_input(self.spark, self.data_dir, table_name, self.files_per_batch)

    def _fixed(self, table_name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, table_name)

    def parse_listing(self) -> StreamJob:
        return jobs.parse_lines(self._stream("listing_lines"), self.output)

    def year_counts(self) -> StreamJob:
        streams = replace(
            self,
            spark=clone_session(
                self.spark, {"spark.sql.shuffle.partitions": YEAR_STATE_PARTITIONS}
            ),
        )
        return jobs.count_years(
            streams._stream("movies"), streams._stream("episodes"), self.output
        )

    def episodes_per_title(self) -> StreamJob:
        return jobs.count_titles(
            self._stream("episodes"), self._fixed("movies"), self.output
        )

    def dedupe_episodes(self) -> StreamJob:
        return jobs.deduplicate_episodes(self._stream("staged_episodes"), self.output)

    def link_episodes(self) -> StreamJob:
        return jobs.link_episodes(
            self._stream("staged_movies"), self._stream("staged_episodes"), self.output
        )

    def daily_violations(self) -> StreamJob:
        loaded_ids, staged_ids = (
            self._fixed(name).select("movie_id") for name in ("movies", "staged_movies")
        )
        return jobs.count_daily_violations(
            self._stream("staged_episodes"), loaded_ids.union(staged_ids), self.output
        )

    def upsert_movies(self) -> StreamJob:
        return jobs.upsert_movies(
            self._stream("staged_movies"), self._fixed("movies"), self.output
        )

    def score(self) -> StreamJob:
        network = load_network(self._fixed("stored_models"), DEEP.name)
        return jobs.score_rows(self._stream("feature_rows"), network, self.output)
