"""Validate primary key, foreign key and check constraints with Spark, since Parquet tables do not enforce them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.joins import lookup_join
from reelmill.operators.sizing import materialize_for_join

# Duplicates of a row are expanded in chunks of at most this size, which are distributed across tasks.
COPIES_PER_RUN = 2_000
LOADED = "loaded"


@dataclass(frozen=True)
class Check:
    """A check constraint: its name in reports, the outcome for violating rows, and the SQL violation predicate."""

    name: str
    outcome: str
    broken: str


@dataclass(frozen=True)
class ForeignKey:
    """A nullable column that references the parent table's key column of the same name."""

    name: str
    outcome: str
    column: str


@dataclass(frozen=True)
class Constraints:
    """A table's unique, non-null primary key, its row-level checks in order of precedence, and its foreign key."""

    key: str
    checks: tuple[Check, ...] = ()
    foreign_key: ForeignKey | None = None

    def passes_checks(self) -> Column:
        """Return a non-null boolean column indicating whether a row passes all row-level checks."""
        return F.expr(f"({_any_violation_expr(self.checks)}) IS NOT TRUE")

    def loadable(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a non-null key and pass the row-level checks."""
        return df.filter(F.col(self.key).isNotNull() & self.passes_checks())


def _any_violation_expr(checks: Sequence[Check]) -> str:
    return " OR ".join(f"({check.broken})" for check in checks) or "false"


def _flag_violations(
    df: DataFrame,
    rules: Constraints,
    parents: DataFrame | None,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> tuple[DataFrame, list[Check]]:
    """Return ``columns`` plus a flag per check and foreign key, and the checks rewritten to use those flags."""
    checks = [
        Check(check.name, check.outcome, f"_{check.name}") for check in rules.checks
    ]
    flags = [F.expr(check.broken).alias(f"_{check.name}") for check in rules.checks]
    fk = rules.foreign_key
    if fk is None:
        return df.select(*columns, *flags), checks
    parent_keys = (
        parents.select(*by, fk.column).distinct().withColumn("_has_parent", F.lit(True))
    )
    fk_check = Check(
        fk.name, fk.outcome, f"`{fk.column}` IS NOT NULL AND _has_parent IS NULL"
    )
    flagged = df.select(*dict.fromkeys([*columns, fk.column]), *flags)
    return lookup_join(flagged, parent_keys, [*by, fk.column]), [*checks, fk_check]


def count_violations(
    df: DataFrame,
    rules: Constraints,
    parents: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows that violate each constraint, overall or per independent catalogue identified by ``by``.

    Returns ``id_null``, ``id_repeated`` (all rows with a duplicate non-null key), a column per check and foreign
    key, and ``bad_rows``, which counts each invalid row once regardless of how many constraints it violates.
    """
    flagged, checks = _flag_violations(df, rules, parents, [*by, rules.key], by)
    per_key = flagged.groupBy(*by, F.col(rules.key).alias("_key")).agg(
        F.expr("count(*) AS _rows"),
        F.expr(f"count_if({_any_violation_expr(checks)}) AS _failed"),
        *(F.expr(f"count_if({check.broken}) AS {check.name}") for check in checks),
    )
    metrics = {
        "id_null": "if(_key IS NULL, _rows, 0)",
        "id_repeated": "if(_key IS NOT NULL AND _rows > 1, _rows, 0)",
        **{check.name: check.name for check in checks},
        "bad_rows": "if(_key IS NULL OR _rows > 1, _rows, _failed)",
    }
    return per_key.groupBy(*by).agg(
        *(F.expr(f"coalesce(sum({sql}), 0) AS {name}") for name, sql in metrics.items())
    )


def filter_valid_rows(
    df: DataFrame, rules: Constraints, parents: DataFrame | None = None
) -> DataFrame:
    """Return the rows that satisfy the row-level checks and the foreign key constraint."""
    flagged, checks = _flag_violations(df, rules, parents, df.columns)
    return flagged.filter(f"({_any_violation_expr(checks)}) IS NOT TRUE").select(
        *df.columns
    )


def assign_row_outcomes(
    df: DataFrame, rules: Constraints, order: str, parents: DataFrame | None = None
) -> DataFrame:
    """Assign each row an ``outcome``: ``null_id``, ``repeated_id``, the first violation's outcome, or ``loaded``.

    For each key, all rows except a single one with the lowest ``order`` are marked ``repeated_id``. Rows that tie on
    ``order`` must be exact duplicates. They are collapsed into one row per outcome with a ``copies`` count, so a
    heavily duplicated row costs no more than a single one. Use ``expand_copies`` to restore them.
    """
    flagged, checks = _flag_violations(df, rules, parents, df.columns)
    outcome = F.coalesce(
        *(F.when(F.expr(check.broken), check.outcome) for check in checks),
        F.lit(LOADED),
    )
    key_stats = df.groupBy(rules.key).agg(
        F.min(order).alias("_first"), F.expr("count(*) AS _rows")
    )
    duplicate_keys = materialize_for_join(
        key_stats.filter(f"`{rules.key}` IS NOT NULL AND _rows > 1").drop("_rows")
    )
    deduplicated = flagged.groupBy(*df.columns, outcome.alias("_verdict")).agg(
        F.expr("count(*) AS _copies")
    )
    reject_reason = f"if(`{rules.key}` IS NULL, 'null_id', 'repeated_id')"
    return (
        lookup_join(deduplicated, duplicate_keys, rules.key, keys_like=df)
        .selectExpr(
            "*",
            f"bigint(`{rules.key}` IS NOT NULL AND `{order}` = coalesce(_first, `{order}`)) AS _judged",
        )
        .select(
            *df.columns,
            F.expr(
                f"stack(2, _verdict, _judged, {reject_reason}, _copies - _judged) AS (outcome, copies)"
            ),
        )
        .filter("copies > 0")
    )


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, distributing heavily duplicated rows across partitions to avoid skew."""
    # Without an explicit count, Spark would size this shuffle from the collapsed rows and send all chunks to one task.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles())
    )
    return (
        df.selectExpr(
            "*", f"explode(sequence(copies, 1L, -{COPIES_PER_RUN}L)) AS _left"
        )
        .repartition(num_partitions, *df.columns, "_left")
        .selectExpr(
            "*", f"explode(sequence(1L, least(_left, {COPIES_PER_RUN}L))) AS _copy"
        )
        .drop("copies", "_left", "_copy")
    )
