"""Data quality checks. Failures are returned as results rather than raised."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns expected to be non-null for every play in the history.
REQUIRED_IN_HISTORY = ("played_at", "track_name", "artist_name")


def null_counts(columns: Sequence[str] = REQUIRED_IN_HISTORY) -> Column:
    """Return an aggregate array with one `schemas.NOT_NULL_RESULTS` struct per column."""
    return F.array(
        *(
            F.struct(
                F.lit(column).alias("column_name"),
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull(column)).alias("failures"),
                (F.count(column) == F.count("*")).alias("passed"),
            )
            for column in columns
        )
    )


def check_not_null(
    df: DataFrame, columns: Sequence[str] = REQUIRED_IN_HISTORY
) -> DataFrame:
    """Return one row per column with its null count, in a single scan of `df`."""
    return df.agg(null_counts(columns).alias("results")).select(F.inline("results"))


def build_data_dictionary(
    metadata: DataFrame,
    df: DataFrame,
    tested_columns: Sequence[str] = REQUIRED_IN_HISTORY,
) -> DataFrame:
    """Add a flag for `tested_columns` and `df`'s non-null counts to `Database.describe` output."""
    non_null_counts = df.agg(F.array(F.count("*"), *map(F.count, df.columns))).scalar()
    position = F.col("position")
    is_tested = (position > 0) & F.col("name").isin(*tested_columns)
    return metadata.withColumns(
        {"tested_not_null": is_tested, "n_filled": non_null_counts[position]}
    )
