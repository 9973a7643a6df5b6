"""Validation of the two wide tables: land parcels and network connections.

Both are wide typed tables.  A row the models cannot take (a null feature,
an out-of-range label) is kept apart with a reason rather than filled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import INT_TEXT

COVER_KEY = "plot_id"
COVER_LABEL = "Cover_Type"
COVER_CLASSES = list(range(1, 8))
CONNECTION_KEY = "conn_id"
CONNECTION_CATEGORICAL = ["protocol_type", "service", "flag"]
CONNECTION_LABEL = "label"


def cover_feature_names(df: DataFrame) -> list[str]:
    """The parcel features: every column but the id and the label, in table order."""
    return [c for c in df.columns if c not in (COVER_KEY, COVER_LABEL)]


def _any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns], F.lit(False))


def cover_reject_reason(df: DataFrame) -> Column:
    label = F.col(COVER_LABEL)
    in_range = (label.isNotNull() & (label.cast("double") == F.floor(label.cast("double")))
                & label.cast("double").between(min(COVER_CLASSES), max(COVER_CLASSES)))
    return (F.when(_any_null(cover_feature_names(df)), F.lit("null_feature"))
            .when(~in_range, F.lit("label_out_of_range")))


def load_cover_plots(plots: DataFrame) -> DataFrame:
    """Valid parcels: all features present and a label from 1 to 7, cast to double."""
    features = cover_feature_names(plots)
    return (plots.where(cover_reject_reason(plots).isNull())
            .select(COVER_KEY, *features, F.col(COVER_LABEL).cast("double").alias(COVER_LABEL)))


def rejected_cover_plots(plots: DataFrame) -> DataFrame:
    reason = cover_reject_reason(plots)
    return plots.where(reason.isNotNull()).select(COVER_KEY, reason.alias("reason"))


def parse_parcel_lines(lines: DataFrame, n_features: int) -> DataFrame:
    """``line, plot_id, features`` of CSV lines with an id and ``n_features`` 32-bit integers; nulls for other lines."""
    whole = F.col("value").rlike(rf"^{INT_TEXT}(?:,{INT_TEXT}){{{n_features}}}\z")
    fields = F.when(whole, F.split("value", ","))
    parsed = lines.select(F.col("value").alias("line"), F.get(fields, 0).try_cast("bigint").alias("plot_id"),
                          F.transform(F.slice(fields, 2, n_features), lambda x: x.try_cast("int").cast("double")).alias("features"))
    good = F.col("plot_id").isNotNull() & F.forall("features", lambda x: x.isNotNull())
    return parsed.select("line", F.when(good, F.col("plot_id")).alias("plot_id"), F.when(good, F.col("features")).alias("features"))


def connection_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != CONNECTION_KEY]


def connection_numeric_names(df: DataFrame) -> list[str]:
    """Numeric connection features in table order (every column but id, categories, label)."""
    skip = {CONNECTION_KEY, CONNECTION_LABEL, *CONNECTION_CATEGORICAL}
    return [c for c in df.columns if c not in skip]


def load_connections(conns: DataFrame) -> DataFrame:
    """Connection records with no null in any column after the id."""
    return conns.where(~_any_null(connection_columns(conns)))


def rejected_connections(conns: DataFrame) -> DataFrame:
    nulls = [F.when(F.col(c).isNull(), F.lit(c)) for c in connection_columns(conns)]
    return (conns.where(_any_null(connection_columns(conns)))
            .select(CONNECTION_KEY,
                    F.concat(F.lit("null:"), F.concat_ws(",", *nulls)).alias("reason")))
