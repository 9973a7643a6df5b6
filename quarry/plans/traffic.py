"""Jobs over the raw connection log: the traffic features that the clustering takes as input, and bursts of traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.bursts import describe_bursts, runs_in_slices, whole_runs
from quarry.operators.traffic import traffic_features
from quarry.plans.outputs import RunOutputs
from quarry.sources.tables import read_table
from quarry.sources.traffic import first_deliveries, rejected_records


def connection_traffic_features_job(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Two-second traffic counts and rates of every connection in the raw log.

    Writes ``rejected_records`` (those without a start time or service) and
    ``features``.  A connection that was delivered twice counts once, by its
    first record.
    """
    out = outputs or RunOutputs(spark, "connection_traffic_features_job")
    log = read_table(spark, root, "conn_log")
    required = ["started_at", "service"]
    out.write("rejected_records", rejected_records(log, required), read_back=False)
    return out.write("features", traffic_features(first_deliveries(log, required)))


def traffic_bursts_job(spark: SparkSession, root: str, min_connections: int = 20,
                       outputs: RunOutputs | None = None) -> DataFrame:
    """Bursts of at least ``min_connections`` connections against one host, with sources and error rates.

    In a burst, each connection starts at most two seconds after the one
    before it; a burst may last for hours.  Writes ``rejected_records`` (those
    without a start time), ``burst_connections`` (the connections of each
    burst by ``session_id``) and ``bursts``.  A connection that was delivered
    twice counts once, by its first record.
    """
    out = outputs or RunOutputs(spark, "traffic_bursts_job")
    log = read_table(spark, root, "conn_log")
    required = ["started_at"]
    out.write("rejected_records", rejected_records(log, required), read_back=False)
    connections = first_deliveries(log, required).select("session_id", "dst_host", "started_at", "src_host", "service", "flag")
    parts = out.write("connection_runs", runs_in_slices(connections))
    large = whole_runs(parts).where(F.col("n_connections") >= min_connections).drop("n_connections")
    members = out.write("burst_connections", parts.join(large, ["dst_host", "part_at"]).drop("part_at"))
    return out.write("bursts", describe_bursts(members))


# Expected-result SQL (DuckDB dialect).
TRAFFIC_BURSTS_SQL = """
WITH c AS (
  SELECT * FROM conn_log WHERE started_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY log_id) = 1
), marked AS (
  SELECT *, coalesce(started_at > lag(started_at) OVER h + INTERVAL 2 SECONDS, true) AS begins
  FROM c WINDOW h AS (PARTITION BY dst_host ORDER BY started_at, log_id)
), runs AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY dst_host ORDER BY started_at, log_id ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
)
SELECT dst_host, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_connections,
  count(DISTINCT src_host) AS n_src_hosts, count(DISTINCT service) AS n_services,
  count(*) FILTER (flag IN ('S0', 'S1', 'S2', 'S3')) / count(*) AS serror_rate,
  count(*) FILTER (flag = 'REJ') / count(*) AS rerror_rate
FROM runs GROUP BY dst_host, run HAVING count(*) >= 20"""
CONNECTION_TRAFFIC_FEATURES_SQL = """
WITH c AS (
  SELECT * FROM conn_log WHERE started_at IS NOT NULL AND service IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY log_id) = 1
), w AS (
  SELECT session_id, count(*) OVER h AS hn, count(*) OVER s AS sn, count(*) OVER b AS bn,
    count(*) FILTER (flag IN ('S0', 'S1', 'S2', 'S3')) OVER h AS he, count(*) FILTER (flag IN ('S0', 'S1', 'S2', 'S3')) OVER s AS se,
    count(*) FILTER (flag = 'REJ') OVER h AS hr, count(*) FILTER (flag = 'REJ') OVER s AS sr
  FROM c WINDOW
    h AS (PARTITION BY dst_host ORDER BY started_at RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW),
    s AS (PARTITION BY service ORDER BY started_at RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW),
    b AS (PARTITION BY dst_host, service ORDER BY started_at RANGE BETWEEN INTERVAL 2 SECONDS PRECEDING AND CURRENT ROW)
)
SELECT session_id, hn AS count, sn AS srv_count, he / hn AS serror_rate, se / sn AS srv_serror_rate, hr / hn AS rerror_rate,
  sr / sn AS srv_rerror_rate, bn / hn AS same_srv_rate, (hn - bn) / hn AS diff_srv_rate, (sn - bn) / sn AS srv_diff_host_rate
FROM w"""
