"""Written tables of one job run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir


class RunOutputs:
    """Writes a job's tables under one run folder and reads them back.

    Reading a written table back cuts the lineage: later stages start from
    files on shared storage, so the loss of an executor does not replay the
    whole job.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = (root or work_dir(spark, job)).rstrip("/")
        self.written: dict[str, str] = {}
        self._held: list[DataFrame] = []

    def hold(self, df: DataFrame, level=None) -> DataFrame:
        """Persist ``df`` for the rest of the run; :meth:`release` frees it."""
        from pyspark import StorageLevel
        df = df.persist(level or StorageLevel.MEMORY_AND_DISK)
        self._held.append(df)
        return df

    def release(self) -> None:
        """Unpersist everything held.  Results read back from files stay valid."""
        for df in self._held:
            df.unpersist()
        self._held.clear()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              read_back: bool = True) -> DataFrame | None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.written[name] = self.path(name)
        return self.read(name) if read_back else None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_accepted(self, name: str, parsed: DataFrame, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
        """Write both sides of one parse, ``name`` and ``rejected_<name>``; returns the accepted rows."""
        parsed.persist()
        self.write(f"rejected_{name}", rejected, read_back=False)
        result = self.write(name, accepted)
        parsed.unpersist()
        return result
