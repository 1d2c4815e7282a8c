"""Publish deliveries of score files, but refuse those with too many invalid lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.wordcount import dedup_deliveries
from linemill.session import new_work_dir
from linemill.sinks.text import check_no_overlap
from linemill.sources.score_records import parse_record_fields

PUBLISHED = "byte_offset BIGINT, name STRING, age INT, sex STRING, score INT, file_path STRING"


@dataclass
class ScoreDeliveries:
    """A published table of score records with one partition per delivered file.

    A delivery is accepted if at most one in ``lines_per_error`` of its lines is
    invalid.  Then it replaces what was published of the same file before;
    otherwise that stays as it was.  No delivery affects another.
    """

    table: str  #: folder of the published records
    quarantine: str  #: folder of the invalid lines, one sub-folder per load
    lines_per_error: int = 200

    def load(self, lines: DataFrame, name: str) -> DataFrame:
        """Publish ``lines`` (``file_path, byte_offset, line``) and report the refused deliveries.

        ``name`` names the load in the quarantine, which gets the invalid lines of
        all deliveries with path, offset and reason; loading under a name again
        replaces them.  Returns ``file_path, n_lines, n_invalid``.  Lines are parsed
        once; what is counted, published and set aside is read from that result.
        """
        spark = lines.sparkSession
        check_no_overlap(spark, self.quarantine, [self.table])
        parsed = parse_record_fields("line")
        stage = f"{new_work_dir(spark, 'deliveries')}/parsed"
        dedup_deliveries(lines).select(
            "file_path", "byte_offset", parsed["name"].alias("name"), parsed["age"].alias("age"),
            parsed["sex"].alias("sex"), parsed["score"].alias("score"), parsed["reason"].alias("reason"),
            F.when(~parsed["valid"], F.col("line")).alias("line")).write.parquet(stage)
        staged = spark.read.parquet(stage)

        invalid = F.col("reason").isNotNull()
        refused = (
            staged.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(invalid).alias("n_invalid"))
            .where(F.col("n_invalid") * self.lines_per_error > F.col("n_lines")))
        staged.where(invalid).select("file_path", "byte_offset", "line", "reason").write.mode("overwrite").parquet(
            f"{self.quarantine}/{name}")
        # Ranges keep a file's records together and split a large file over several tasks.
        (staged.where(~invalid).join(refused, "file_path", "left_anti")
         .select("byte_offset", "name", "age", "sex", "score", "file_path")
         .repartitionByRange("file_path", "byte_offset")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_path").parquet(self.table))
        return refused

    def records(self, spark: SparkSession) -> DataFrame:
        """The published records."""
        return spark.read.schema(PUBLISHED).parquet(self.table).select(
            "file_path", "byte_offset", "name", "age", "sex", "score")
