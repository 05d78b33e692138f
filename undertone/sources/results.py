"""Writing results as Parquet tables partitioned by corpus."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from undertone.columns import quoted
from undertone.session import run_concurrently
from undertone.sources.storage import make_unique_path


@dataclass(frozen=True)
class ResultFolder:
    """An output folder with one table per subfolder. Writes are idempotent.

    Writes use dynamic partition overwrite, replacing only the partitions present in the data.
    With ``whole_tables``, the entire table is overwritten, so no rows from earlier runs remain.
    """

    path: str
    whole_tables: bool = False

    def write(
        self, name: str, df: DataFrame, by: Sequence[str] = ("corpus",)
    ) -> DataFrame:
        """Write ``df`` partitioned by the ``by`` columns, and read the table back."""
        location = f"{self.path}/{name}"
        (
            df.write.mode("overwrite")
            .option(
                "partitionOverwriteMode", "static" if self.whole_tables else "dynamic"
            )
            .partitionBy(*by)
            .parquet(location)
        )
        return read_by_corpus(df.sparkSession, location, df.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame], by: Sequence[str] = ("corpus",)
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently and read them back."""
        spark = next(iter(tables.values())).sparkSession
        writes = [partial(self.write, name, df, by) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(spark, writes)))

    def write_text(self, name: str, lines: DataFrame) -> None:
        """Write a single-column DataFrame as text, overwriting any output with the same name."""
        lines.write.mode("overwrite").text(f"{self.path}/{name}")


def resolve_result_folder(
    spark: SparkSession,
    output_dir: str | None,
    job_name: str,
    whole_tables: bool = False,
) -> ResultFolder:
    """Return a ``ResultFolder`` at ``output_dir``, or a unique shared path named after the job."""
    return ResultFolder(output_dir or make_unique_path(spark, job_name), whole_tables)


def read_by_corpus(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table partitioned by corpus, with its columns in ``schema`` order."""
    df = restore_empty_corpus(spark.read.schema(schema).parquet(location))
    return df.select(*map(quoted, schema.names))


def restore_empty_corpus(df: DataFrame) -> DataFrame:
    """Restore empty partition values, which Spark reads as null; ``corpus`` is never null."""
    return df.withColumn("corpus", coalesce("corpus", lit("")))
