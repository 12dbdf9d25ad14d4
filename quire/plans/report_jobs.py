"""Report rows assembled from the stored model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.prompts import assemble_reports
from quire.session import new_output_dir, write_and_read
from quire.sources.tables import read_table


def article_report_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's latest summary, risks, controls and test procedures in
    one row that names what is still missing; written, returned read back."""
    reports = assemble_reports(read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "llm_responses"))
    return write_and_read(reports, new_output_dir(spark, "article_reports"))
