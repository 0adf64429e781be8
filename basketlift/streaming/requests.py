"""Answer recommendation requests as they arrive, with a fitted model held fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlift.operators.recommender import ANSWER_COLUMNS, FactorRecommender, recommend_top_k
from basketlift.session import child_names, finished_attempt, written_once


def start_request_stream(
    model: FactorRecommender, request_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
):
    """Answer each micro-batch of requests; a retried batch keeps the answers that it has."""

    def write(batch: DataFrame, batch_id: int) -> None:
        written_once(batch.sparkSession, f"{sink}/batch={batch_id}", lambda: recommend_top_k(model, batch))

    writer = request_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def answered_requests(spark: SparkSession, sink: str) -> DataFrame:
    found = [finished_attempt(spark, f"{sink}/{name}") for name in child_names(spark, sink) if name.startswith("batch=")]
    complete = [path for path in found if path]
    if not complete:
        return spark.createDataFrame([], "request_id long, rank int, stockcode string, score double, source string")
    return spark.read.parquet(*complete).select(*ANSWER_COLUMNS)
