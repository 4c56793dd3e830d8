"""Model scoring for a stream of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwise.models.registry import Registry
from tillwise.operators.skew import deduplicate
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import FILES_PER_BATCH, Source, read_parquet_stream
from tillwise.streaming.lateness import run_deduplicated_stream
from tillwise.streaming.runner import run_stream


def stream_scores(
    spark: SparkSession,
    requests: Source,
    output: str,
    registry: str,
    version: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lateness: str | None = None,
) -> DataFrame:
    """Write exactly one response per request, containing either a score or a rejection reason.

    The model is loaded once at startup. Responses are appended to `<output>/answers`, partitioned by
    `outcome`, so that scores and rejections are committed together. Returns all stored responses.

    If `lateness` is set (e.g. `2 hours`), older request IDs are evicted from state, late requests are
    routed through the side table `<output>/late`, and responses are stored in a keyed table. Do not switch
    between the two modes for an existing output.
    """
    model = Registry(spark, registry).load(version)
    requests_df = read_parquet_stream(
        spark, requests, SCHEMAS["score_requests"], files_per_batch
    )
    path = f"{output}/answers"

    def score(df: DataFrame) -> DataFrame:
        outcome = expr("IF(status = 'ok', 'scored', 'rejected')")
        return (
            model.answer(df.select("request_id", "body"))
            .drop("body")
            .withColumn("outcome", outcome)
        )

    if lateness:
        table = KeyedTable(
            spark,
            path,
            ["request_id"],
            score(requests_df).schema,
            cluster_by=["request_id"],
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.facts.get("batch", -1):
                table.upsert(score(batch_df), batch=batch_id)

        input_df = requests_df.select("request_id", "requested_at", "body")
        run_deduplicated_stream(
            input_df,
            "request_id",
            "requested_at",
            lateness,
            upsert_batch,
            output,
            every,
        )
        return table.read()

    # Deduplicate after scoring to shuffle small responses instead of full request bodies.
    responses_df = deduplicate(score(requests_df), "request_id")
    writer = (
        responses_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path)
    )
    run_stream(spark, writer, output, every)
    return spark.read.schema(responses_df.schema).parquet(path)
