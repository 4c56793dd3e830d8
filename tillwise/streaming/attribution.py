"""Monthly channel attribution from a stream of completed journeys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwise.operators.attribution import removal_effects
from tillwise.operators.journeys import transition_counts
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import FILES_PER_BATCH, Source, read_parquet_stream
from tillwise.streaming.runner import upsert_streaming_aggregates

MONTH_COLUMN = "month_start"


def stream_attribution(
    spark: SparkSession,
    journeys: Source,
    output: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> KeyedTable:
    """Incrementally update each month's removal effects.

    Journeys are stored only as transition counts, in `<output>/counts`. Each batch recomputes attribution
    for the months whose counts changed and upserts it into `<output>/attribution`.
    """
    journeys_df = read_parquet_stream(
        spark, journeys, SCHEMAS["journeys"], files_per_batch
    )
    monthly_df = journeys_df.withColumn(
        MONTH_COLUMN, expr("trunc(date(started_at), 'month')")
    )
    attribution_table = KeyedTable(
        spark,
        f"{output}/attribution",
        [MONTH_COLUMN, "channel"],
        f"{MONTH_COLUMN} date, channel string, touches bigint, removal_effect double, share double",
    )

    def recompute(counts_table: KeyedTable, changed_df: DataFrame) -> None:
        edges_df = counts_table.read().join(
            changed_df.select(MONTH_COLUMN), MONTH_COLUMN, "left_semi"
        )
        attribution_table.upsert(removal_effects(edges_df, [MONTH_COLUMN]))

    edges_df = transition_counts(monthly_df, [MONTH_COLUMN])
    upsert_streaming_aggregates(
        edges_df, [MONTH_COLUMN, "src", "dst"], f"{output}/counts", every, recompute
    )
    return attribution_table
