"""Silver kept current from deliveries that are only ever appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.cleanse import run_time
from txnrisk.plans.appended_silver import APPENDED_SILVER_TABLE, MOST_DELIVERIES, AppendedSilver
from txnrisk.plans.corrections import correction_rows
from txnrisk.sources.lakehouse import Lakehouse
from txnrisk.streaming.landing import landing_stream
from txnrisk.streaming.sinks import run_until_caught_up, start


def append_only_silver(spark: SparkSession, source: str, prior: DataFrame, corrections: DataFrame, lakehouse: Lakehouse,
                       files_per_batch: int | None = None, most_deliveries: int = MOST_DELIVERIES) -> DataFrame:
    """Silver as readers see it after the snapshot ``prior``, the landing stream and a delivery of
    ``corrections``, each winning over what came before it.

    Each micro-batch is one delivery, named after its number. A batch that is repeated after a stop has the same
    number and is not added twice."""
    silver = AppendedSilver(lakehouse, most_deliveries=most_deliveries)
    silver.append("prior", prior, turn=0)

    def write(batch: DataFrame, batch_id: int) -> None:
        silver.append_landed(f"landing-{batch_id:08d}", batch, run_time(), turn=1)

    stream = landing_stream(spark, source, files_per_batch)
    run_until_caught_up(start(stream, write, lakehouse.path("checkpoints", APPENDED_SILVER_TABLE)))
    silver.append("corrections", correction_rows(corrections, run_time()), turn=2)
    return silver.read()
