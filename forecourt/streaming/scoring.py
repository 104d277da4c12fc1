"""Streaming price prediction for incoming US ads."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from forecourt.models.prices import AD_FEATURE_FIELDS, estimate_ad_prices
from forecourt.operators.messages import decode_us_ads
from forecourt.sources.tables import AppendTable
from forecourt.streaming.runs import StreamJob, StreamRun
from forecourt.streaming.sinks import to_table


def start_price_scoring(
    messages: DataFrame, model_path: str, output: str, run: StreamRun
) -> StreamJob:
    """Score ads with a non-null ID using a saved model, and append their listed price and predicted ``fair_price``."""
    ads = decode_us_ads(messages, ["id", "price", *AD_FEATURE_FIELDS]).dropna(
        subset=["id"]
    )
    scored = estimate_ad_prices(PipelineModel.load(model_path), ads).select(
        "msg_offset", "id", "price", "fair_price"
    )
    return to_table(
        scored, AppendTable(messages.sparkSession, output, scored.schema), run
    )
