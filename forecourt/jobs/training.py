"""Jobs that train and save price models so that later batch and streaming jobs can score without retraining."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from forecourt.models.prices import fit_ad_price_model, fit_ask_price_model
from forecourt.operators.messages import decode_us_export


def train_ask_price_model(listings: DataFrame, model_path: str) -> PipelineModel:
    """Train a model on dealer asking prices and save it to ``model_path``, which must not already exist."""
    model = fit_ask_price_model(listings)
    model.save(model_path)
    return model


def train_ad_price_model(export_lines: DataFrame, model_path: str) -> PipelineModel:
    """Train a model on the ad prices in a US export and save it to ``model_path``, which must not already exist."""
    model = fit_ad_price_model(decode_us_export(export_lines))
    model.save(model_path)
    return model
