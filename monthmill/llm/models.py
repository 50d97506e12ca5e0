"""Save and load trained classifiers so that later runs can score without retraining.

Models are stored as NumPy archives of arrays and JSON, so loading one never executes code.
"""

from __future__ import annotations

import io
import json
from dataclasses import asdict
from typing import get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from monthmill.llm.language import LanguageModel
from monthmill.llm.quality import QualityModel
from monthmill.llm.toxicity import ToxicityModel
from monthmill.sources.filesystem import read_bytes, write_bytes

type Model = QualityModel | ToxicityModel | LanguageModel


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model and its settings to a new file on any Spark-accessible file system."""
    fields, buffer = asdict(model), io.BytesIO()
    arrays = {
        name: value for name, value in fields.items() if isinstance(value, np.ndarray)
    }
    metadata = {name: value for name, value in fields.items() if name not in arrays}
    np.savez_compressed(
        buffer, kind=type(model).__name__, others=json.dumps(metadata), **arrays
    )
    write_bytes(spark, path, buffer.getvalue())


def load_model[Kind: Model](
    spark: SparkSession, model_class: type[Kind], path: str
) -> Kind:
    """Load a saved model. Raises ``ValueError`` if its type does not match ``model_class``."""
    arrays = dict(np.load(io.BytesIO(read_bytes(spark, path))))
    if (saved_class_name := arrays.pop("kind").item()) != model_class.__name__:
        raise ValueError(
            f"{path} holds a {saved_class_name}, not a {model_class.__name__}"
        )
    metadata = json.loads(arrays.pop("others").item())
    settings = get_type_hints(model_class)["settings"](**metadata.pop("settings"))
    return model_class(settings, **metadata, **arrays)
