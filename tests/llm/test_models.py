"""Round-trip tests for saving and loading models."""

from dataclasses import asdict

import numpy as np
import pytest

from monthmill.llm.language import LanguageModel, LanguageSettings
from monthmill.llm.models import load_model, save_model
from monthmill.llm.quality import QualityModel, QualitySettings
from monthmill.llm.toxicity import ToxicityModel, ToxicitySettings

WEIGHTS = np.random.default_rng(1).normal(size=(4, 2)).astype(np.float32)
MODELS = [
    QualityModel(QualitySettings(bits=2), WEIGHTS[:, 0], -0.1),
    ToxicityModel(
        ToxicitySettings(bits=2, dimensions=2), WEIGHTS, WEIGHTS[:2], WEIGHTS[3]
    ),
    LanguageModel(LanguageSettings(bits=2), ["en", "日本語"], WEIGHTS[0], WEIGHTS),
]


@pytest.mark.parametrize("number", range(len(MODELS)))
def test_model_round_trips_and_load_rejects_wrong_type(spark, tmp_path, number):
    model = MODELS[number]
    location = str(tmp_path / "model.npz")
    save_model(spark, model, location)
    loaded = load_model(spark, type(model), location)
    np.testing.assert_equal(asdict(loaded), asdict(model))
    assert loaded.settings == model.settings
    with pytest.raises(ValueError, match=type(model).__name__):
        load_model(spark, type(MODELS[number - 1]), location)
