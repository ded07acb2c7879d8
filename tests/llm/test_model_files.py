from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from liftline.llm.language import LanguageModel
from liftline.llm.lattice import PieceTrie
from liftline.llm.license_notices import TEMPLATES
from liftline.llm.licenses import LicenseTrainingConfig, train_license_model
from liftline.llm.model_files import load_model, save_model
from liftline.llm.pii import PiiTrainingConfig, train_tagger
from liftline.llm.quality_neighbours import QualityModel
from liftline.llm.samples import Sample
from liftline.llm.toxicity import ToxicityModel
from tests.llm.corpus import WORDS, junk, prose

TEXTS = [prose(seed) if seed % 2 else junk(seed // 2) for seed in range(40)]
SAMPLE = Sample(pa.array(TEXTS), np.tile(["0", "1"], 20), np.ones(40))
UNSEEN_TEXTS = pa.array(
    [None, prose(100), junk(101), "Released under the MIT License."]
)
MODEL_TRAINERS = {
    "language": lambda: LanguageModel.train(
        SAMPLE, PieceTrie([word.encode() for word in WORDS])
    ),
    "licenses": lambda: train_license_model(
        TEXTS, TEMPLATES, LicenseTrainingConfig(notices_per_family=20, steps=20)
    ),
    "quality": lambda: QualityModel.train(SAMPLE),
    "toxicity": lambda: ToxicityModel.train(SAMPLE),
}


@pytest.fixture
def path(tmp_path):
    return (tmp_path / "model.npz").as_uri()


@pytest.mark.parametrize("name", MODEL_TRAINERS)
def test_model_round_trip_preserves_predictions(spark, path, name):
    model = MODEL_TRAINERS[name]()
    save_model(spark, model, path)
    assert load_model(spark, path).predict(UNSEEN_TEXTS) == model.predict(UNSEEN_TEXTS)


def test_tagger_round_trip_preserves_spans(spark, path):
    tagger = train_tagger(TEXTS, [], PiiTrainingConfig(steps=1))
    save_model(spark, tagger, path)
    loaded = load_model(spark, path)
    np.testing.assert_equal(
        [*loaded, loaded.find_spans(UNSEEN_TEXTS)],
        [*tagger, tagger.find_spans(UNSEEN_TEXTS)],
    )


def test_load_model_rejects_arbitrary_callables(spark, path, tmp_path):
    # Craft a model file that references a builtin instead of a model class.
    np.savez(
        tmp_path / "model.npz",
        outline=np.frombuffer(b'{"kind": "print", "fields": {}}', np.uint8),
    )
    with pytest.raises(ValueError, match="print"):
        load_model(spark, path)
