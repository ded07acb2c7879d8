"""Save and load fitted corpus models, so that every batch of a corpus is scored by the same model.

A model file is a NumPy archive of plain arrays plus a JSON manifest describing the model's structure. Unlike a pickle,
it contains no code, so loading it executes none.
"""

from __future__ import annotations

import json
from dataclasses import is_dataclass
from io import BytesIO
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from liftline.llm.chain_crf import ChainCrf
from liftline.llm.char_tagger import Tagger
from liftline.llm.language import LanguageModel
from liftline.llm.lattice import PieceTrie
from liftline.llm.licenses import LicenseModel
from liftline.llm.quality_neighbours import NeighbourVoting, QualityModel
from liftline.llm.samples import SampleLimit
from liftline.llm.toxicity import ToxicityModel
from liftline.sources import files

Model = LanguageModel | LicenseModel | QualityModel | Tagger | ToxicityModel

_SERIALIZABLE_CLASSES = (
    LanguageModel,
    LicenseModel,
    QualityModel,
    Tagger,
    ToxicityModel,
    ChainCrf,
    NeighbourVoting,
    SampleLimit,
)
_BUILDERS = {
    cls.__name__: cls for cls in (*_SERIALIZABLE_CLASSES, list, tuple, frozenset)
}


def _serialize(value: Any, arrays: list[np.ndarray]) -> Any:
    """Convert ``value`` to a JSON-compatible form. Its arrays are appended to ``arrays`` and referenced by index."""
    type_name = type(value).__name__
    if isinstance(value, np.ndarray | pd.Index):
        arrays.append(np.asarray(value))
        return {"array" if isinstance(value, np.ndarray) else "index": len(arrays) - 1}
    if isinstance(value, PieceTrie):
        return {"pieces": [piece.hex() for piece in value.pieces]}
    if isinstance(value, _SERIALIZABLE_CLASSES):
        fields = vars(value) if is_dataclass(value) else value._asdict()
        return {
            "kind": type_name,
            "fields": {
                name: _serialize(field, arrays) for name, field in fields.items()
            },
        }
    if isinstance(value, list | tuple | frozenset):
        return {
            "kind": type_name,
            "items": [_serialize(item, arrays) for item in value],
        }
    return value


def _deserialize(node: Any, arrays: list[np.ndarray]) -> Any:
    match node:
        case {"array": idx}:
            return arrays[idx]
        case {"index": idx}:
            return pd.Index(arrays[idx])
        case {"pieces": pieces}:
            return PieceTrie(list(map(bytes.fromhex, pieces)))
        case {"kind": type_name, "fields": fields} if type_name in _BUILDERS:
            return _BUILDERS[type_name](
                **{name: _deserialize(field, arrays) for name, field in fields.items()}
            )
        case {"kind": type_name, "items": items} if type_name in _BUILDERS:
            return _BUILDERS[type_name](_deserialize(item, arrays) for item in items)
        case dict():
            raise ValueError(
                f"No corpus model has a part of the kind {node.get('kind')}"
            )
    return node


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new file on any file system accessible to the session. Fails if the file already exists."""
    arrays, buffer = [], BytesIO()
    manifest = json.dumps(_serialize(model, arrays)).encode()
    np.savez_compressed(buffer, *arrays, outline=np.frombuffer(manifest, np.uint8))
    files.write_bytes(spark, path, buffer.getvalue())


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. Its predictions are identical to the original model's."""
    with np.load(BytesIO(files.read_bytes(spark, path)), allow_pickle=False) as archive:
        arrays = [archive[f"arr_{idx}"] for idx in range(len(archive) - 1)]
        return _deserialize(json.loads(archive["outline"].tobytes()), arrays)
