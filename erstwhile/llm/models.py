"""Persistence for trained models and indexes, so that later jobs can reuse them without refitting.

A model is stored as a directory with its arrays in one NumPy archive, its large tables as Parquet,
and a JSON manifest. The manifest is written last, so a directory without one is not a valid model.
Nothing is pickled, so loading never executes code from the directory.
"""

from __future__ import annotations

import io
import json
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from erstwhile.errors import StoreError
from erstwhile.llm.bilstm import Network
from erstwhile.llm.cells import Cells
from erstwhile.llm.cluster import stage
from erstwhile.llm.hmm import HiddenMarkovModel
from erstwhile.llm.label_model import LabelModel
from erstwhile.llm.language_id import LanguageIdentifier
from erstwhile.llm.language_model import LanguageModel, RareWords, Symbols
from erstwhile.llm.neighbours import VectorIndex
from erstwhile.llm.pii import PiiTagger
from erstwhile.llm.texts import Texts
from erstwhile.llm.toxicity import ToxicityClassifier
from erstwhile.llm.voters import Lexicon, Panel, Pattern, TermSet
from erstwhile.sources.files import FileSystem

Model = (
    LanguageIdentifier | LanguageModel | PiiTagger | ToxicityClassifier | VectorIndex
)

_COMPONENT_CLASSES = (
    Cells,
    HiddenMarkovModel,
    LabelModel,
    Lexicon,
    Network,
    Panel,
    Pattern,
    RareWords,
    Symbols,
    TermSet,
    Texts,
)
_CLASS_REGISTRY = {cls.__name__: cls for cls in (*Model.__args__, *_COMPONENT_CLASSES)}
_DESCRIPTION, _ARRAYS = "model.json", "arrays.npz"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` and a copy of every table it references to a new or empty directory."""
    fs, arrays = FileSystem(spark, path), {}
    if fs.names(fs.root):
        raise StoreError(f"{path} is not empty")

    def serialize(value: object, name: str) -> object:
        if isinstance(value, DataFrame):
            stage(value, f"{fs.root}/{name}")
            return {"table": name}
        if isinstance(value, np.ndarray):
            arrays[name] = value
            return {"array": name}
        if isinstance(value, pa.Array):
            return {"strings": serialize(Texts.of(value), name)}
        if isinstance(value, list | tuple):
            return [
                serialize(item, f"{name}.{index}") for index, item in enumerate(value)
            ]
        if type(value) in _CLASS_REGISTRY.values():
            field_names = [field.name for field in fields(value)]
            field_specs = {
                attr: serialize(getattr(value, attr), f"{name}.{attr}")
                for attr in field_names
            }
            return {"kind": type(value).__name__, "parts": field_specs}
        return value.item() if isinstance(value, np.generic) else value

    manifest = json.dumps(serialize(model, "model"), indent=1)
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    fs.create(f"{fs.root}/{_ARRAYS}", archive.getvalue())
    fs.create_text(f"{fs.root}/{_DESCRIPTION}", manifest)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. It produces the same results as the original."""
    fs = FileSystem(spark, path)
    if not fs.exists(f"{fs.root}/{_DESCRIPTION}"):
        raise StoreError(f"{path} holds no complete model")
    arrays = np.load(io.BytesIO(fs.read(f"{fs.root}/{_ARRAYS}")))

    def deserialize(spec: object) -> object:
        match spec:
            case {"table": name}:
                return spark.read.parquet(f"{fs.root}/{name}")
            case {"array": name}:
                return arrays[name]
            case {"strings": texts}:
                return deserialize(texts).to_arrow()
            case {"kind": class_name, "parts": field_specs}:
                return _CLASS_REGISTRY[class_name](
                    **{name: deserialize(value) for name, value in field_specs.items()}
                )
            case list():
                return tuple(map(deserialize, spec))
        return spec

    return deserialize(json.loads(fs.read_text(f"{fs.root}/{_DESCRIPTION}")))
