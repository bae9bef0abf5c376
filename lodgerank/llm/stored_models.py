"""Save and load fitted text models, so a model fitted once on a trusted corpus can be reused on later batches.

A model is stored as a Parquet table of its arrays, serialized in NumPy's ``.npy`` format and split into chunks.
Nothing is pickled, so loading cannot execute stored code. Each save adds a version, and a failed save leaves the
previous one current. Counts too large to broadcast are extra rows of the same table and are never collected.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from lodgerank.llm.bit_mixer import BitMixer
from lodgerank.llm.language import LanguageIdentifier
from lodgerank.llm.language_model import ContextMixingModel
from lodgerank.session import create_small_df
from lodgerank.sources.folders import Folder
from lodgerank.sources.outputs import Output

_LANGUAGES = "language_identifier"
_MIXER = "context_mixing_model"
_PART_BYTES = 1 << 20


def save_language_identifier(
    spark: SparkSession, model: LanguageIdentifier, model_dir: str
) -> None:
    """Save the model as ``language_identifier`` in ``model_dir``."""
    _save_model(Folder(spark, model_dir) / _LANGUAGES, vars(model))


def load_language_identifier(spark: SparkSession, model_dir: str) -> LanguageIdentifier:
    """Load the latest language identifier from ``model_dir``. Raises ``FileNotFoundError`` if there is none."""
    arrays = _load_arrays(Output(Folder(spark, model_dir) / _LANGUAGES).read())
    languages = tuple(arrays["languages"].tolist())
    temperature = arrays["temperature"].item()
    return LanguageIdentifier(languages, arrays["idf"], arrays["weights"], temperature)


def save_context_mixing_model(
    spark: SparkSession, model: ContextMixingModel, model_dir: str
) -> None:
    """Save the model as ``context_mixing_model`` in ``model_dir``."""
    _save_model(Folder(spark, model_dir) / _MIXER, vars(model.mixer), model.lines)


def load_context_mixing_model(
    spark: SparkSession, model_dir: str
) -> ContextMixingModel:
    """Load the latest context-mixing model from ``model_dir``. Raises ``FileNotFoundError`` if there is none."""
    model_df = Output(Folder(spark, model_dir) / _MIXER).read()
    arrays = _load_arrays(model_df)
    if "lines" not in arrays:
        raise ValueError(
            f"the model in {model_dir} has counts without their contexts; fit and save it again"
        )
    mixer = BitMixer(
        tuple(arrays.pop("orders").tolist()), pd.Index(arrays.pop("lines")), **arrays
    )
    lines = (
        model_df.where("name IS NULL").select("line", "followers")
        if "line" in model_df.columns
        else None
    )
    return ContextMixingModel(mixer, lines)


def _save_model(
    folder: Folder, arrays: Mapping[str, ArrayLike], counts_df: DataFrame | None = None
) -> None:
    chunks_df = create_small_df(
        folder.spark,
        _serialize_arrays(arrays),
        "name string, start long, content binary",
    )
    Output(folder).write(
        chunks_df
        if counts_df is None
        else chunks_df.unionByName(counts_df, allowMissingColumns=True)
    )


def _serialize_arrays(
    arrays: Mapping[str, ArrayLike],
) -> Iterator[tuple[str, int, bytes]]:
    for name, array in arrays.items():
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        content = buffer.getvalue()
        for start in range(0, len(content), _PART_BYTES):
            yield name, start, content[start : start + _PART_BYTES]


def _load_arrays(model_df: DataFrame) -> dict[str, np.ndarray]:
    buffers = defaultdict(bytearray)
    for chunk in (
        model_df.where("name IS NOT NULL").toArrow().sort_by("start").to_pylist()
    ):
        buffers[chunk["name"]] += chunk["content"]
    return {
        name: np.load(io.BytesIO(content), allow_pickle=False)
        for name, content in buffers.items()
    }
