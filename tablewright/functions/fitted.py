"""Base class for the library's fitted Spark ML stages."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage whose fitted state is stored as a small JSON document.

    It can be saved and loaded like any Spark ML model, standalone or in a ``PipelineModel``.
    """

    fitted = Param(Params._dummy(), "fitted", "the fitted values")

    def __init__(self, fitted: Any = None) -> None:
        super().__init__()
        self._set(fitted=fitted)

    @property
    def _values(self) -> Any:
        return self.getOrDefault(self.fitted)
