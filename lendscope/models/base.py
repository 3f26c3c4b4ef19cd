"""Shared parameter plumbing for the custom stages: fitted statistics are kept
as one JSON-text Param so that DefaultParamsWriter persists them."""

from __future__ import annotations

import json

from pyspark.ml.param import Param, Params, TypeConverters


class HasStats(Params):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON text", typeConverter=TypeConverters.toString)

    def _stats(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))

    def _set_stats(self, value: dict) -> None:
        self._set(stats=json.dumps(value))


class HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns", typeConverter=TypeConverters.toListString)
    textCols = Param(Params._dummy(), "textCols", "text input columns", typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)

    def getTextCols(self) -> list[str]:
        return self.getOrDefault(self.textCols)

    def getOutputCol(self) -> str:
        return self.getOrDefault(self.outputCol)


def copy_params(src: Params, dst: Params) -> None:
    for p in src.params:
        if src.isSet(p) or src.hasDefault(p):
            if dst.hasParam(p.name):
                dst._set(**{p.name: src.getOrDefault(p)})
