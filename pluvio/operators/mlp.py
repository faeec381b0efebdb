"""Dense networks: the forward pass, batch prediction, and weight tables.

A network is a list of (W, b) layers with ReLU between them and a ReLU
(amount) or sigmoid (probability) output. Prediction runs in an Arrow-batched
pandas UDF: the 25 feature columns arrive as float64 vectors, one matrix
product per layer per batch. The weights are model parameters (3,777 numbers
per network, fixed by the layer sizes), shipped inside the UDF closure.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Layers = list[tuple[np.ndarray, np.ndarray]]

OUTPUT_RELU = "relu"
OUTPUT_SIGMOID = "sigmoid"


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def forward(x: np.ndarray, layers: Layers, output: str) -> np.ndarray:
    """Network output for the rows of ``x`` (n x inputs); hidden layers use ReLU."""
    h = x
    for i, (w, b) in enumerate(layers):
        z = h @ w + b
        if i < len(layers) - 1:
            h = np.maximum(z, 0.0)
        else:
            h = np.maximum(z, 0.0) if output == OUTPUT_RELU else sigmoid(z)
    return h[:, 0]


def layers_from_rows(rows: Sequence, sizes: Sequence[int]) -> Layers:
    """Build (W, b) per layer from weight rows (layer, out_unit, in_unit, weight); in_unit None is the bias.

    Checks the shape against ``sizes`` so that a bad table fails loudly.
    """
    layers: Layers = []
    for li in range(1, len(sizes)):
        n_in, n_out = sizes[li - 1], sizes[li]
        w = np.full((n_in, n_out), np.nan)
        b = np.full(n_out, np.nan)
        for r in rows:
            if r["layer"] != li:
                continue
            if r["in_unit"] is None:
                b[r["out_unit"]] = r["weight"]
            else:
                w[r["in_unit"], r["out_unit"]] = r["weight"]
        if np.isnan(w).any() or np.isnan(b).any():
            raise ValueError(f"weights of layer {li} are incomplete for sizes {list(sizes)}")
        layers.append((w, b))
    return layers


def layer_sizes(layers: Layers) -> list[int]:
    """The number of inputs and of each layer's outputs."""
    return [layers[0][0].shape[0], *[w.shape[1] for w, _ in layers]]


def layers_to_rows(layers: Layers) -> list[tuple[int, int, int | None, float]]:
    """Weight rows (layer, out_unit, in_unit, weight), biases with in_unit None."""
    out = []
    for li, (w, b) in enumerate(layers, start=1):
        n_in, n_out = w.shape
        for o in range(n_out):
            for i in range(n_in):
                out.append((li, o, i, float(w[i, o])))
            out.append((li, o, None, float(b[o])))
    return out


PREDICTION_TYPE = T.StructType(
    [T.StructField("amount", T.DoubleType()), T.StructField("prob", T.DoubleType())]
)


def predict_columns(feature_cols: Sequence[str], amount_net: Layers, rain_net: Layers) -> Column:
    """A struct column (amount, prob) from both networks; null fields where any feature is null."""
    reg = [(w.copy(), b.copy()) for w, b in amount_net]
    clf = [(w.copy(), b.copy()) for w, b in rain_net]

    @F.pandas_udf(PREDICTION_TYPE)
    def _predict(*cols: pd.Series) -> pd.DataFrame:
        x = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in cols])
        bad = np.isnan(x).any(axis=1)
        x = np.where(bad[:, None], 0.0, x)
        amount = forward(x, reg, OUTPUT_RELU)
        prob = forward(x, clf, OUTPUT_SIGMOID)
        amount = pd.array(np.where(bad, np.nan, amount), dtype="Float64")
        prob = pd.array(np.where(bad, np.nan, prob), dtype="Float64")
        amount[bad] = pd.NA
        prob[bad] = pd.NA
        return pd.DataFrame({"amount": amount, "prob": prob})

    # Marked non-deterministic so the optimizer never copies the call into each
    # later reference of its output (it would run the networks once per copy).
    return _predict.asNondeterministic()(*[F.col(c) for c in feature_cols])


def with_predictions(df: DataFrame, feature_cols: Sequence[str], amount_net: Layers, rain_net: Layers) -> DataFrame:
    """Add ``_amount`` and ``_prob`` (unrounded) from both networks."""
    out = df.withColumn("_pred", predict_columns(feature_cols, amount_net, rain_net))
    return out.withColumn("_amount", F.col("_pred.amount")).withColumn("_prob", F.col("_pred.prob")).drop("_pred")


def network_column(inputs: Sequence[Column], layers: Layers, output: str) -> Column:
    """One network's output for each row of ``inputs`` (null when any input is null)."""
    net = [(w.copy(), b.copy()) for w, b in layers]

    @F.pandas_udf(T.DoubleType())
    def _run(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in cols])
        bad = np.isnan(x).any(axis=1)
        y = forward(np.where(bad[:, None], 0.0, x), net, output)
        out = pd.array(y, dtype="Float64")
        out[bad] = pd.NA
        return pd.Series(out)

    return _run.asNondeterministic()(*inputs)
