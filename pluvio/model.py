"""A saved rain model: fill state, compass, scaler, two networks and a threshold.

``RainModel`` is what training produces and what scoring consumes. Its small
parts (threshold, feature order, compass, scaler, weights) live on the
driver; the fill state stays a DataFrame, since it grows with the number of
stations. ``score`` turns request rows into rows with three predictions, with
no shuffle beyond the checked fill-state join.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio import weather
from pluvio.functions.encoding import iso_month, round_half_even
from pluvio.operators.features import encoded_feature_columns, standardised
from pluvio.operators.impute import FillColumn, apply_fill
from pluvio.operators.mlp import Layers, layer_sizes, layers_from_rows, layers_to_rows, with_predictions
from pluvio.sources.tables import read_table

FEATURE_PREFIX = "_f"
N_FEATURES = len(weather.FEATURE_NAMES)


def request_fill_columns() -> list[FillColumn]:
    """The 20 filled columns of a request: 16 measurements by unit name, 4 text columns."""
    return [FillColumn(m.unit, m.column, True) for m in weather.MEASUREMENTS] + [
        FillColumn(c, c, False) for c in weather.CATEGORICAL_COLUMNS
    ]


def to_request_columns(df: DataFrame) -> DataFrame:
    """Rename measurement columns given by history name or unit name to column-safe names.

    Scoring accepts all three spellings (``MinTemp``, ``MinTemp (°C)``,
    ``MinTemp_degC``); names that are absent are ignored.
    """
    renames = {}
    for m in weather.MEASUREMENTS:
        for name in (m.raw, m.unit):
            if name in df.columns and m.column not in df.columns:
                renames[name] = m.column
    return df.withColumnsRenamed(renames) if renames else df


def predictions_only(scored: DataFrame) -> DataFrame:
    """Just the three prediction columns of scored rows."""
    return scored.select(*weather.PREDICTION_COLUMNS)


def raw_feature_cols() -> list[str]:
    return [f"_x{i}" for i in range(N_FEATURES)]


def feature_cols() -> list[str]:
    return [f"{FEATURE_PREFIX}{i}" for i in range(N_FEATURES)]


@dataclass
class RainModel:
    """Everything needed to score: see the module docstring."""

    version: str
    threshold: float
    feature_names: list[str]
    locations: list[str]
    compass: dict[str, float]
    fill_state: DataFrame
    means: list[float]
    scales: list[float]
    amount_net: Layers
    rain_net: Layers
    trained_at: object = None
    extra: dict = field(default_factory=dict)

    # ---- loading from the saved-state tables -------------------------------------------
    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        version: str = weather.DEFAULT_MODEL_VERSION,
    ) -> RainModel:
        """Load one model version from model_runs, imputer_state, scaler_state and net_weights."""
        return cls.from_frames(
            read_table(spark, data_dir, "model_runs"),
            read_table(spark, data_dir, "imputer_state"),
            read_table(spark, data_dir, "scaler_state"),
            read_table(spark, data_dir, "net_weights"),
            version,
        )

    @classmethod
    def from_frames(
        cls,
        runs: DataFrame,
        imputer_state: DataFrame,
        scaler_state: DataFrame,
        net_weights: DataFrame,
        version: str,
    ) -> RainModel:
        run_rows = runs.where(F.col("model_version") == version).collect()
        if len(run_rows) != 1:
            raise ValueError(f"model version {version!r} not found once in model_runs")
        run = run_rows[0]
        names = list(run["feature_names"])
        scaler = scaler_state.where(F.col("model_version") == version).collect()
        by_pos = {r["position"]: r for r in scaler}
        if sorted(by_pos) != list(range(len(names))):
            raise ValueError(f"scaler of {version!r} does not cover positions 0..{len(names) - 1}")
        weights = (
            net_weights.where(F.col("model_version") == version)
            .select("network", "layer", "out_unit", "in_unit", "weight")
            .collect()
        )
        nets = {}
        for net in ("regressor", "classifier"):
            nets[net] = layers_from_rows([r for r in weights if r["network"] == net], weather.LAYER_SIZES)
        fill = imputer_state.where(F.col("model_version") == version).drop("model_version")
        return cls(
            version=version,
            threshold=float(run["threshold"]),
            feature_names=names,
            locations=list(run["locations"]),
            compass={c["point"]: float(c["degrees"]) for c in run["compass"]},
            fill_state=fill,
            means=[float(by_pos[i]["mean"]) for i in range(len(names))],
            scales=[float(by_pos[i]["scale"]) for i in range(len(names))],
            amount_net=nets["regressor"],
            rain_net=nets["classifier"],
            trained_at=run["trained_at"],
        )

    # ---- feature preparation ---------------------------------------------------------
    def check_feature_order(self) -> None:
        if list(self.feature_names) != weather.FEATURE_NAMES:
            raise ValueError("saved feature order differs from the 25 inputs this library encodes")

    def fill(self, df: DataFrame, with_levels: bool = False) -> DataFrame:
        """Fill missing measurements and text columns of request rows (needs ``Month``)."""
        return apply_fill(df, self.fill_state, request_fill_columns(), with_levels=with_levels)

    def encode(self, filled: DataFrame) -> DataFrame:
        """Add the 25 unscaled inputs as ``_x0`` .. ``_x24``."""
        self.check_feature_order()
        exprs = encoded_feature_columns(compass=self.compass)
        return filled.withColumns({c: e for c, e in zip(raw_feature_cols(), exprs)})

    def preprocess(self, df: DataFrame) -> DataFrame:
        """Request rows to rows with standardised inputs ``_f0`` .. ``_f24``.

        ``Month`` comes from the ISO ``Date`` text unless the rows carry one.
        The original columns are kept; filled values replace missing cells.
        """
        df = to_request_columns(df)
        if "Month" not in df.columns:
            df = df.withColumn("Month", iso_month("Date"))
        enc = self.encode(self.fill(df))
        scaled = standardised(raw_feature_cols(), self.means, self.scales)
        out = enc.withColumns({c: e for c, e in zip(feature_cols(), scaled)})
        return out.drop(*raw_feature_cols())

    # ---- scoring -------------------------------------------------------------------------
    def predict(self, df: DataFrame) -> DataFrame:
        """Add unrounded ``_amount`` and ``_prob``; both null when any input is null."""
        return with_predictions(self.preprocess(df), feature_cols(), self.amount_net, self.rain_net)

    def score(self, df: DataFrame, keep_columns: list[str] | None = None) -> DataFrame:
        """Request rows, unchanged (NaN shown as null), plus the three predictions.

        The amount is rounded half to even to 2 places and the probability to
        4; the label is Yes when the unrounded probability reaches the
        threshold. Rows whose inputs cannot all be formed get three nulls.
        """
        df = to_request_columns(df)
        cols = keep_columns or df.columns
        doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
        originals = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) if c in doubles else F.col(c) for c in cols}
        tagged = df.select(*[e.alias(f"_o_{c}") for c, e in originals.items()], *[F.col(c) for c in df.columns])
        pred = self.predict(tagged)
        label = F.when(F.col("_prob") >= F.lit(self.threshold), F.lit("Yes")).when(
            F.col("_prob").isNotNull(), F.lit("No")
        )
        return pred.select(
            *[F.col(f"_o_{c}").alias(c) for c in cols],
            round_half_even("_amount", 2).alias(weather.PRED_AMOUNT),
            round_half_even("_prob", 4).alias(weather.PRED_PROB),
            label.alias(weather.PRED_LABEL),
        )

    # ---- saving and loading ----------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, replacing an earlier one.

        metadata.json (version, threshold, feature order, stations, compass,
        scaler), weights/ (Parquet in the net_weights layout) and fill_state/
        (Parquet in the imputer_state layout), all with this model's version.
        """
        meta = {
            "model_version": self.version,
            "threshold": self.threshold,
            "feature_names": self.feature_names,
            "locations": self.locations,
            "compass": [{"point": p, "degrees": d} for p, d in self.compass.items()],
            "scaler": [
                {"position": i, "feature": n, "mean": m, "scale": s}
                for i, (n, m, s) in enumerate(zip(self.feature_names, self.means, self.scales))
            ],
            "layer_sizes": {"regressor": layer_sizes(self.amount_net), "classifier": layer_sizes(self.rain_net)},
            "trained_at": str(self.trained_at) if self.trained_at is not None else None,
        }
        weights = weights_frame(spark, self.version, self.amount_net, self.rain_net)
        weights.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "weights"))
        self.fill_state.withColumn("model_version", F.lit(self.version)).write.mode("overwrite").parquet(
            os.path.join(path, "fill_state")
        )
        meta_df = spark.createDataFrame([(json.dumps(meta),)], "value string")
        meta_df.coalesce(1).write.mode("overwrite").text(os.path.join(path, "metadata"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RainModel:
        """Read a model written by ``save``."""
        meta = json.loads(spark.read.text(os.path.join(path, "metadata")).first()["value"])
        version = meta["model_version"]
        weights = spark.read.parquet(os.path.join(path, "weights")).collect()
        nets = {
            net: layers_from_rows([r for r in weights if r["network"] == net], meta.get("layer_sizes", {}).get(net, weather.LAYER_SIZES))
            for net in ("regressor", "classifier")
        }
        fill = spark.read.parquet(os.path.join(path, "fill_state")).drop("model_version")
        scaler = sorted(meta["scaler"], key=lambda r: r["position"])
        return cls(
            version=version,
            threshold=float(meta["threshold"]),
            feature_names=list(meta["feature_names"]),
            locations=list(meta["locations"]),
            compass={c["point"]: float(c["degrees"]) for c in meta["compass"]},
            fill_state=fill,
            means=[float(r["mean"]) for r in scaler],
            scales=[float(r["scale"]) for r in scaler],
            amount_net=nets["regressor"],
            rain_net=nets["classifier"],
            trained_at=meta.get("trained_at"),
        )


WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("out_unit", T.IntegerType()),
        T.StructField("in_unit", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


def weights_frame(spark: SparkSession, version: str, amount_net: Layers, rain_net: Layers) -> DataFrame:
    """Both networks' weights in the net_weights layout."""
    rows = [
        (version, net, *row)
        for net, layers in (("regressor", amount_net), ("classifier", rain_net))
        for row in layers_to_rows(layers)
    ]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)
