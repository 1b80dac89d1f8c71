"""Flow-rate model jobs: build features, split, fit, compare, score, persist.

A run materialises the feature table once (it is scanned by the split, the
median filling, both fits and the scoring), fits the requested models, and
can save the chosen one with a metrics document next
to it, so a later run can score new rows without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.operators import flow_model as fm
from petrolake.session import at_once, materialize
from petrolake.sources.tables import read_table


def build_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return fm.flow_features(
        read_table(spark, source_dir, "well_targets"),
        read_table(spark, source_dir, "well_telemetry"),
        read_table(spark, source_dir, "production"),
    )


@dataclass
class FlowRun:
    features: DataFrame
    split: DataFrame
    medians: dict
    imputed: DataFrame
    models: dict = field(default_factory=dict)
    _comparison: DataFrame | None = None
    _scored: dict = field(default_factory=dict)

    def scored(self, name: str) -> DataFrame:
        """Every feature row scored by one model, written once per run.

        The hold-out metrics and the prediction mart both read this table,
        so a large forest is applied to the rows only once.
        """
        if name not in self._scored:
            self._scored[name] = materialize(
                fm.predict(self.models[name], self.imputed).drop("features"), f"flow-scored-{name}"
            )
        return self._scored[name]

    def comparison(self) -> DataFrame:
        """Hold-out metrics of both models and the choice between them.

        Computed once per run: the result is two rows, kept as a local frame
        so the choice, the saved metrics and reports reuse it without
        scoring the test set again.
        """
        if self._comparison is None:
            spark = self.features.sparkSession
            linear, forest = at_once(spark, lambda: self.scored(fm.LINEAR), lambda: self.scored(fm.FOREST))
            chosen = fm.choose(fm.test_metrics(linear, fm.LINEAR).unionByName(fm.test_metrics(forest, fm.FOREST)))
            self._comparison = spark.createDataFrame(chosen.collect(), chosen.schema)
        return self._comparison

    def chosen_name(self) -> str:
        row = self.comparison().filter(F.col("chosen")).select("model").first()
        return row["model"]


def prepare(spark: SparkSession, source_dir: str, models=(fm.LINEAR, fm.FOREST)) -> FlowRun:
    features = materialize(build_features(spark, source_dir), "flow-features")
    split, medians = at_once(
        spark, lambda: materialize(fm.assign_split(features), "flow-split"), lambda: fm.feature_medians(features)
    )
    imputed = fm.impute(split, medians)
    run = FlowRun(features, split, medians, imputed)
    train = fm.training_rows(imputed)
    fits = {fm.LINEAR: lambda: fm.fit_linear(train), fm.FOREST: lambda: fm.fit_forest(train)}
    run.models.update(zip(models, at_once(spark, *[fits[name] for name in models]) if models else []))
    return run


def predictions(run: FlowRun, name: str) -> DataFrame:
    """The prediction mart: features as built (NULLs kept) plus the model output."""
    return run.scored(name).select(
        *fm.KEYS, *fm.FEATURES, "predicted_oil_ton", "error", "abs_error"
    )


def save_model(run: FlowRun, name: str, model_dir: str) -> DataFrame:
    """Persist the chosen model and its metrics document; returns the metrics row."""
    metrics = run.comparison().filter(F.col("chosen")).select("model", "mae", "rmse", "r2")
    fm.write_model(run.models[name], f"{model_dir}/{name}", run.features.sparkSession)
    metrics.coalesce(1).write.mode("overwrite").json(f"{model_dir}/metrics")
    return metrics


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel | fm.Forest:
    """Load the flow model that the saved metrics name; fails when none has been saved."""
    name = read_metrics(spark, model_dir).first()["model"]
    return fm.saved_forest(f"{model_dir}/{name}") if name == fm.FOREST else PipelineModel.load(f"{model_dir}/{name}")


def read_metrics(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema("model string, mae double, rmse double, r2 double").json(
        f"{model_dir}/metrics"
    )


def rescore(spark: SparkSession, source_dir: str, model_dir: str) -> DataFrame:
    """Score the current feature rows with the saved model, without refitting.

    Features are rebuilt from the current tables and filled with the
    medians of the current rows, exactly as at training time.
    """
    model = load_model(spark, model_dir)
    features = materialize(build_features(spark, source_dir), "flow-features")
    imputed = fm.impute(features, fm.feature_medians(features))
    return fm.predict(model, imputed).select(
        *fm.KEYS, "predicted_oil_ton", "error", "abs_error"
    )
