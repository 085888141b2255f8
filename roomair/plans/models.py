"""Model jobs: feature lists, splits, preparation steps, the three trained
models with their held-out predictions, and live scoring of the tick features."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomair.config import METRICS, ModelSpec
from roomair.functions import rules
from roomair.functions.time import calendar_columns, wall_clock
from roomair.operators import features as feat
from roomair.operators import models as mdl
from roomair.operators import splits
from roomair.operators.advice_log import distinct_log
from roomair.operators.smote import smote as smote_rows
from roomair.plans.advice import feedback_records, judged_advice
from roomair.plans.history import (BUILD_TRAINING_TABLE_SQL, COMFORT_LABELS_SQL, HISTORY_TABLES,
                                   build_training_table, comfort_labels)
from roomair.plans.streams import live_recommendation_stream
from roomair.session import shared_root, use_utc
from roomair.sources.sinks import newest_version, write_version
from roomair.sources.tables import read_table

SPEC = ModelSpec()
Z_COLUMNS = [f"z_{c}" for c in SPEC.lr_features]


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered feature lists each model reads, per training row."""
    return feat.feature_arrays(build_training_table(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str, test_share: float = SPEC.duration_test_share,
                 seed: int = SPEC.duration_seed) -> DataFrame:
    """Training rows marked ``is_test`` reproducibly (default: 30%, seed 20)."""
    return splits.random_split(build_training_table(spark, data_dir), test_share, seed)


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = SPEC.classifier_test_share,
                     seed: int = SPEC.classifier_seed) -> DataFrame:
    """Training rows marked ``is_test``: 30% within each comfort class, seed 42."""
    return splits.random_split(build_training_table(spark, data_dir), test_share, seed, strata="open_window")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled vendor-export rows with missing classifier features set to the column mean."""
    rows = comfort_labels(spark, data_dir)
    return feat.impute_mean(rows).select("module", "time", *SPEC.lr_features, "open_window")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed rows with each feature centred and scaled to population sd 1."""
    return feat.standardize(impute_mean(spark, data_dir)).select("module", "time", *Z_COLUMNS, "open_window")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised rows plus synthetic minority rows up to equal class sizes."""
    return smote_rows(standardize(spark, data_dir), Z_COLUMNS, "open_window",
                      SPEC.smote_neighbours, SPEC.smote_seed)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comfort class: rows and the weight that balances the classes."""
    return feat.balanced_weights(comfort_labels(spark, data_dir))


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the models of ``data_dir`` are saved, below the application's checkpoint folder."""
    return f"{shared_root(spark)}/roomair/models/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def _save(model: PipelineModel, folder: str, name: str) -> PipelineModel:
    """Save a model as the newest of that name, and load it again."""
    spark = SparkSession.active()
    return PipelineModel.load(write_version(spark, f"{folder}/{name}", lambda path: model.write().save(path)))


def saved_model(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """The folder of the newest saved model of that name, if there is one."""
    return newest_version(spark, f"{model_folder(spark, data_dir)}/{name}")


def _fit_window_classifier(table: DataFrame, more: DataFrame | None = None) -> tuple[PipelineModel, DataFrame]:
    """The window classifier and the held-out rows; the rows of ``more`` join the training part."""
    split = splits.random_split(table, SPEC.classifier_test_share, SPEC.classifier_seed, strata="open_window")
    train = split.where(~F.col("is_test"))
    if more is not None:
        train = train.unionByName(more, allowMissingColumns=True)
    return mdl.fit_window_classifier(train), split.where(F.col("is_test"))


def window_classifier(spark: SparkSession, data_dir: str, table: DataFrame | None = None,
                      more: DataFrame | None = None,
                      name: str = "Logistic_Regression") -> tuple[PipelineModel, DataFrame]:
    """Fit and save the window classifier on ``table`` (default: a new training table) and the rows of ``more``."""
    table = build_training_table(spark, data_dir) if table is None else table
    model, test = _fit_window_classifier(table, more)
    return _save(model, model_folder(spark, data_dir), name), test


def _held_out_classes(model: PipelineModel, test: DataFrame) -> DataFrame:
    scored = model.transform(test)
    cls, prob = mdl.class_and_probability(scored)
    return scored.select("room", "timestamp", "open_window", cls.alias("predicted_class"),
                         prob.alias("probability"))


def train_window_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the window classifier (saved as 'Logistic_Regression')."""
    return _held_out_classes(*window_classifier(spark, data_dir))


def retrain_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the window classifier after users' corrected labels joined its training rows.

    Answers carry no TVOC value; it is imputed like any missing one.  The model is
    saved as 'Logistic_Regression_Feedback', beside the one without feedback.
    """
    answers = feedback_records(spark, data_dir)
    rows = answers.select("timestamp", "co2", "temperature", "humidity",
                          F.col("outdoor_temperature").alias("ambient_temp"),
                          F.col("accurate_prediction").alias("open_window")).withColumns(
        calendar_columns(F.col("timestamp"))).checkpoint(eager=True)
    return _held_out_classes(*window_classifier(spark, data_dir, more=rows, name="Logistic_Regression_Feedback"))


def duration_regressor(spark: SparkSession, data_dir: str,
                       table: DataFrame | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the airing-duration model on ``table`` (default: a new training table)."""
    table = build_training_table(spark, data_dir) if table is None else table
    split = splits.random_split(table, SPEC.duration_test_share, SPEC.duration_seed)
    rows = mdl.duration_target(split)
    model = mdl.fit_duration_regressor(rows.where(~F.col("is_test")))
    return _save(model, model_folder(spark, data_dir), "Random_Forest"), rows.where(F.col("is_test"))


def train_duration_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the airing-duration model (saved as 'Random_Forest')."""
    model, test = duration_regressor(spark, data_dir)
    return model.transform(test).select("room", "timestamp", "duration_open",
                                        F.col("prediction").alias("predicted"))


def train_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the forest classifier of the comfort label."""
    split = random_split(spark, data_dir, SPEC.forest_test_share, SPEC.forest_seed)
    model = mdl.fit_forest_classifier(split.where(~F.col("is_test")))
    scored = model.transform(split.where(F.col("is_test")))
    return scored.select("room", "timestamp", "open_window",
                         F.col("prediction").cast("int").alias("predicted_class"))


def training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, fit and save both live models, and measure each on its held-out rows."""
    table = build_training_table(spark, data_dir)
    n_rows = table.count()
    classes = _held_out_classes(*window_classifier(spark, data_dir, table))
    regressor, test = duration_regressor(spark, data_dir, table)
    hit = (F.col("predicted_class") == F.col("open_window")).cast("double")
    recalls = [F.avg(F.when(F.col("open_window") == c, hit)) for c in (0, 1)]
    error = F.avg((F.col("prediction") - F.col("duration_open")) ** 2)
    n_test, none = F.count(F.lit(1)), F.lit(None).cast("double")

    def measured(rows: DataFrame, model: str, *measures) -> DataFrame:
        names = ("accuracy", "balanced_accuracy", "rmse", "r2")
        return rows.agg((F.lit(n_rows) - n_test).alias("n_train"), n_test.alias("n_test"),
                        *[m.alias(name) for name, m in zip(names, measures)]).select(
            F.lit(model).alias("model"), "n_train", "n_test", *names)

    return measured(classes, "Logistic_Regression", F.avg(hit), (recalls[0] + recalls[1]) / 2, none, none).unionByName(
        measured(regressor.transform(test), "Random_Forest", none, none, F.sqrt(error),
                 1 - error / F.nullif(F.var_pop("duration_open"), F.lit(0.0))))


def new_model_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: how often judged advice was right, and how often a newly trained classifier would be.

    The new model is not saved, so the models in use stay as they are.
    """
    model, _ = _fit_window_classifier(build_training_table(spark, data_dir))
    judged = judged_advice(spark, data_dir)
    rule = rules.comfort_label(*[F.col(m) for m in ("co2", "temperature", "humidity", "tvoc", "ambient_temp")])
    scored = model.transform(judged.withColumns(calendar_columns(wall_clock(F.col("active_from")))))
    new = F.col("prediction").cast("int")

    def number(condition):
        return F.count(F.when(condition, 1))

    return scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_answers"), number(F.col("open_class") == F.col("corrected")).alias("n_shown_right"),
        number(new == F.col("corrected")).alias("n_new_right"), number(new != F.col("open_class")).alias("n_changed"),
        number(new == rule).alias("n_new_rule"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and metric: how far the scored values lie from those the models are trained on."""
    use_utc(spark)

    def moments(rows: DataFrame, prefix: str, *keys: str) -> DataFrame:
        values = rows.select(*keys, F.inline(F.array(*[
            F.struct(F.lit(m).alias("feature"), F.when(~F.isnan(m), F.col(m)).alias("value")) for m in METRICS])))
        return values.groupBy(*keys, "feature").agg(
            F.count("value").alias(f"n_{prefix}"), F.avg("value").alias(f"{prefix}_mean"),
            F.stddev_pop("value").alias(f"{prefix}_sd"))

    live = moments(distinct_log(read_table(spark, data_dir, "prediction_log")), "live", "model_version")
    train = moments(build_training_table(spark, data_dir), "train")
    shift = (F.col("live_mean") - F.col("train_mean")) / F.nullif("train_sd", F.lit(0.0))
    return live.join(train, "feature", "left").select(
        "model_version", "feature", F.coalesce("n_train", F.lit(0)).alias("n_train"), "train_mean", "train_sd",
        "n_live", "live_mean", "live_sd", shift.alias("mean_shift"))


def score_ticks(ticks: DataFrame, classifier: PipelineModel, regressor: PipelineModel) -> DataFrame:
    """Class and airing minutes for each room and tick, with a replay-stable id."""
    classified = classifier.transform(ticks).select(
        "room", "tick_ts", "co2", "temperature", F.col("prediction").cast("int").alias("open_class"))
    scored = regressor.transform(classified.withColumnRenamed("prediction", "_class_prediction"))
    pid = F.sha2(F.concat_ws("|", F.col("room"), F.date_format("tick_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'")), 256)
    return scored.select("room", "tick_ts", "open_class", F.col("prediction").alias("duration_min"),
                         pid.alias("prediction_id"),
                         F.date_format(wall_clock(F.col("tick_ts")), "HH:mm").alias("created_hhmm"))


def live_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every room's tick features scored by the saved models as messages stream in; the predictions table at the end.

    Models are trained only where none are saved yet; ``training_run`` renews them.
    """
    names = ("Logistic_Regression", "Random_Forest")
    if not all(saved_model(spark, data_dir, name) for name in names):
        table = build_training_table(spark, data_dir)
        window_classifier(spark, data_dir, table)
        duration_regressor(spark, data_dir, table)
    return live_recommendation_stream(spark, data_dir, *[saved_model(spark, data_dir, name) for name in names])


# DuckDB SQL stating what the preparation jobs return, over a view per table.

IMPUTE_MEAN_SQL = """
WITH cl AS (""" + COMFORT_LABELS_SQL + """)
SELECT module, time,
  coalesce(co2, avg(co2) OVER ()) AS co2,
  coalesce(temperature, avg(temperature) OVER ()) AS temperature,
  coalesce(humidity, avg(humidity) OVER ()) AS humidity,
  coalesce(tvoc, avg(tvoc) OVER ()) AS tvoc,
  coalesce(ambient_temp, avg(ambient_temp) OVER ()) AS ambient_temp,
  coalesce(CAST(hour AS DOUBLE), avg(hour) OVER ()) AS hour,
  coalesce(CAST(day_of_week AS DOUBLE), avg(day_of_week) OVER ()) AS day_of_week,
  coalesce(CAST(month AS DOUBLE), avg(month) OVER ()) AS month,
  open_window
FROM cl
"""

STANDARDIZE_SQL = """
WITH i AS (""" + IMPUTE_MEAN_SQL + """)
SELECT module, time,
""" + ",\n".join(
    f"  CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () "
    f"ELSE 0.0 END AS z_{c}" for c in SPEC.lr_features) + """,
  open_window
FROM i
"""

BALANCED_WEIGHTS_SQL = """
WITH cl AS (""" + COMFORT_LABELS_SQL + """)
SELECT open_window, count(*) AS n_rows, (SELECT count(*) FROM cl) / (2.0 * count(*)) AS weight
FROM cl GROUP BY open_window
"""

ASSEMBLE_FEATURES_SQL = """
WITH t AS (""" + BUILD_TRAINING_TABLE_SQL + """)
SELECT room, timestamp,
  [co2, temperature, humidity, tvoc, ambient_temp, CAST(hour AS DOUBLE), CAST(day_of_week AS DOUBLE),
   CAST(month AS DOUBLE)] AS lr_features,
  [co2, temperature] AS duration_features,
  [co2, temperature, ambient_temp, humidity, tvoc] AS forest_features,
  open_window
FROM t
"""

FEATURE_DRIFT_SQL = """
WITH t AS (""" + BUILD_TRAINING_TABLE_SQL + """),
p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
train AS (""" + " UNION ALL ".join(f"SELECT '{m}' AS feature, {m} AS v FROM t" for m in METRICS) + """),
live AS (""" + " UNION ALL ".join(f"SELECT model_version, '{m}' AS feature, {m} AS v FROM p" for m in METRICS) + """),
a AS (SELECT feature, count(v) AS n_train, avg(v) AS train_mean, stddev_pop(v) AS train_sd
      FROM train WHERE NOT isnan(v) GROUP BY feature),
b AS (SELECT model_version, feature, count(v) AS n_live, avg(v) AS live_mean, stddev_pop(v) AS live_sd
      FROM (SELECT model_version, feature, CASE WHEN NOT isnan(v) THEN v END AS v FROM live) GROUP BY ALL)
SELECT model_version, b.feature, coalesce(n_train, 0) AS n_train, train_mean, train_sd, n_live, live_mean, live_sd,
  (live_mean - train_mean) / nullif(train_sd, 0) AS mean_shift
FROM b LEFT JOIN a ON a.feature = b.feature
"""

#: job name -> (job, SQL stating its result)
SQL_CHECKED = {
    "assemble_features": (assemble_features, ASSEMBLE_FEATURES_SQL),
    "impute_mean": (impute_mean, IMPUTE_MEAN_SQL),
    "standardize": (standardize, STANDARDIZE_SQL),
    "balanced_weights": (balanced_weights, BALANCED_WEIGHTS_SQL),
}
