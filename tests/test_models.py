"""Model preparation steps and the trained models."""

from __future__ import annotations

import collections
import statistics

import numpy as np
import pytest
from roomair.plans import advice, history, live, models
from tests.helpers import rows_of


def test_training_table_follows_its_sources(spark, sf_small, scratch_dir):
    import os
    import shutil
    for name in ("temp_export", "devices", "weather", "wide_export"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    source = spark.read.parquet(f"{sf_small}/co2_export.parquet")
    os.makedirs(f"{scratch_dir}/co2_export.parquet")
    source.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/co2_export.parquet")
    before = history.build_training_table(spark, scratch_dir).count()
    source.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/co2_export.parquet")
    spark.catalog.refreshByPath(scratch_dir)
    assert history.build_training_table(spark, scratch_dir).count() == 2 * before > 0


def test_impute_and_standardize(spark, sf_mid):
    raw = history.comfort_labels(spark, sf_mid).toPandas()
    imp = models.impute_mean(spark, sf_mid).toPandas()
    for c in ("co2", "temperature", "humidity", "tvoc", "ambient_temp"):
        mean = raw[c].mean()
        filled = raw[c].fillna(mean)
        assert np.allclose(np.sort(imp[c].to_numpy()), np.sort(filled.to_numpy()))
    z = models.standardize(spark, sf_mid).toPandas()
    for c in models.Z_COLUMNS:
        col = z[c].to_numpy()
        assert abs(col.mean()) < 1e-9
        assert abs(col.std() - 1) < 1e-9 or np.allclose(col, 0)


def test_balanced_weights(spark, sf_mid):
    rows = models.balanced_weights(spark, sf_mid).collect()
    n = sum(r["n_rows"] for r in rows)
    assert abs(sum(r["weight"] * r["n_rows"] for r in rows) - n) < 1e-6
    assert all(abs(r["weight"] - n / (2 * r["n_rows"])) < 1e-12 for r in rows)


def _check_smote(out, features, label):
    pdf = out.toPandas()
    real = pdf[~pdf["synthetic"]]
    syn = pdf[pdf["synthetic"]]
    counts = real[label].value_counts()
    minority = counts.idxmin() if counts.min() != counts.max() else 0
    assert len(syn) == counts.max() - counts.min()
    assert (syn[label] == minority).all()
    x = real[real[label] == minority][features].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    k = min(5, len(x) - 1)
    kth = np.sort(d, axis=1)[:, k - 1]
    pairs = [(i, j) for i in range(len(x)) for j in range(len(x)) if i != j and d[i, j] <= kth[i] + 1e-12]
    xi = np.array([x[i] for i, _ in pairs])
    yj = np.array([x[j] for _, j in pairs])
    diff = yj - xi
    norm2 = (diff ** 2).sum(-1)
    for s in syn[features].to_numpy():
        u = np.where(norm2 > 0, ((s - xi) * diff).sum(-1) / np.where(norm2 > 0, norm2, 1), 0)
        ok = (u >= -1e-9) & (u <= 1 + 1e-9) & (np.abs(xi + u[:, None] * diff - s).max(-1) < 1e-7)
        assert ok.any()


def test_smote_on_standardized_rows(spark, sf_mid):
    out = models.smote(spark, sf_mid)
    _check_smote(out, models.Z_COLUMNS, "open_window")
    again = models.smote(spark, sf_mid)
    assert rows_of(out) == rows_of(again)


def test_window_classifier_quality_and_reload(spark, sf_mid):
    from pyspark.ml import PipelineModel
    rows = models.train_window_classifier(spark, sf_mid).collect()
    c = collections.Counter((r["open_window"], r["predicted_class"]) for r in rows)
    recalls = [c[(k, k)] / (c[(k, 0)] + c[(k, 1)]) for k in (0, 1)]
    assert sum(recalls) / 2 >= 0.7
    assert all(0 <= r["probability"] <= 1 for r in rows)
    model, test = models.window_classifier(spark, sf_mid)
    reloaded = PipelineModel.load(models.saved_model(spark, sf_mid, "Logistic_Regression"))
    a = rows_of(model.transform(test).select("room", "timestamp", "prediction"))
    b = rows_of(reloaded.transform(test).select("room", "timestamp", "prediction"))
    assert a == b


def test_duration_regressor_quality(spark, sf_mid):
    rows = models.train_duration_regressor(spark, sf_mid).collect()
    y = [r["duration_open"] for r in rows]
    mse = sum((r["duration_open"] - r["predicted"]) ** 2 for r in rows) / len(rows)
    assert mse <= 0.1 * statistics.pvariance(y)


def test_forest_classifier_quality(spark, sf_mid):
    rows = models.train_forest_classifier(spark, sf_mid).collect()
    acc = sum(r["open_window"] == r["predicted_class"] for r in rows) / len(rows)
    ones = sum(r["open_window"] for r in rows) / len(rows)
    assert acc > max(ones, 1 - ones)


def test_live_recommendations_against_rules(spark, sf_mid):
    scored = {(r["room"], r["tick_ts"]): r for r in models.live_recommendations(spark, sf_mid).collect()}
    ruled = {(r["room"], r["tick_ts"]): r for r in live.rule_recommendations(spark, sf_mid).collect()}
    assert scored.keys() == ruled.keys()
    c = collections.Counter((ruled[k]["open_window"], scored[k]["open_class"]) for k in ruled)
    recalls = [c[(k, k)] / max(1, c[(k, 0)] + c[(k, 1)]) for k in (0, 1)]
    assert sum(recalls) / 2 >= 0.6
    truth = [ruled[k]["duration_min"] for k in ruled]
    mean = sum(truth) / len(truth)
    mse = sum((ruled[k]["duration_min"] - scored[k]["duration_min"]) ** 2 for k in ruled) / len(truth)
    assert mse < sum((t - mean) ** 2 for t in truth) / len(truth)
    assert len({r["prediction_id"] for r in scored.values()}) == len(scored)


def test_duration_model_reload(spark, sf_mid):
    from pyspark.ml import PipelineModel
    model, test = models.duration_regressor(spark, sf_mid)
    reloaded = PipelineModel.load(models.saved_model(spark, sf_mid, "Random_Forest"))
    a = rows_of(model.transform(test).select("room", "timestamp", "prediction"))
    assert a == rows_of(reloaded.transform(test).select("room", "timestamp", "prediction"))


@pytest.mark.parametrize("name", sorted(models.SQL_CHECKED))
def test_preparation_matches_sql(spark, sf_mid, odd_dir, name):
    from tests.helpers import duck_rows
    job, sql = models.SQL_CHECKED[name]
    for d in (sf_mid, odd_dir):
        assert rows_of(job(spark, d)) == duck_rows(d, sql, models.HISTORY_TABLES)


def test_training_results_outlast_later_jobs(spark, sf_small, scratch_dir):
    from roomair.sources.sinks import newest_version, write_version
    features = models.assemble_features(spark, sf_small)
    for job in (history.build_training_table, models.random_split, models.training_run, models.assemble_features):
        job(spark, sf_small)
    assert features.count() == history.build_training_table(spark, sf_small).count()

    first = write_version(spark, scratch_dir, spark.range(3).write.parquet)
    assert newest_version(spark, scratch_dir) == first
    with pytest.raises(ZeroDivisionError):  # a write that breaks off leaves the version before it
        write_version(spark, scratch_dir, lambda path: 1 / 0)
    assert newest_version(spark, scratch_dir) == first
    second = write_version(spark, scratch_dir, spark.range(4).write.parquet)
    assert newest_version(spark, scratch_dir) == second and spark.read.parquet(first).count() == 3


def test_feature_drift_matches_sql(spark, sf_mid, odd_dir):
    from tests.helpers import duck_rows
    for d in (sf_mid, odd_dir):
        want = duck_rows(d, models.FEATURE_DRIFT_SQL, [*models.HISTORY_TABLES, "prediction_log"], places=5)
        assert rows_of(models.feature_drift(spark, d), places=5) == want and want


def _balanced_accuracy(rows):
    hits = collections.defaultdict(list)
    for r in rows:
        hits[r.open_window].append(r.predicted_class == r.open_window)
    return statistics.fmean(statistics.fmean(h) for h in hits.values())


def test_training_run_reports_the_held_out_rows(spark, sf_mid):
    report = {r.model: r for r in models.training_run(spark, sf_mid).collect()}
    window, duration = report["Logistic_Regression"], report["Random_Forest"]
    n_rows = history.build_training_table(spark, sf_mid).count()
    assert window.n_train + window.n_test == duration.n_train + duration.n_test == n_rows
    assert abs(window.balanced_accuracy - _balanced_accuracy(models.train_window_classifier(spark, sf_mid).collect())) < 1e-9
    pairs = [(r.duration_open, r.predicted) for r in models.train_duration_regressor(spark, sf_mid).collect()]
    error = statistics.fmean((a - b) ** 2 for a, b in pairs)
    assert abs(duration.rmse ** 2 - error) < 1e-9
    assert abs(duration.r2 - (1 - error / statistics.pvariance([a for a, _ in pairs]))) < 1e-9
    assert window.balanced_accuracy >= 0.7 and duration.r2 >= 0.9


def test_feedback_only_joins_the_training_part(spark, sf_mid):
    plain = models.train_window_classifier(spark, sf_mid)
    held_out = rows_of(plain.select("room", "timestamp", "open_window"))
    retrained = models.retrain_with_feedback(spark, sf_mid)
    assert rows_of(retrained.select("room", "timestamp", "open_window")) == held_out
    assert _balanced_accuracy(retrained.collect()) >= 0.7


def test_new_model_review_leaves_the_saved_models(spark, sf_mid):
    saved = models.saved_model(spark, sf_mid, "Logistic_Regression")
    rows = models.new_model_review(spark, sf_mid).collect()
    assert models.saved_model(spark, sf_mid, "Logistic_Regression") == saved
    answers = advice.feedback_records(spark, sf_mid).count()
    assert sum(r.n_answers for r in rows) == answers > 0
    for r in rows:
        assert abs(r.n_new_right - r.n_shown_right) <= r.n_changed <= r.n_answers
    assert sum(r.n_new_rule for r in rows) >= 0.7 * answers
