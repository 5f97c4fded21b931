"""Feature, model and metric jobs: SQL parity where SQL can state the result,
brute-force recomputation and model laws where it cannot."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.functions.keys import is_train
from tablelab.operators import metrics
from tablelab.plans import accounts, colleges, kernels, messages, passengers, samples, ships, shoppers
from tests.sql_check import assert_same, duck

PARITY = [
    (accounts.split_accounts, accounts.SPLIT_ACCOUNTS_SQL),
    (accounts.onboard_date_parts, accounts.ONBOARD_DATE_PARTS_SQL),
    (accounts.returning_companies, accounts.RETURNING_COMPANIES_SQL),
    (shoppers.assemble_shopper_features, shoppers.ASSEMBLE_SHOPPER_FEATURES_SQL),
    (ships.cruise_line_counts, ships.CRUISE_LINE_COUNTS_SQL),
    (ships.index_cruise_lines, ships.INDEX_CRUISE_LINES_SQL),
    (passengers.passenger_age_terms, passengers.PASSENGER_AGE_TERMS_SQL),
    (passengers.one_hot_embarked, passengers.ONE_HOT_EMBARKED_SQL),
    (passengers.index_vector_categories, passengers.INDEX_VECTOR_CATEGORIES_SQL),
    (kernels.standard_scale_kernels, kernels.STANDARD_SCALE_KERNELS_SQL),
]


@pytest.mark.parametrize("job,sql", PARITY, ids=[j.__name__ for j, _ in PARITY])
@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base), sql)


def _shopper_matrix(spark, base, part=None):
    ex = shoppers.shopper_examples(spark, base)
    if part is not None:
        ex = ex.where(is_train("email") if part == "train" else ~is_train("email"))
    rows = ex.select("email", F.col("features"), "label").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([r.label for r in rows])
    return [r.email for r in rows], x, y


def test_least_squares_matches_numpy(spark, mid_dir):
    _, x, y = _shopper_matrix(spark, mid_dir)
    beta = np.linalg.lstsq(np.c_[np.ones(len(y)), x], y, rcond=None)[0]
    got = {r.term: r.coefficient for r in shoppers.linear_regression_coefficients(spark, mid_dir).collect()}
    names = ["intercept", *shoppers.USAGE_FEATURES]
    for n, b in zip(names, beta):
        assert got[n] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_regression_metrics_recomputed(spark, mid_dir):
    _, xt, yt = _shopper_matrix(spark, mid_dir, "train")
    beta = np.linalg.lstsq(np.c_[np.ones(len(yt)), xt], yt, rcond=None)[0]
    got = {r.dataset: r for r in shoppers.regression_metrics(spark, mid_dir).collect()}
    for part in ("train", "test"):
        _, x, y = _shopper_matrix(spark, mid_dir, part)
        res = y - np.c_[np.ones(len(y)), x] @ beta
        mse = float(np.mean(res**2))
        r2 = 1 - float(np.sum(res**2) / np.sum((y - y.mean()) ** 2))
        assert got[part].n == len(y)
        assert got[part].mse == pytest.approx(mse, rel=1e-6)
        assert got[part].rmse == pytest.approx(math.sqrt(mse), rel=1e-6)
        assert got[part].r2 == pytest.approx(r2, rel=1e-6)
    res = [r.residual for r in shoppers.residuals(spark, mid_dir).collect()]
    assert abs(sum(res)) < 1e-6 * len(res) * max(1.0, float(np.std(res)))
    held = shoppers.shopper_spend_regression(spark, mid_dir).collect()
    assert all(r.residual == pytest.approx(r.label - r.prediction) for r in held)


def test_logistic_coefficients_maximise_likelihood(spark, mid_dir):
    coef = {r.term: r.coefficient for r in accounts.logistic_regression_coefficients(spark, mid_dir).collect()}
    ex = accounts.churn_examples(spark, mid_dir).where(is_train("account_id")).collect()
    x = np.array([r.features.toArray() for r in ex])
    y = np.array([r.label for r in ex])
    w = np.array([coef[n] for n in accounts.CHURN_FEATURES])
    p = 1 / (1 + np.exp(-(x @ w + coef["intercept"])))
    g = (y - p)[:, None] * (x / x.std(axis=0, ddof=1))
    assert np.all(np.abs(g.mean(axis=0)) < 1e-4)
    assert abs(float(np.mean(y - p))) < 1e-4


def test_class_prediction_laws(spark, mid_dir):
    rows = accounts.class_predictions(spark, mid_dir).collect()
    assert rows
    for r in rows:
        assert r.probability == pytest.approx(1 / (1 + math.exp(-r.raw_margin)), rel=1e-9)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def _majority_share(rows):
    labels = [r.label for r in rows]
    return max(labels.count(0.0), labels.count(1.0)) / len(labels)


@pytest.mark.parametrize("job", [colleges.decision_tree_classifier, colleges.random_forest_classifier,
                                 colleges.gbt_classifier])
def test_tree_classifiers_beat_majority(spark, mid_dir, job):
    rows = job(spark, mid_dir).collect()
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc > _majority_share(rows)
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        if r.probability != 0.5:
            assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_tree_comparison_and_importances(spark, mid_dir):
    rows = {r.model: r for r in colleges.college_tree_comparison(spark, mid_dir).collect()}
    assert set(rows) == {"decision_tree", "random_forest", "gbt"}
    assert len({r.n_test for r in rows.values()}) == 1
    imp = colleges.feature_importances(spark, mid_dir).collect()
    assert len(imp) == 17 and all(r.importance >= 0 for r in imp)
    assert sum(r.importance for r in imp) == pytest.approx(1.0)


@pytest.mark.parametrize("job", [ships.decision_tree_regressor, ships.random_forest_regressor, ships.gbt_regressor])
def test_tree_regressors_beat_the_mean(spark, large_dir, job):
    # With the 200 ships of the 0.01 scale a depth-5 tree overfits its 156
    # training rows, so the quality law is checked where there is data for it.
    rows = job(spark, large_dir).collect()
    crew = np.array([r.crew for r in rows])
    pred = np.array([r.prediction for r in rows])
    assert math.sqrt(float(np.mean((crew - pred) ** 2))) < float(np.std(crew, ddof=1))


def test_crew_regression_metrics(spark, mid_dir):
    got = {r.metric: r.value for r in ships.crew_regression(spark, mid_dir).collect()}
    assert set(got) == {"test_rmse", "test_r2", "test_mse", "corr_crew_passengers", "corr_crew_cabins"}
    assert got["test_rmse"] == pytest.approx(math.sqrt(got["test_mse"]))
    ex = ships.crew_examples(spark, mid_dir).collect()
    c = np.corrcoef([r.label for r in ex], [r.passengers for r in ex])[0, 1]
    assert got["corr_crew_passengers"] == pytest.approx(c, rel=1e-9)


def test_kmeans_laws(spark, mid_dir):
    centres = kernels.kmeans_centers(spark, mid_dir).collect()
    cen = np.zeros((3, 7))
    for r in centres:
        cen[r.cluster, kernels.KERNEL_FEATURES.index(r.feature)] = r.value
    scaled = {r.kernel_id: r for r in kernels.standard_scale_kernels(spark, mid_dir).collect()}
    assigned = kernels.kmeans_assign(spark, mid_dir).collect()
    assert len(assigned) == len(scaled)
    assert {r.cluster for r in assigned} == {0, 1, 2}
    for r in assigned[:300]:
        x = np.array([getattr(scaled[r.kernel_id], c) for c in kernels.KERNEL_FEATURES])
        d = np.sqrt(((cen - x) ** 2).sum(axis=1))
        assert r.cluster == int(np.argmin(d))
        assert r.distance == pytest.approx(float(d.min()), rel=1e-9)
    cost = kernels.kmeans_cost(spark, mid_dir).first()
    assert cost.n == len(assigned)
    assert cost.cost == pytest.approx(sum(r.distance**2 for r in assigned), rel=1e-9)


def test_vector_indexer_matches_brute_force(spark, mid_dir):
    got = {r.passenger_id: r.indexed for r in passengers.index_vector_categories(spark, mid_dir).collect()}
    rows = [r for r in passengers.read_table(spark, mid_dir, "passengers").collect()
            if all(getattr(r, c) is not None and not (isinstance(getattr(r, c), float) and math.isnan(getattr(r, c)))
                   for c in passengers.VECTOR_SLOTS)]
    assert set(got) == {r.passenger_id for r in rows}
    for j, c in enumerate(passengers.VECTOR_SLOTS):
        vals = sorted({float(getattr(r, c)) for r in rows})
        if len(vals) <= 20:
            order = ([0.0] if 0.0 in vals else []) + [v for v in vals if v != 0.0]
            idx = {v: float(i) for i, v in enumerate(order)}
            assert all(got[r.passenger_id][j] == idx[float(getattr(r, c))] for r in rows)
        else:
            assert all(got[r.passenger_id][j] == float(getattr(r, c)) for r in rows)


def test_survival_classification(spark, mid_dir):
    r = passengers.survival_classification(spark, mid_dir).first()
    assert r.n_test > 0 and 0 <= r.n_survived <= r.n_test and 0 <= r.n_correct <= r.n_test
    assert r.auc > 0.5


def test_exact_auc_counts_ties_half(spark):
    # Invented scores with ties across classes.
    data = [(0.1, 0.0), (0.4, 1.0), (0.4, 0.0), (0.8, 1.0), (0.8, 1.0), (0.2, 0.0), (0.9, 0.0)]
    df = spark.createDataFrame(data, "score double, label double")
    pos = [s for s, l in data if l == 1.0]
    neg = [s for s, l in data if l == 0.0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert metrics.exact_auc_value(df, "score") == pytest.approx(want)
    only_neg = spark.createDataFrame([(0.1, 0.0)], "score double, label double")
    assert metrics.exact_auc_value(only_neg, "score") is None


def test_weighted_f1_brute_force(spark):
    # Invented labels and predictions, one class never predicted.
    data = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 1.0), (0.0, 0.0)]
    df = spark.createDataFrame(data, "label double, prediction double")
    total = 0.0
    for c in {l for l, _ in data}:
        tp = sum(1 for l, p in data if l == c and p == c)
        pp = sum(1 for _, p in data if p == c)
        sup = sum(1 for l, _ in data if l == c)
        prec = tp / pp if pp else 0.0
        rec = tp / sup
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        total += f1 * sup
    assert metrics.weighted_f1(df).first().weighted_f1 == pytest.approx(total / len(data))


def test_vector_jobs(spark, mid_dir):
    n_test = samples.read_table(spark, mid_dir, "sparse_samples").where(~is_train("sample_id")).count()
    counts = {r.correct: r.n for r in samples.vector_classification(spark, mid_dir).collect()}
    assert sum(counts.values()) == n_test
    reg = {r.dataset: r for r in samples.vector_regression(spark, mid_dir).collect()}
    assert reg["test"].n == n_test and reg["train"].r2 > 0.5


def test_spam_detection_beats_ham_share(spark, mid_dir):
    rows = {r.label: r for r in messages.spam_detection(spark, mid_dir).collect()}
    n = sum(r.n_messages for r in rows.values())
    acc = sum(r.n_correct for r in rows.values()) / n
    assert acc > rows["ham"].n_messages / n


def test_category_encoding_leaves_one_solution(spark, mid_dir):
    """Held-out error equals that of least squares on indicators with the rarest line as base."""
    rows = ships.read_table(spark, mid_dir, "ships").dropna(subset=ships.SHIP_FEATURES).withColumn("train", is_train("ship_id")).collect()
    seen = Counter(r.cruise_line for r in rows if r.train)
    base = max(seen, key=lambda line: (-seen[line], line))
    lines = sorted(set(seen) - {base})
    x = np.array([[*(float(r[c]) for c in ships.SHIP_FEATURES), *(float(r.cruise_line == line) for line in lines), 1.0] for r in rows])
    y, train = np.array([float(r.crew) for r in rows]), np.array([r.train for r in rows])
    w = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    got = {r.metric: r.value for r in ships.crew_regression_with_line(spark, mid_dir).collect()}
    assert got["test_rmse"] == pytest.approx(np.sqrt(np.mean((x[~train] @ w - y[~train]) ** 2)), rel=1e-6)


def test_categorical_pipelines(spark, mid_dir, large_dir):
    plain = passengers.survival_classification(spark, mid_dir).first()
    cat = passengers.survival_with_categories(spark, mid_dir).first()
    assert (cat.n_test, cat.n_survived) == (plain.n_test, plain.n_survived)
    assert cat.auc > 0.5
    line = {r.metric: r.value for r in ships.crew_regression_with_line(spark, large_dir).collect()}
    base = {r.metric: r.value for r in ships.crew_regression(spark, large_dir).collect()}
    assert line["test_rmse"] == pytest.approx(math.sqrt(line["test_mse"]))
    assert line["test_rmse"] < base["test_rmse"] * 1.2


def test_metrics_agree_with_mllib_evaluators(spark, mid_dir):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

    model, train, test = shoppers.spend_fit(spark, mid_dir)
    scored = model.transform(test)
    ours = metrics.regression_summary(scored).first()
    for name in ("rmse", "r2", "mse"):
        assert ours[name] == pytest.approx(RegressionEvaluator(metricName=name).evaluate(scored), rel=1e-9)
    rows = colleges.decision_tree_classifier(spark, mid_dir).select("label", "prediction")
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(rows)
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(rows)
    assert metrics.weighted_f1(rows).first().weighted_f1 == pytest.approx(f1, rel=1e-9)
    assert metrics.accuracy(rows).first().accuracy == pytest.approx(acc, rel=1e-9)


def test_saved_spam_model_is_reused(spark, small_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="tablelab-model-") + "/model"
    first = messages.saved_spam_model(spark, small_dir, folder)
    again = messages.saved_spam_model(spark, small_dir, folder)
    rows = messages.labelled_messages(spark, small_dir)
    a = {r.msg_id: r.prediction for r in first.transform(rows).select("msg_id", "prediction").collect()}
    b = {r.msg_id: r.prediction for r in again.transform(rows).select("msg_id", "prediction").collect()}
    assert a == b and len(a) == rows.count()


def test_kernel_clustering_writes_its_report(spark, mid_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="tablelab-report-")
    assigned = kernels.kernel_clustering(spark, mid_dir, folder).collect()
    cost = spark.read.parquet(f"{folder}/cost").first()
    centres = spark.read.parquet(f"{folder}/centres").collect()
    assert cost.n == len(assigned) and {r.cluster for r in assigned} == {0, 1, 2}
    assert cost.cost == pytest.approx(sum(r.distance**2 for r in assigned), rel=1e-9)
    assert len(centres) == 3 * len(kernels.KERNEL_FEATURES)


def test_churn_scoring_writes_reports_and_scores(spark, mid_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="tablelab-churn-")
    scored = accounts.churn_train_and_score(spark, mid_dir, folder).collect()
    counts = {r.correct: r.n for r in spark.read.parquet(f"{folder}/test_correct_counts").collect()}
    balance = {r.label: r.n for r in spark.read.parquet(f"{folder}/test_class_balance").collect()}
    assert sum(counts.values()) == sum(balance.values()) > 0
    new_ids = {r.account_id for r in accounts.read_table(spark, mid_dir, "new_accounts").dropna(
        subset=accounts.CHURN_FEATURES).collect()}
    assert {r.account_id for r in scored} == new_ids
    assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in scored)


def _write_messages(spark, folder, texts):
    """Messages made up for the test: spam asks to "win", ham does not."""
    rows = [(i, None, "555", label, text) for i, (label, text) in enumerate(texts)]
    columns = "msg_id long, received_at timestamp, sender string, label string, text string"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/messages.parquet")


def test_words_met_in_test_messages_only_change_no_prediction(spark, tmp_path):
    base = [("spam", f"win cash {'now' if i % 3 else 'today'}") if i % 4 == 0 else ("ham", f"see you {'at home' if i % 3 else 'later'}") for i in range(120)]
    _write_messages(spark, tmp_path, base)
    model = messages.train_spam_model(spark, str(tmp_path))
    words = model.stages[0].stages[3].vocabulary
    assert len(words) == len(set(words)) and set(words) == {"win", "cash", "today", "see", "home", "later"}
    odd = spark.createDataFrame([("see you zebra",), ("see you quilt",)], "text string")
    first, second = (row.probability for row in model.transform(odd).select("probability").collect())
    assert first == second


def test_penalty_selection_uses_training_messages_only(spark, tmp_path):
    base = [("spam" if i % 5 in (0, 1) else "ham", ("win " if i % 5 in (0, 2) else "see ") + f"word{i % 7}") for i in range(200)]
    train = {r.id for r in spark.range(200).where(is_train("id")).collect()}
    changed = [row if i in train else ("ham", "something else") for i, row in enumerate(base)]
    results = []
    for name, texts in (("a", base), ("b", changed)):
        _write_messages(spark, tmp_path / name, texts)
        report = str(tmp_path / f"report_{name}")
        rows = messages.spam_penalty_selection(spark, str(tmp_path / name), report_dir=report).collect()
        assert sum(r.chosen for r in rows) == 1 and min(rows, key=lambda r: r.mean_log_loss).chosen
        assert spark.read.parquet(f"{report}/test_predictions").count() == 200 - len(train)
        results.append([(r.penalty, pytest.approx(r.mean_log_loss, abs=1e-9), r.chosen) for r in rows])
    assert [(p, c) for p, _, c in results[0]] == [(p, c) for p, _, c in results[1]]
    assert [m.expected for _, m, _ in results[0]] == [m for _, m, _ in results[1]]
