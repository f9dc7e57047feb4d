import pytest

from fixtures import golden_scores
from lapse.operators import evaluation as ev


def by_threshold(df, col="threshold"):
    return {r[col]: r for r in df.collect()}


def test_precision_recall_curve(spark):
    curve = by_threshold(ev.precision_recall_curve(golden_scores(spark)))
    expected = {0.9: (0, 1, 0.0, 0.0, 0.0), 0.8: (1, 1, 0.5, 0.25, 0.3333),
                0.7: (2, 1, 0.6667, 0.5, 0.5714), 0.5: (3, 2, 0.6, 0.75, 0.6667),
                0.4: (4, 2, 0.6667, 1.0, 0.8), 0.2: (4, 3, 0.5714, 1.0, 0.7273),
                0.1: (4, 4, 0.5, 1.0, 0.6667)}
    assert sorted(curve) == sorted(expected)
    for t, (tp, fp, p, r, f1) in expected.items():
        row = curve[t]
        assert (row["tp"], row["fp"]) == (tp, fp)
        assert row["precision"] == pytest.approx(p, abs=1e-4)
        assert row["recall"] == pytest.approx(r, abs=1e-4)
        assert row["f1"] == pytest.approx(f1, abs=1e-4)


def test_best_threshold_and_auc_and_ks(spark):
    s = golden_scores(spark)
    best = ev.best_f1_threshold(ev.precision_recall_curve(s)).first()
    assert best["threshold"] == 0.4 and best["f1"] == pytest.approx(0.8)
    assert ev.roc_auc(s).first()["auc"] == pytest.approx(0.65625)
    ks = ev.ks_statistic(s).first()
    assert ks["ks"] == pytest.approx(0.5) and ks["at_score"] == 0.2


def test_gain_and_lift(spark):
    s = golden_scores(spark)
    gain = {(r["class"], r["score"]): r for r in ev.gain_curve(s).collect()}
    assert gain[(1, 0.5)]["targeted"] == pytest.approx(0.625)
    assert gain[(1, 0.5)]["gain"] == pytest.approx(0.75)
    lift = {(r["class"], r["score"]): r["lift"] for r in ev.lift_curve(s).collect()}
    assert lift[(1, 0.5)] == pytest.approx(1.2)
    assert lift[(1, 0.4)] == pytest.approx(1.3333, abs=1e-4)
    assert lift[(1, 0.1)] == pytest.approx(1.0)
    assert lift[(0, 0.9)] == pytest.approx(1.0)


def test_default_and_tuned_rules(spark):
    s = golden_scores(spark)
    cells = {(r["actual"], r["predicted"]): r["n_rows"] for r in ev.confusion_matrix(s).collect()}
    assert cells == {(1, 1): 2, (0, 1): 1, (1, 0): 2, (0, 0): 3}
    tuned = {(r["actual"], r["predicted"]): r["n_rows"] for r in ev.confusion_matrix(s, 0.4).collect()}
    assert tuned == {(1, 1): 4, (0, 1): 2, (1, 0): 0, (0, 0): 2}
    report = {r["rule"]: r for r in ev.threshold_report(s, "test").collect()}
    assert report["tuned"]["threshold"] == 0.4 and report["tuned"]["recall"] == 1.0
    assert report["default"]["recall"] == pytest.approx(0.5)


def test_reversed_score_gives_complement_auc(spark):
    s = golden_scores(spark)
    flipped = s.withColumn("score", -s.score)
    a = ev.roc_auc(s).first()["auc"]
    b = ev.roc_auc(flipped).first()["auc"]
    assert a + b == pytest.approx(1.0)


def test_single_class_gives_null_auc(spark):
    s = golden_scores(spark).where("label = 1")
    assert ev.roc_auc(s).first()["auc"] is None
    assert ev.ks_statistic(s).first()["ks"] is None
