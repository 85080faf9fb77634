"""The attack classifier: held-out accuracy, and tables it cannot learn from."""

from connscrub.plans import classifier, jobs
from tests.conftest import data_dir


def test_beats_the_majority_on_connections_it_has_not_seen(spark):
    rows = classifier.attack_classifier(spark, data_dir("sf0.01")).collect()
    assert len(rows) == jobs.kept_rows(spark, data_dir("sf0.01")).count()
    held = [r for r in rows if r.held_out]
    assert 0.1 < len(held) / len(rows) < 0.3 and all(0 <= r.score <= 1 for r in rows)
    attacks = sum(r.is_attack for r in held)
    right = sum(r.is_attack == r.predicted for r in held)
    assert right > max(attacks, len(held) - attacks) + 0.02 * len(held)
    found = sum(r.is_attack and r.predicted for r in held)
    assert found > 0.5 * attacks and found > 0.5 * sum(r.predicted for r in held)


def test_one_class_and_no_rows(spark):
    kept = jobs.kept_rows(spark, data_dir("sf0.001"))
    benign = classifier.score(kept.filter("NOT label_binary")).collect()
    assert benign and not any(r.predicted for r in benign)
    assert classifier.score(kept.filter("false")).isEmpty()
