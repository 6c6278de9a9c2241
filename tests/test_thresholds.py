"""What happens to recommendations when nothing can tune a threshold, and to models without examples."""

import pytest

from amity.config import ModelConfig
from amity.plans import training

SCHEMA = "person1 long, person2 long, label double, score double"


def test_no_threshold_without_validation_friends(spark, scratch, monkeypatch):
    out = training.TrainingOutput(scratch)
    for label, known in ((0.0, False), (1.0, True)):
        rows = spark.createDataFrame([(1, 2, label, 0.4), (1, 3, 0.0, 0.2)], SCHEMA)
        monkeypatch.setattr(training, "scorer_validation", lambda *_: rows)
        report = training.train_link_model(spark, rows, out)
        assert training.tuned_threshold(spark, out, report) == (0.4 if known else None)


def test_training_without_examples_says_so(spark):
    with pytest.raises(ValueError, match="no training examples"):
        training.fit("random_forest", spark.createDataFrame([], SCHEMA), ModelConfig())
