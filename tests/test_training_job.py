"""The training job end to end on the smallest tables."""

import threading

import pytest

from conftest import data_root
from furlong.plans import modeling
from furlong.plans.training import training_table


def test_unknown_policy_is_rejected(spark):
    with pytest.raises(ValueError, match="policy"):
        modeling.train_top3(spark, data_root("sf0.001"), "best_guess")
