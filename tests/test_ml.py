"""Splits, folds, the depth search and the fitted models."""

import math
import os
import time

import numpy as np
import pandas as pd
import pytest
from paxflow.plans.cleaning import clean_table
from paxflow.sources.tables import read_table


@pytest.fixture(scope="module")
def clean(spark, small):
    return clean_table(read_table(spark, small, "air_traffic")).cache()


DEPTHS = (*range(2, 7), 12, 30)


def test_data_root_has_the_scales(data_root):
    assert all(os.path.isdir(os.path.join(data_root, f"sf{s}")) for s in ("0.001", "0.01", "0.1"))
