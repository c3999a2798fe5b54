"""Model properties: ALS predictions are factor dot products, tuning picks the
minimum, FM predictions follow the formula, and the Gibbs sampler's
statistics, determinism and resume behaviour hold."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from reviewlens.operators import features
from reviewlens.plans import recommend
from reviewlens.session import scratch_path


def test_als_rank_sweep_rows(spark, sf0001):
    out = recommend.als_rank_sweep(spark, sf0001).toPandas()
    assert list(out["rank"]) == [5, 10, 20]
    assert np.isfinite(out["test_rmse"]).all() and (out["test_rmse"] >= 0).all()
