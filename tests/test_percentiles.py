import numpy as np
import pytest

from tests.support import to_tuples
from watchpost.operators.percentiles import (
    compute_group_percentile,
    compute_percentiles,
)
from watchpost.sources.schemas import DOUBLE, STRING, schema
from watchpost.sources.tables import create_local_df

RNG = np.random.default_rng(4)
SAMPLES = {
    "single": [0.3],
    "pair": [0.0, 1.0],
    "constant": [0.5] * 20,
    "on a value": list(np.linspace(0, 1, 26)),
    "ties": list(RNG.integers(0, 5, 500) / 5),
    "spread": list(RNG.random(2000)),
    "crowded": [0.0, 1.0, *(0.5 + RNG.random(300) * 1e-12)],
}


@pytest.mark.parametrize("name", SAMPLES)
def test_percentiles_match_numpy(spark, name):
    values = SAMPLES[name]
    quantiles = [0, 0.08, 0.5, 0.99, 1]
    df = create_local_df(spark, zip(values), schema(x=DOUBLE))
    actual = compute_percentiles(df, "x", quantiles, (0.0, 1.0), len(values), bins=16)
    assert actual == pytest.approx(np.quantile(values, quantiles), abs=1e-15, rel=0)


@pytest.mark.parametrize("bins", [4, 16_384])
def test_group_percentiles_match_numpy(spark, bins):
    rows = [(name, value) for name, values in SAMPLES.items() for value in values]
    df = create_local_df(spark, rows, schema(name=STRING, x=DOUBLE))
    actual = to_tuples(
        compute_group_percentile(df, "name", "x", 0.08, (0.0, 1.0), bins)
    )
    assert len(actual) == len(SAMPLES)
    for name, *stats in actual:
        assert stats == pytest.approx(
            np.quantile(SAMPLES[name], [0, 1, 0.08]), abs=1e-15, rel=0
        )
