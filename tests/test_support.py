"""Support-desk reports against DuckDB statements, plus rank checks of the approximate quantiles."""

import pytest

from bizlens import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, scale):
    base = data_dir(scale)
    feats = jobs.ticket_features(spark, base).select("agent", "handle_time_min").toPandas()
    approx = jobs.approx_agent_handle_quantiles(spark, base).toPandas()
    for r in approx.itertuples():
        vals = sorted(feats.loc[feats.agent == r.agent, "handle_time_min"])
        n = len(vals)
        assert n == r.tickets
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
