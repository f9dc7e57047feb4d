"""Feature importance and walk-forward evaluation on small made-up tables."""

import datetime as dt

import numpy as np
import pytest
from lapse.operators.features import MODEL_FEATURES
from lapse.operators.importance import shuffled_values


def table(spark, months, n=120, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for m in months:
        for c in range(n):
            x = rng.normal(size=len(MODEL_FEATURES))
            rows.append((m, c, int(x[0] + 0.3 * rng.normal() > 0), *[None if k == 3 and c % 7 == 0 else float(v)
                                                                     for k, v in enumerate(x[:-1])], 5.0))
    return spark.createDataFrame(rows, "as_of date, customer_id bigint, churned int, "
                                 + ", ".join(f"{f} double" for f in MODEL_FEATURES)).checkpoint()


def test_a_shuffle_deals_every_value_once(spark):
    rows = table(spark, [dt.date(2024, 3, 1)]).select("as_of", "customer_id", *MODEL_FEATURES[:4])
    dealt = shuffled_values(rows, MODEL_FEATURES[:4], 2, 42, ["as_of", "customer_id"]).toPandas()
    for k, f in enumerate(MODEL_FEATURES[:4]):
        own = sorted((r[0] for r in rows.select(f).collect()), key=repr)
        for s in (1, 2):
            part = dealt[(dealt.feature == f) & (dealt["shuffle"] == s)]
            assert sorted(part["at"]) == list(range(1, len(own) + 1))
            assert sorted((None if np.isnan(v) else v for v in part.value), key=repr) == own
