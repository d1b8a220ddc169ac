"""Skew-safe ordered scans agree with a brute-force pandas computation."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tallyframe.operators.sequential import preceding_values, running_max_before, running_sum


def _data(spark, seed=3):
    rng = np.random.default_rng(seed)
    # A hot group holding most rows, plus small groups and a one-row group.
    groups = np.concatenate([np.full(3000, 7), rng.integers(0, 20, 600), [99]])
    order = rng.permutation(len(groups)).astype(np.int64)
    values = rng.normal(size=len(groups))
    pdf = pd.DataFrame({"g": groups.astype(np.int64), "o": order, "v": values})
    return pdf, spark.createDataFrame(pdf)


def test_preceding_values_match_brute_force(spark):
    pdf, df = _data(spark)
    got = preceding_values(df, "g", ["o"], "v", 3, partitions=16).toPandas()
    ref = pdf.sort_values(["g", "o"]).copy()
    for k in (1, 2, 3):
        ref[f"v_prev_{k}"] = ref.groupby("g")["v"].shift(k)
    merged = got.merge(ref, on=["g", "o"], suffixes=("", "_ref"))
    assert len(merged) == len(pdf)
    for k in (1, 2, 3):
        a, b = merged[f"v_prev_{k}"], merged[f"v_prev_{k}_ref"]
        assert ((a.isna() & b.isna()) | (a - b).abs().lt(1e-12)).all()


def test_running_sum_and_max_match_brute_force(spark):
    pdf, df = _data(spark)
    ones = df.select("g", "o", (df.o % 3).alias("w"))
    got = running_sum(ones, ["g", "o"], "w", partitions=16).toPandas().sort_values(["g", "o"])
    ref = pdf.sort_values(["g", "o"]).assign(w=lambda x: x.o % 3)
    assert got["w_running_sum"].tolist() == ref["w"].cumsum().tolist()
    mx = running_max_before(df.select("o", (df.g * 1000 + df.o % 7).alias("x")), "o", "x",
                            partitions=16).toPandas().sort_values("o")
    ref2 = pdf.sort_values("o").assign(x=lambda d: d.g * 1000 + d.o % 7)
    expect = ref2["x"].cummax().shift(1)
    assert mx["x_max_before"].isna().iloc[0]
    assert (mx["x_max_before"].iloc[1:].to_numpy() == expect.iloc[1:].to_numpy()).all()


def test_preceding_values_across_tiny_slices(spark):
    # Fewer rows per slice than n: predecessors come from several earlier slices.
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"g": np.repeat([1, 2, 3], [40, 3, 17]).astype(np.int64),
                        "o": rng.permutation(60).astype(np.int64),
                        "v": rng.normal(size=60)})
    got = preceding_values(spark.createDataFrame(pdf), "g", ["o"], ["v", "o"], 5,
                           partitions=40).toPandas()
    ref = pdf.sort_values(["g", "o"]).copy()
    for k in range(1, 6):
        ref[f"v_prev_{k}"] = ref.groupby("g")["v"].shift(k)
    ref["avail"] = ref.groupby("g").cumcount().clip(upper=5)
    merged = got.merge(ref, on=["g", "o"], suffixes=("", "_ref"))
    assert len(merged) == 60
    assert (merged["_available"] == merged["avail"]).all()
    for k in range(1, 6):
        a, b = merged[f"v_prev_{k}"], merged[f"v_prev_{k}_ref"]
        assert ((a.isna() & b.isna()) | (a - b).abs().lt(1e-12)).all()
