import numpy as np
import pytest

from talentlens.llm.whitening import fixed_point, whiten

INPUT = "vec_id long, embedding array<double>, position string"


def result(spark, rows, **options):
    out = whiten(fixed_point(spark.createDataFrame(rows, INPUT)), **options).toPandas()
    return out.sort_values(["vec_id", "component"], kind="stable")


def test_whitened_rows_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) * [3, 1, 0.5, 2, 0.2, 1.5] + 40
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)]
    rows += [(900, None, "a"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "a"), (902, [1.0, float("nan"), 1.0, 1.0, 1.0, 1.0], "a"), (903, [float("inf")] * 6, "a"), (904, [], "a"), (905, [1.0], "a")]
    out = result(spark, rows, components=4)
    x = np.floor(64 * vectors) + 1_000_000
    centred = x - x.mean(0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    got = out["whitened"].to_numpy().reshape(300, 4)
    assert list(out["component"][:4]) == [1, 2, 3, 4] and set(out["n"]) == {300}
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(got.T @ got / 300, np.eye(4), atol=1e-8) and out["identity_error"].max() < 1e-8
    assert np.allclose(out["explained"][:4], variance[::-1][:4] / variance.sum())
    whole = x.astype(object)
    exact = ((300 * whole - whole.sum(0)) ** 2).sum(1)
    assert [int(v) for v in out["deviation"][::4]] == [int(v) for v in exact]


def test_repeated_rows_count_and_flat_dimensions_are_left_out(spark):
    rows = [(1, [1.0, 5.0, 0.0], "a"), (1, [1.0, 5.0, 0.0], "a"), (2, [3.0, 5.0, 0.0], "b"), (3, [2.0, 5.0, 1.0], "b")]
    out = result(spark, rows)
    assert len(out) == 8 and set(out["component"]) == {1, 2} and set(out["n"]) == {4}
    assert out.drop_duplicates("component")["explained"].sum() == pytest.approx(1)


def test_no_rows_or_equal_rows_give_no_result(spark):
    assert result(spark, []).empty
    assert result(spark, [(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")]).empty
