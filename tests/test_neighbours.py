import numpy as np
import pandas as pd
from pluvio.plans.neighbours import neighbour_table, neighbour_vote
from pluvio.plans.preprocess import next_hour_target
from pluvio.schema import CORE_CHANNELS


def brute_force(queries: pd.DataFrame, cands: pd.DataFrame, features, k):
    """Every query against every candidate; ties by candidate keys."""
    cands = cands.dropna(subset=features).sort_values(["station_code", "Datetime"]).reset_index(drop=True)
    x = cands[features].to_numpy(dtype=float)
    rows = []
    for _, q in queries.dropna(subset=features).iterrows():
        d = np.sqrt(((x - q[features].to_numpy(dtype=float)) ** 2).sum(axis=1))
        for r, i in enumerate(np.lexsort((np.arange(len(d)), d))[:k], 1):
            rows.append((q.station_code, q.Datetime, r, cands.station_code[i], cands.Datetime[i], d[i]))
    return pd.DataFrame(rows, columns=["station_code", "Datetime", "rank", "nb_station_code", "nb_Datetime", "distance"])


def _same(got: pd.DataFrame, exp: pd.DataFrame):
    key = ["station_code", "Datetime", "rank"]
    a = got.sort_values(key).reset_index(drop=True)
    b = exp.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a[["nb_station_code", "nb_Datetime"]].to_numpy() == b[["nb_station_code", "nb_Datetime"]].to_numpy()).all()
    assert np.allclose(a["distance"], b["distance"], rtol=1e-12, atol=1e-12)


def test_neighbours_match_brute_force(spark, small):
    targets = next_hour_target(spark, small).checkpoint()
    got = neighbour_table(targets).toPandas()
    pdf = targets.toPandas()
    exp = brute_force(pdf[pdf.split == "test"], pdf[pdf.split == "train"], CORE_CHANNELS, 5)
    _same(got, exp)
    assert set(got["nb_target"].unique()) <= {0, 1}


def test_vote_is_share_of_rainy_neighbours(spark, small):
    targets = next_hour_target(spark, small).checkpoint()
    nb = neighbour_table(targets).toPandas()
    votes = neighbour_vote(targets).toPandas().set_index(["station_code", "Datetime"]).sort_index()
    share = nb.groupby(["station_code", "Datetime"])["nb_target"].mean().sort_index()
    assert np.allclose(votes["score"].to_numpy(), share.to_numpy())
    assert ((votes["score"] > 0.5).astype(int) == votes["prediction"]).all()
    test = targets.where("split = 'test'").select("station_code", "Datetime", "target").toPandas()
    labels = test.set_index(["station_code", "Datetime"])["target"].sort_index()
    assert (votes["label"].to_numpy() == labels.to_numpy()).all()
