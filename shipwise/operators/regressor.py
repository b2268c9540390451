"""Delivery-days regressor: data-parallel training on Spark, saving, loading
and scoring.

Training rows are assigned to shards by a hash of the order key, one partition
for each shard, and packed into blocks of numbers. The blocks are persisted, so
an epoch neither shuffles rows nor converts them again. Each epoch is one Spark
job: it sends out the parameters and Adam moments (a few thousand numbers),
takes their loss on each shard's validation rows, runs one seeded pass of
mini-batch Adam over its training rows, and averages the shard results weighted
by rows. The number of shards grows with the rows, and a task trains a bounded
number of them side by side. Only parameters and losses ever reach the driver.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.operators import network as nn
from shipwise.operators.features import FEATURES
from shipwise.operators.preprocessing import PreparedState, load_state, save_state

# The network kernels travel to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[nn.__name__])

# Training rows of a shard, and the fewest and most shards trained side by side
# in every epoch. One shard is plain sequential Adam. The upper bound keeps the
# averaging of their parameters small.
SHARD_ROWS, LEAST_SHARDS, MOST_SHARDS = 50_000, 8, 1_000
# Shards that one task may train; a shard of full size takes about 10 MB.
TASK_SHARDS = 16


@dataclass
class NetworkModel:
    """A trained network with everything needed to score raw inputs."""

    sizes: list[int]
    params: list[float]
    state: PreparedState
    history: list[dict] = field(default_factory=list)
    test_metrics: dict = field(default_factory=dict)
    name: str = "default"

    @property
    def clip(self) -> tuple[float | None, float | None]:
        return self.state.clip_lower, self.state.clip_upper

    def to_json(self) -> str:
        return json.dumps(
            {
                "sizes": self.sizes,
                "params": self.params,
                "history": self.history,
                "test_metrics": self.test_metrics,
                "name": self.name,
            }
        )


def save_model(spark: SparkSession, model: NetworkModel, path: str) -> None:
    """Weights, history and metrics in ``network``, fitted preparation state
    (scaler, clip bounds, vocabularies, medians) in ``state``."""
    save_state(spark, model.state, f"{path}/state")
    spark.createDataFrame([(model.to_json(),)], "value string").coalesce(1).write.text(f"{path}/network")


def load_model(spark: SparkSession, path: str) -> NetworkModel:
    """Loads a saved model; fails clearly when there is none."""
    from shipwise.plans.store import exists

    if not (exists(spark, f"{path}/network/_SUCCESS") and exists(spark, f"{path}/state/_SUCCESS")):
        raise FileNotFoundError(f"no saved model at {path}")
    body = json.loads(spark.read.text(f"{path}/network").collect()[0]["value"])
    return NetworkModel(
        sizes=body["sizes"],
        params=body["params"],
        state=load_state(spark, f"{path}/state"),
        history=body.get("history", []),
        test_metrics=body.get("test_metrics", {}),
        name=body.get("name", "default"),
    )


# --------------------------------------------------------------- training


def shard_count(n_train: int) -> int:
    """Shards for a number of training rows, whatever the cluster."""
    return min(MOST_SHARDS, max(LEAST_SHARDS, math.ceil(n_train / SHARD_ROWS)))


def _pack_fn():
    """Rows of one shard as blocks of float64: inputs row by row, and labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_train = batch.column("held_out").to_pylist().count(False)
            for part in (batch.slice(0, n_train), batch.slice(n_train)):
                if len(part):
                    x, y = (c.to_numpy(zero_copy_only=False).astype(np.float64) for c in (part.column("features").flatten(), part.column("y")))
                    columns = [part.column("shard")[:1], part.column("held_out")[:1], pa.array([x.tobytes()]), pa.array([y.tobytes()])]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "held_out", "x", "y"])

    return run


def _join_fn(n_inputs: int):
    """The blocks of one shard as (shard, training inputs, labels, validation inputs, labels)."""

    def run(blocks: Iterator[Row]) -> Iterator[tuple]:
        blocks = list(blocks)
        if blocks:
            rows = []
            for held_out in (False, True):
                x, y = (np.frombuffer(b"".join(b[c] for b in blocks if b["held_out"] == held_out)) for c in "xy")
                rows += [x.reshape(len(y), n_inputs), y]
            yield blocks[0]["shard"], *rows

    return run


def _shards(prepared: DataFrame, n_shards: int) -> RDD:
    """Training and validation rows as arrays, one partition and element for each shard."""
    rows = prepared.filter(F.col("split").isin("train", "validation")).select(
        F.pmod(F.xxhash64(F.lit("shard"), "order_id"), F.lit(n_shards)).cast("int").alias("shard"),
        (F.col("split") == "validation").alias("held_out"),
        "order_id",
        "features",
        F.col("delivery_days").alias("y"),
    )
    placed = rows.repartitionById(n_shards, "shard").sortWithinPartitions("held_out", "order_id")
    return placed.mapInArrow(_pack_fn(), "shard int, held_out boolean, x binary, y binary").rdd.mapPartitions(_join_fn(len(FEATURES)))


def task_count(n_shards: int, cores: int) -> int:
    """Tasks that train ``n_shards`` shards on ``cores`` cores: as few for each core as their memory allows."""
    return min(n_shards, cores * math.ceil(n_shards / (cores * TASK_SHARDS)))


def _epoch_fn(params: np.ndarray, m: np.ndarray, v: np.ndarray, step: int, sizes, lr, batch_size, seed, epoch, learn: bool):
    """For each shard of a task, the validation loss of ``params`` and, if it is to ``learn``, an epoch of training from them."""

    def run(shards: Iterator[tuple]) -> list[dict]:
        shards = list(shards)
        found = [{"shard": s, "n_val": len(y_val), "val_sum": nn.squared_error(params, sizes, x_val, y_val)} for s, _, _, x_val, y_val in shards]
        if learn:
            order = lambda shard, n: np.random.default_rng([seed, epoch, shard]).permutation(n)
            rows = [(x, y, order(shard, len(y))) for shard, x, y, _, _ in shards]
            for one, (_, y, _), (*state, after, loss_sum) in zip(found, rows, nn.adam_epochs(params, m, v, step, sizes, rows, lr, batch_size)):
                one |= {"n": len(y), "loss_sum": loss_sum, "steps": after - step, "state": np.concatenate(state)}
        return found

    return run


def stop_after(losses: list[tuple[float, float]], patience: int | None) -> int | None:
    """The epoch (1-based) after which training stops, for per-epoch
    (train_loss, val_loss) pairs: the first time ``patience`` consecutive
    epochs have validation loss above training loss. None if never."""
    if patience is None:
        return None
    streak = 0
    for epoch, (train_loss, val_loss) in enumerate(losses, start=1):
        streak = streak + 1 if val_loss > train_loss else 0
        if streak >= patience:
            return epoch
    return None


def fit(
    prepared: DataFrame,
    state: PreparedState,
    hidden_dim: int = 10,
    num_hidden: int = 4,
    lr: float = 1e-3,
    batch_size: int = 64,
    epochs: int = 150,
    patience: int | None = 3,
    seed: int = 42,
    n_shards: int | None = None,
    name: str = "default",
    side_by_side: int = 1,
) -> NetworkModel:
    """Trains on the ``train`` split and keeps the weights of the epoch with
    the strictly lowest validation loss. Stops after ``patience`` consecutive
    epochs whose validation loss exceeds their training loss. The output bias
    starts at the mean train label, so training sets out from the constant
    prediction it has to beat. ``side_by_side`` is the number of networks that
    are trained at the same time and share the cores."""
    labels = prepared.filter(F.col("split") == "train").agg(F.avg("delivery_days").alias("mean"), F.count(F.lit(1)).alias("n")).first()
    if labels["mean"] is None:
        raise ValueError("no training rows")
    n_shards = n_shards or shard_count(labels["n"])
    # Which shards share a task changes no result.
    tasks = task_count(n_shards, max(1, prepared.sparkSession.sparkContext.defaultParallelism // side_by_side))
    shards = _shards(prepared, n_shards).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)

    sizes = nn.layer_sizes(len(FEATURES), hidden_dim, num_hidden)
    size = nn.n_params(sizes)
    params = nn.init_params(sizes, seed)
    params[-1] = labels["mean"]
    m = np.zeros(size)
    v = np.zeros(size)
    step = 0
    best_val, best = math.inf, params.copy()
    history: list[dict] = []
    losses: list[tuple[float, float]] = []
    train_loss = None
    try:
        # The job of an epoch also takes the validation loss of the epoch before it.
        for epoch in range(1, epochs + 2):
            learn = epoch <= epochs
            run = _epoch_fn(params, m, v, step, sizes, lr, batch_size, seed, epoch, learn)
            found = sorted(shards.mapPartitions(run).collect(), key=lambda r: r["shard"])
            if train_loss is not None:
                n_val = sum(r["n_val"] for r in found)
                val_loss = sum(r["val_sum"] for r in found) / n_val if n_val else 0.0
                history.append({"epoch": epoch - 1, "train_loss": train_loss, "val_loss": val_loss, "is_best": False})
                if val_loss < best_val:
                    best_val, best = val_loss, params.copy()
                    for h in history:
                        h["is_best"] = False
                    history[-1]["is_best"] = True
                losses.append((train_loss, val_loss))
                if not learn or stop_after(losses, patience) is not None:
                    break
            n = sum(r["n"] for r in found)
            average = sum(r["state"] * (r["n"] / n) for r in found)
            params, m, v = average[:size], average[size : 2 * size], average[2 * size :]
            step += max(r["steps"] for r in found)
            train_loss = sum(r["loss_sum"] for r in found) / n
    finally:
        shards.unpersist()
    return NetworkModel(sizes=sizes, params=[float(x) for x in best], state=state, history=history, name=name)


# ----------------------------------------------------------------- scoring

_PREDICT = T.DoubleType()
_EXPLAIN = T.StructType(
    [
        T.StructField("raw", T.DoubleType()),
        T.StructField("idx", T.ArrayType(T.IntegerType())),
        T.StructField("contrib", T.ArrayType(T.DoubleType())),
    ]
)


def predict_column(model: NetworkModel, features: str | Column = "features") -> Column:
    """Unclamped network output for a column of scaled feature arrays."""
    params = np.asarray(model.params)
    sizes = list(model.sizes)

    @F.pandas_udf(_PREDICT)
    def predict(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype="float64")
        out, _ = nn.forward(params, sizes, np.stack(xs.to_numpy()).astype(np.float64))
        return pd.Series(out)

    return predict(features)


def explain_column(model: NetworkModel, features: str | Column = "features", k: int = 5) -> Column:
    """Struct of unclamped output, and indices and values of the ``k`` largest
    signed contributions (input gradient x scaled input)."""
    params = np.asarray(model.params)
    sizes = list(model.sizes)

    @F.pandas_udf(_EXPLAIN)
    def explain(xs: pd.Series) -> pd.DataFrame:
        if len(xs) == 0:
            return pd.DataFrame({"raw": [], "idx": [], "contrib": []})
        x = np.stack(xs.to_numpy()).astype(np.float64)
        out, g = nn.input_gradient(params, sizes, x)
        idx, vals = nn.top_contributions(g * x, k)
        return pd.DataFrame({"raw": out, "idx": list(idx.astype(np.int32)), "contrib": list(vals)})

    return explain(features)


def clamp(c: Column, model: NetworkModel) -> Column:
    lo, hi = model.clip
    out = c
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    return out


def scale_columns(model: NetworkModel, columns: list[str] | None = None) -> Column:
    """The 17 raw input columns standardised with the model's scaler."""
    cols = columns or model.state.features
    st = model.state
    return F.array(*[(F.col(c).cast("double") - F.lit(mu)) / F.lit(s) for c, mu, s in zip(cols, st.means, st.scales)])


def named_contributions(explained: Column, model: NetworkModel) -> Column:
    """array<struct<feature, contribution>> from the explanation struct, with
    contributions rounded to 4 decimals."""
    names = F.array(*[F.lit(f) for f in model.state.features])
    return F.transform(
        F.arrays_zip(explained["idx"].alias("i"), explained["contrib"].alias("c")),
        lambda z: F.struct(
            F.element_at(names, z["i"] + 1).alias("feature"), F.round(z["c"], 4).alias("contribution")
        ),
    )
