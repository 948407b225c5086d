"""Which rows of a collection were live at given times, from its change log."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.operators.changes import DELETE, INSERT


def states_at(changes: DataFrame, key: str, times: np.ndarray) -> DataFrame:
    """(key, states): for each changed key, the state that each of the ascending ``times`` finds, where it is a new one.

    A state is (at, live): the position in ``times`` from which on it holds, until the
    next one. The latest change up to a time, by (ts, seq), decides. Changes
    between two times are reduced to the last one before they are shuffled, so
    a key with very many changes has no more states than there are times.
    """
    asked = changes.sparkSession.sparkContext.broadcast(times)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(asked.value, batch.column("ts").to_numpy(), side="left")
            seen = pa.array(at < len(asked.value))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at.astype(np.int32))], [*batch.schema.names, "at"]).filter(seen)

    log = changes.where(F.col(key).isNotNull() & F.col("op").isin(INSERT, DELETE)).select(
        F.col(key).cast("long").alias(key), "ts", "seq", (F.col("op") == INSERT).alias("live"))
    last = (log.mapInArrow(placed, f"`{key}` long, ts long, seq long, live boolean, at int").groupBy(key, "at")
            .agg(F.max(F.struct("ts", "seq", "live")).alias("last")))
    return last.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("at", F.col("last.live").alias("live")))).alias("states"))


def live_masks(queries: pa.Table, times: np.ndarray) -> Callable[[pa.Table], Callable[[slice], np.ndarray]]:
    """For queries ``asked`` at one of ``times``: which rows with ``states`` were live then. Rows without an earlier state were."""
    asked = np.searchsorted(times, queries["asked"].to_numpy())

    def masks(rows: pa.Table) -> Callable[[slice], np.ndarray]:
        states = rows["states"].combine_chunks()
        changed = np.flatnonzero(states.value_lengths().fill_null(0).to_numpy())
        held = [(i, states[i].values.field("at").to_numpy(), np.append(states[i].values.field("live").to_numpy(zero_copy_only=False), True))
                for i in changed.tolist()]

        def live(part: slice) -> np.ndarray:
            mask = np.ones((len(asked[part]), len(rows)), dtype=bool)
            for i, at, lives in held:
                # position -1, before the first state, is the last value: live
                mask[:, i] = lives[np.searchsorted(at, asked[part], side="right") - 1]
            return mask
        return live
    return masks
