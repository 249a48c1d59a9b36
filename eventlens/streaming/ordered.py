"""A keyed process on a stream: rows handled in event-time order, with state and timers.

Rows of a key arrive out of order, within and across micro-batches. They wait
in state, in short stretches of event time, until the watermark has passed
their stretch; then the stretch is sorted and handed to the keys' handlers. A
batch reads and writes only the stretches its rows fall into, so a long
watermark delay costs storage, not rewriting.

Keys are dealt over a fixed number of shards, each with its own timer, so that a
batch makes one call for many keys. Every key has a state entry of its own, and
an index lists the keys with something due in each stretch. A batch therefore
reads and writes only the keys whose rows or deadlines it has come to.

Handlers are those of the batch jobs (``eventlens.operators.stateful``) with
two more methods:

* ``expire(until)`` returns what is settled once no row before ``until`` can come;
* ``deadline()`` is the earliest time at which ``expire`` has something to do, or None.

Their attributes are plain values and are kept as JSON between batches. A
handler that is back in its first condition is forgotten. ``process`` must not
count on ``expire`` having been called for every deadline before a row.

A row behind the watermark is handled as soon as it arrives, not dropped; for
exact event-time order the watermark delay must cover the input's disorder.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor
from pyspark.sql.types import StructType

import eventlens
from eventlens.operators.windows import to_micros
from eventlens.session import ship_package, use_rocksdb_state


class OrderedProcess(StatefulProcessor):
    """Keeps the waiting rows and the handlers of one shard of keys."""

    def __init__(self, make_handler: Callable, key: str, order: list[str], outputs: list[str], stretch_ms: int):
        self.make_handler, self.key, self.order = make_handler, key, order
        self.outputs, self.stretch_ms = outputs, stretch_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "end_ms long", "rows string")
        self.handlers = handle.getMapState("handlers", "name string", "json string")
        self.due = handle.getMapState("due", "end_ms long", "names string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived: dict[int, list[str]] = {}
        for pdf in rows:
            for end_ms, row in zip(pdf["end_ms"].tolist(), pdf["row"]):
                arrived.setdefault(end_ms, []).append(row)
        begun = {end_ms for (end_ms,) in self.waiting.keys()}
        for end_ms, texts in arrived.items():
            if end_ms in begun:
                texts.insert(0, self.waiting.getValue((end_ms,))[0])
            self.waiting.updateValue((end_ms,), (",".join(texts),))
        self.handle.registerTimer(min(arrived))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark_ms = timerValues.getCurrentWatermarkInMs()
        live: dict = {}
        later, out = [], []
        for end_ms in sorted(end_ms for (end_ms,) in self.waiting.keys()):
            if end_ms <= watermark_ms:
                out += self._handle(json.loads(f"[{self.waiting.getValue((end_ms,))[0]}]"), live)
                self.waiting.removeKey((end_ms,))
            else:
                later.append(end_ms)
        for end_ms in [end_ms for (end_ms,) in self.due.keys()]:
            if end_ms <= watermark_ms:
                for name in json.loads(self.due.getValue((end_ms,))[0]):
                    self._handler(name, live)
                self.due.removeKey((end_ms,))
        settled = (watermark_ms - watermark_ms % self.stretch_ms) * 1000
        for handler, _ in live.values():
            out += handler.expire(settled)
        self._keep(live)
        later = [*later[:1], *(end_ms for (end_ms,) in self.due.keys())]
        if later:
            self.handle.registerTimer(min(later))
        if out:
            # As objects, integers beside nulls stay exact.
            yield pd.DataFrame(out, columns=self.outputs, dtype=object)

    def _handler(self, name, live: dict):
        """A key's handler as it was left; ``live`` also holds its stored text."""
        if name not in live:
            stored = self.handlers.getValue((json.dumps(name),))
            live[name] = self.make_handler((name,)), stored and stored[0]
            if stored:
                vars(live[name][0]).update(json.loads(stored[0]))
        return live[name][0]

    def _keep(self, live: dict) -> None:
        due: dict[int, list] = {}
        for name, (handler, before) in live.items():
            key = (json.dumps(name),)
            if vars(handler) == vars(self.make_handler((name,))):
                if before:
                    self.handlers.removeKey(key)
                continue
            now = json.dumps(vars(handler))
            if now != before:
                self.handlers.updateValue(key, (now,))
            deadline = handler.deadline()
            if deadline is not None:
                due.setdefault((deadline // 1000 // self.stretch_ms + 1) * self.stretch_ms, []).append(name)
        for end_ms, names in due.items():
            listed = self.due.getValue((end_ms,))
            names = {*names, *json.loads(listed[0])} if listed else names
            self.due.updateValue((end_ms,), (json.dumps([*names]),))

    def _handle(self, rows: list[dict], live: dict) -> list[tuple]:
        rows.sort(key=lambda row: [(row[c] is not None, row[c]) for c in (self.key, *self.order)])
        out = []
        for name, of_key in groupby(rows, key=lambda row: row[self.key]):
            columns = zip(*(row.values() for row in of_key))
            out += self._handler(name, live).process({c: np.array(values, dtype=object) for c, values in zip(rows[0], columns)})
        return out


def with_state(groups: GroupedData, processor: StatefulProcessor, output_schema: str, time_mode: str) -> DataFrame:
    """Run a processor on a stream's groups. The process that plans the state has no
    files added to the session, so this package's code travels with the stream."""
    cloudpickle.register_pickle_by_value(eventlens)
    try:
        return groups.transformWithStateInPandas(processor, output_schema, "Append", time_mode)
    finally:
        cloudpickle.unregister_pickle_by_value(eventlens)


def ordered_process(rows: DataFrame, key: str, order: list[str], make_handler: Callable, output_schema: str,
                    shards: int = 1024, stretch: str = "10 minutes") -> DataFrame:
    """Run ``make_handler((key,))`` over each key's rows of a stream in ``order``.

    ``rows`` has a watermark on its timestamp ``ts``, which handlers get as epoch
    microseconds. To handle several streams together, give each its watermark
    and unite them: the slowest then decides how far time has come. ``shards``
    and ``stretch`` must stay the same for the life of a checkpoint.
    """
    use_rocksdb_state(rows.sparkSession)
    ship_package(rows.sparkSession)
    stretch_ms = to_micros(stretch) // 1000
    micros = F.unix_micros("ts")
    end_ms = (F.floor(micros / F.lit(stretch_ms * 1000)) + 1) * stretch_ms
    fields = [micros.alias("ts") if c == "ts" else F.col(c) for c in rows.columns]
    packed = rows.where(F.col("ts").isNotNull()).select(
        F.pmod(F.xxhash64(key), F.lit(shards)).alias("shard"), end_ms.cast("long").alias("end_ms"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("row"))
    outputs = StructType.fromDDL(output_schema).names
    return with_state(packed.groupBy("shard"), OrderedProcess(make_handler, key, order, outputs, stretch_ms),
                      output_schema, "EventTime")
