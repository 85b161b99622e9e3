"""Keyed state across micro-batches with ``applyInPandasWithState``.

A call into Python costs milliseconds, so cars and orders don't get one each: keys are dealt
over ``KEY_GROUPS`` groups, and a group's state lists the open keys in it.  Rows of a group
arrive in unordered chunks per micro-batch and are taken in together.  Batch forms of the same
rules live in ``kestrel.plans``; tests check that a stream split over several micro-batches
gives the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from kestrel.plans.traffic import ALERT_SCHEMA, normalised_pass, rejection_reason

KEY_GROUPS = 1024
ANCHOR_STATE = "cars array<string>, times array<long>, monitors array<string>"
ORDER_STATE = "oids array<string>, statuses array<string>, times array<long>"
OUTCOME_SCHEMA = "oid string, create_time long, pay_time long, result string"


def _by_key_group(rows: DataFrame, key: str) -> GroupedData:
    return rows.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))).groupBy("_group")


def _anchor_step(key, chunks, state):
    """The per-car anchor rule over one micro-batch, continuing from the stored anchors."""
    import pandas as pd
    rows = pd.concat(list(chunks)).sort_values("seq")
    anchors = {car: (t, m) for car, t, m in zip(*state.get)} if state.exists else {}
    out = []
    for seq, car, t, m in zip(*(rows[c].tolist() for c in ("seq", "car", "action_time", "monitor_id"))):
        anchor_t, anchor_m = anchors.get(car, (None, None))
        if anchor_t is None:
            anchors[car] = t, m
        elif abs(t - anchor_t) // 1000 <= 10:
            out.append((seq, car, anchor_m if t > anchor_t else m,
                        anchor_m if t < anchor_t else m, t))
            del anchors[car]
        elif t > anchor_t:
            anchors[car] = t, m
    if anchors:
        state.update((list(anchors), [t for t, _ in anchors.values()], [m for _, m in anchors.values()]))
    else:
        state.remove()
    yield pd.DataFrame(out, columns=["seq", "car", "first_monitor", "second_monitor",
                                     "alert_time"])


def cloned_plate_stream(raw_passes: DataFrame) -> DataFrame:
    """Cloned-plate alerts from a raw pass stream: validated, one row per offset, and one
    anchor per car kept across micro-batches."""
    passes = (raw_passes.where(rejection_reason().isNull()).select(*normalised_pass())
              .dropDuplicates(["seq"]).select("seq", "car", "action_time", "monitor_id"))
    return _by_key_group(passes, "car").applyInPandasWithState(
        _anchor_step, ALERT_SCHEMA, ANCHOR_STATE, "append", GroupStateTimeout.NoTimeout)


def _order_step(key, chunks, state, timeout_s: int = 900):
    """A group of orders: an order's first create opens a timer at create + timeout; a pay inside
    the window emits ``paid``; the watermark passing the deadline emits ``timeout``.  Pays that
    arrive before their create are kept; a settled order keeps a marker (status ``done``) until
    its deadline so that a repeated create does not reopen it."""
    import pandas as pd
    columns = ["oid", "status", "action_time"]
    known = zip(*state.get) if state.exists else []
    rows = pd.concat([pd.DataFrame(list(known), columns=columns).astype({"action_time": "int64"}),
                      *([] if state.hasTimedOut else [chunk[columns] for chunk in chunks])], ignore_index=True)
    watermark_ms = state.getCurrentWatermarkMs()
    is_pay = rows["status"] == "pay"
    orders = rows[~is_pay].groupby("oid")["action_time"].min().to_frame("create_time")
    orders["done"] = orders.index.isin(rows.loc[rows["status"] == "done", "oid"])
    pays = rows[is_pay].join(orders, on="oid")
    since = pays["action_time"] - pays["create_time"]
    orders["pay_time"] = pays[(since >= 0) & (since < timeout_s)].groupby("oid")["action_time"].min()
    paid = ~orders["done"] & orders["pay_time"].notna()
    over = (orders["create_time"] + timeout_s) * 1000 < watermark_ms
    late = ~orders["done"] & ~paid & over

    # what later batches need: orders before their deadline, with the pays of those still open,
    # and pays whose create could still come
    waiting = orders[~over]
    settled = (waiting["done"] | paid[~over]).map({True: "done", False: "create"})
    early = pays[pays["create_time"].isna()]
    last = early.groupby("oid")["action_time"].transform("max")
    early = early[(last + timeout_s) * 1000 >= watermark_ms]
    open_pays = pays[(since >= 0) & pays["oid"].isin(settled.index[settled == "create"])]
    kept = pd.concat([early, open_pays])
    if len(waiting) or len(kept):
        state.update((waiting.index.tolist() + kept["oid"].tolist(), settled.tolist() + ["pay"] * len(kept),
                      waiting["create_time"].tolist() + kept["action_time"].tolist()))
        ends = waiting["create_time"].tolist() + last[early.index].tolist()
        state.setTimeoutTimestamp(max((min(ends) + timeout_s) * 1000, watermark_ms + 1))
    else:
        state.remove()
    for chosen, result in ((paid, "paid"), (late, "timeout")):
        if chosen.any():
            found = orders[chosen]
            yield pd.DataFrame({"oid": found.index, "create_time": found["create_time"].to_numpy(),
                                "pay_time": found["pay_time"].fillna(0).astype("int64").to_numpy(), "result": result})


def order_outcome_stream(orders: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Paid and timed-out orders from an order-event stream (epoch-second times), with
    timers on event time: an order times out when the watermark passes its deadline."""
    events = (orders.where(F.col("status").isin("create", "pay"))
              .withColumn("_ts", F.timestamp_seconds("action_time"))
              .withWatermark("_ts", delay))
    return _by_key_group(events, "oid").applyInPandasWithState(
        _order_step, OUTCOME_SCHEMA, ORDER_STATE, "append", GroupStateTimeout.EventTimeTimeout)
