"""The service's eight operational counters, over a whole log or per minute.

Counters follow the service: ``requests`` counts requests with a known action,
``errors`` every failed request (unknown actions included), and each action
has a success counter (status 1) and a failure counter (the transaction
error, ``ACTION_BUCKET_SQL_BUCKET_ERROR``).  Invalid parameters count in
``requests`` and ``errors`` only.  One aggregation computes all eight
(partial aggregation first, so no task sees more than its share), then an
unpivot turns the columns into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketry.functions import cleaning as C
from bucketry.schemas import COUNTER_NAMES

_SHORT = {C.ACTION_ADD: "add", C.ACTION_DELETE: "delete", C.ACTION_REPLACE: "replace"}


def counter_columns(action: Column | str = "action", status: Column | str = "status",
                    error_id: Column | str = "error_id") -> list[Column]:
    """Eight count expressions over validated requests, named as the counters."""
    a = F.col(action) if isinstance(action, str) else action
    s = F.col(status) if isinstance(status, str) else status
    e = F.col(error_id) if isinstance(error_id, str) else error_id
    exprs = {
        "requests": F.count_if(a.isNotNull()),
        "errors": F.count_if(s == 0),
    }
    for full, short in _SHORT.items():
        exprs[f"{short}_success"] = F.count_if((a == full) & (s == 1))
        exprs[f"{short}_failure"] = F.count_if((a == full) & (e == C.ERR_SQL))
    return [exprs[name].cast("long").alias(name) for name in COUNTER_NAMES]


def _unpivot(wide: DataFrame, ids: Sequence[str]) -> DataFrame:
    return wide.unpivot(list(ids), COUNTER_NAMES, "counter", "value")


def action_counters(validated: DataFrame) -> DataFrame:
    """Eight rows (counter, value) over all validated requests."""
    return _unpivot(validated.agg(*counter_columns()), [])


def windowed_counters(validated: DataFrame, width: str = "60 seconds",
                      watermark: str | None = None) -> DataFrame:
    """Eight rows per tumbling window of ``ts`` that holds a request.

    Requests without ``ts`` are left out.  With ``watermark`` (streaming),
    window state is dropped once the watermark passes the window's end.
    """
    timed = validated.where(F.col("ts").isNotNull())
    if watermark:
        timed = timed.withWatermark("ts", watermark)
    wide = timed.groupBy(F.window("ts", width).alias("w")).agg(*counter_columns())
    wide = wide.select(F.col("w.start").alias("window_start"), *COUNTER_NAMES)
    return _unpivot(wide, ["window_start"])
