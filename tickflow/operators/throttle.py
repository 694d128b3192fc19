"""Per-client sliding-window rate limiting.

Rejected requests consume no quota, so each decision depends on earlier ones and cannot be computed
with a windowed count. Requests are sorted and evaluated in slices. The quota in use at the start of
each slice comes from a scan over the timestamps alone that skips rejected requests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    collect_list,
    desc,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickflow.functions.times import MICROS_PER_SECOND
from tickflow.operators.ordered import Slices, top_per_key
from tickflow.operators.sequential import with_outcome
from tickflow.settings import require_positive


@dataclass(frozen=True)
class RateLimit:
    """A limit of ``max_requests`` admitted requests in any half-open interval of ``window_seconds``.

    Implements ``SequentialRule`` over epoch microseconds. The state holds the latest admission times.
    """

    max_requests: int = 30
    window_seconds: int = 60

    def __post_init__(self) -> None:
        require_positive(
            max_requests=self.max_requests, window_seconds=self.window_seconds
        )

    def digest(self, values: np.ndarray) -> np.ndarray:
        """Keep the timestamps that can affect the state at the end of the slice.

        A gap of a full window resets the quota, and at most ``max_requests`` requests with the same
        timestamp can be admitted.
        """
        gap_indices = np.flatnonzero(
            np.diff(values) >= self.window_seconds * MICROS_PER_SECOND
        )
        timestamps = values[gap_indices[-1] :] if len(gap_indices) else values
        head = timestamps[: self.max_requests]
        tail = timestamps[self.max_requests :]
        return np.concatenate([head, tail[tail > timestamps[: len(tail)]]])

    def advance(self, state: np.ndarray, digest: np.ndarray) -> np.ndarray:
        """Return the latest admission times at the end of a slice."""
        return np.concatenate([state, digest[self._admitted(state, digest)]])[
            -self.max_requests :
        ]

    def decide(self, state: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the quota in use just before each request."""
        admitted_indices = self._admitted(state, values)
        admitted_counts = len(state) + np.searchsorted(
            admitted_indices, np.arange(len(values))
        )
        admission_times = np.concatenate([state, values[admitted_indices]])
        return admitted_counts - np.searchsorted(
            admission_times,
            values - self.window_seconds * MICROS_PER_SECOND,
            side="right",
        )

    def _admitted(
        self, recent_admissions: np.ndarray, timestamps: np.ndarray
    ) -> list[int]:
        """Return the admitted indices in sorted ``timestamps``, skipping rejections by binary search."""
        quota = self.max_requests
        window_micros = self.window_seconds * MICROS_PER_SECOND
        admitted_indices = []
        expiry_times = (recent_admissions + window_micros).tolist()
        index = 0
        while index < len(timestamps):
            timestamp = timestamps.item(index)
            if len(expiry_times) >= quota and timestamp < expiry_times[-quota]:
                index = int(timestamps.searchsorted(expiry_times[-quota]))
            else:
                admitted_indices.append(index)
                expiry_times.append(timestamp + window_micros)
                index += 1
        return admitted_indices


def throttle(requests: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Rate-limit each client's requests in event-time order. Null client ids share one quota.

    Adds ``in_window``, the quota in use just before the request, and ``admitted``.
    """
    requests = requests.select("request_id", "client_id", "requested_at")
    slices = Slices.of(requests, unix_micros("requested_at"), "request_id")
    return _apply_rate_limit(requests.distinct(), slices, "requested_at", limit)


def throttle_on_arrival(
    requests: DataFrame,
    limit: RateLimit = RateLimit(),
    order_by: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Rate-limit requests in arrival order, without revising earlier decisions.

    Each client's clock is monotonic, so a late request is evaluated at ``decided_at``, the
    running maximum of ``requested_at``.
    """
    slices = Slices.of(requests, *order_by)
    with_decided_at = slices.running(
        requests.distinct(), ["client_id"], decided_at=(F.max, "requested_at")
    )
    return _apply_rate_limit(with_decided_at, slices, "decided_at", limit)


def compact_quota_history(decisions: DataFrame, limit: RateLimit) -> DataFrame:
    """Compact decisions to the timestamps needed to restore each client's quota and clock on replay.

    Keeps the latest admissions, plus the latest rejection if it came after them.
    """
    latest_decisions = top_per_key(
        decisions,
        ["client_id", "admitted"],
        [desc("decided_at")],
        limit.max_requests,
        "age",
    )
    client_states = latest_decisions.groupBy("client_id").agg(
        collect_list(when(col("admitted"), col("decided_at"))).alias("history"),
        F.max("decided_at").alias("clock"),
    )
    has_later_rejection = col("clock") > array_max("history")
    history = when(has_later_rejection, array_append("history", col("clock")))
    return client_states.select(
        "client_id", history.otherwise(col("history")).alias("history")
    )


def delay_requests(requests: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Queue requests over the limit instead of rejecting them, and compute each request's ``sent_at``.

    A request is sent at its request time or one window after the request ``max_requests`` positions
    ahead of it, whichever is later. Within each ``lane`` (queue position modulo ``max_requests``),
    this reduces to a running maximum.
    """
    requests = requests.select("request_id", "client_id", "requested_at")
    requested_micros = unix_micros("requested_at")
    slices = Slices.of(requests, requested_micros, "request_id")
    queue = slices.running(requests.distinct(), ["client_id"], place=(F.sum, lit(1)))
    with_lane = queue.withColumn("lane", col("place") % limit.max_requests)
    offset_micros = (
        floor(col("place") / limit.max_requests)
        * limit.window_seconds
        * MICROS_PER_SECOND
    )
    scheduled = slices.running(
        with_lane,
        ["client_id", "lane"],
        origin=(F.max, requested_micros - offset_micros),
    )
    sent_micros = col("origin") + offset_micros
    return scheduled.select(
        *requests.columns,
        timestamp_micros(sent_micros).alias("sent_at"),
        ((sent_micros - requested_micros) / MICROS_PER_SECOND).alias("waited_seconds"),
    )


def _apply_rate_limit(
    requests: DataFrame, slices: Slices, time_column: str, limit: RateLimit
) -> DataFrame:
    decisions = with_outcome(
        requests, slices, "client_id", unix_micros(time_column), limit
    )
    in_window = col("outcome").cast("int")
    return decisions.select(
        *requests.columns,
        in_window.alias("in_window"),
        (in_window < limit.max_requests).alias("admitted"),
    )
