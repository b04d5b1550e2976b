"""Dispatch throttling to protect the receiver: rate limiting, retries with backoff, and a circuit breaker."""

import queue
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

# Slightly over a second, to allow for the receiver's clock running slower than ours.
_TOKEN_COOLDOWN_SECONDS = 1.002


@dataclass(frozen=True)
class DispatchPolicy:
    """Rate limit, retry and circuit breaker settings. Defaults to one attempt per request with no rate limit."""

    rate: int | None = None
    """Maximum calls that may reach the receiver in any one-second window, across all tasks."""
    tries: int = 1
    """Maximum attempts per request in one dispatch. Any error or non-200 status is retried."""
    pause_seconds: float = 1.0
    """Minimum delay between a failed call and its first retry."""
    backoff: float = 2.0
    """Multiplier applied to the delay on each subsequent retry."""
    pauses_before: Callable[[Mapping[str, Any]], bool] | None = None
    """Predicate for requests whose first attempt must also wait ``pause_seconds`` after their key's previous call."""
    holds_keys: bool = False
    """Whether a request that exhausts its attempts is deferred to the next dispatch, with its key's later requests."""
    breaks_after: int | None = None
    """Number of consecutive failures after which a task defers all its remaining requests to the next dispatch."""

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.rate, self.tries, self.breaks_after)
        ):
            raise ValueError("rate, tries and breaks_after must be at least 1")
        if self.pause_seconds < 0 or self.backoff < 1:
            raise ValueError("a pause can neither be negative nor shrink")

    @property
    def may_leave_requests(self) -> bool:
        return self.holds_keys or self.breaks_after is not None

    def pause_for(self, request: Mapping[str, Any], attempt_no: int) -> float:
        """Return the minimum delay in seconds between the key's previous call and this attempt."""
        if attempt_no > 1:
            return self.pause_seconds * self.backoff ** (attempt_no - 2)
        return (
            self.pause_seconds
            if self.pauses_before and self.pauses_before(request)
            else 0.0
        )


def allocate_tokens(rate: int, loads: Mapping[int, int]) -> dict[int, int]:
    """Split ``rate`` tokens across at most ``rate`` tasks: one each, and the rest by load so they finish together."""
    spare_tokens = rate - len(loads)
    total_load = sum(loads.values())
    allocation = {
        task: 1 + spare_tokens * load // total_load for task, load in loads.items()
    }
    for task in sorted(loads, key=lambda task: allocation[task] / loads[task])[
        : rate - sum(allocation.values())
    ]:
        allocation[task] += 1
    return allocation


def sleep_until(deadline: float) -> None:
    if (seconds := deadline - time.monotonic()) > 0:
        time.sleep(seconds)


class TokenBucket:
    """Enforces one task's share of the rate limit across all its threads.

    A token has a one-second cooldown after its call has *ended*, so two calls using the same token cannot arrive
    within a second, regardless of latency. The bucket starts empty, since an earlier wave, dispatch or failed attempt
    of this task may have just used the same tokens. The initial tokens are then staggered to avoid a burst.
    """

    def __init__(self, n_tokens: int) -> None:
        self._free_from = queue.PriorityQueue()
        start = time.monotonic() + _TOKEN_COOLDOWN_SECONDS
        for index in range(n_tokens):
            self._free_from.put(start + index / n_tokens)

    @contextmanager
    def token(self) -> Iterator[None]:
        sleep_until(self._free_from.get())
        try:
            yield
        finally:
            self._free_from.put(time.monotonic() + _TOKEN_COOLDOWN_SECONDS)


class CircuitBreaker:
    """Opens permanently after ``failure_threshold`` consecutive failures. Each dispatch starts with a closed one."""

    def __init__(self, failure_threshold: int | None) -> None:
        self._limit = failure_threshold
        self._failures = 0
        self._lock = threading.Lock()
        self.is_open = False

    def record(self, has_failed: bool) -> None:
        with self._lock:
            self._failures = self._failures + 1 if has_failed else 0
            self.is_open |= self._failures == self._limit
