"""Tests for dispatch rate limiting, retry backoff and deferral of requests when the receiver is down."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotloom.sinks.dispatch import Response, Outbox
from lotloom.sinks.pacing import (
    CircuitBreaker,
    DispatchPolicy,
    TokenBucket,
    allocate_tokens,
)
from tests.building import bag, run_with_injected_failures, table

SCHEMA = "key string, place int"


def make_timestamping_transport(should_fail=lambda request: False):
    """Return a fake transport that responds with each request's arrival time."""
    return lambda request: Response(
        503 if should_fail(request) else 200, str(time.time())
    )


def make_populated_outbox(spark, store, request_counts, **options):
    outbox = Outbox(spark, store, "key", ["place"], SCHEMA, **options)
    outbox.enqueue(
        table(
            spark,
            SCHEMA,
            [
                (key, position)
                for key, count in request_counts.items()
                for position in range(count)
            ],
        ),
        "run",
    )
    return outbox


def get_calls_by_arrival_time(outbox):
    return sorted(outbox.answers.read().collect(), key=lambda call: float(call.body))


def assert_within_rate_limit(arrival_times, rate):
    arrival_times = sorted(arrival_times)
    assert all(
        later - earlier > 1
        for earlier, later in zip(arrival_times, arrival_times[rate:])
    )


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=20), st.integers(0, 10**4))
def test_all_tokens_are_allocated_in_proportion_to_load(loads, extra_tokens):
    allocations = allocate_tokens(len(loads) + extra_tokens, dict(enumerate(loads)))
    assert sum(allocations.values()) == len(loads) + extra_tokens
    assert all(
        0 < allocations[task] - extra_tokens * load / sum(loads) <= 2
        for task, load in enumerate(loads)
    )


def test_rate_limit_holds_at_receiver_with_variable_latency():
    bucket = TokenBucket(6)

    def send_request(index):
        with bucket.token():
            time.sleep(0.4 * (index < 3))
            return time.monotonic()

    with ThreadPoolExecutor(4) as pool:
        assert_within_rate_limit(pool.map(send_request, range(12)), 6)


def test_circuit_breaker_opens_after_consecutive_failures_and_stays_open():
    breaker, states = CircuitBreaker(2), []
    for has_failed in (True, False, True, True, False):
        breaker.record(has_failed)
        states.append(breaker.is_open)
    assert states == [False, False, False, True, True]


@pytest.mark.parametrize(
    "wrong", [{"rate": 0}, {"tries": 0}, {"breaks_after": 0}, {"backoff": 0.5}]
)
def test_dispatch_policy_rejects_invalid_limits(wrong):
    with pytest.raises(ValueError):
        DispatchPolicy(**wrong)


@pytest.mark.parametrize(
    ("rate", "hot", "others"),
    [(60, 70, 60), (3, 2, 5)],
    ids=["two waves", "fewer than tasks"],
)
def test_rate_limit_applies_across_tasks_and_waves(spark, store, rate, hot, others):
    outbox = make_populated_outbox(
        spark,
        store,
        {"hot": hot} | dict.fromkeys(map(str, range(others)), 1),
        wave_size=40,
    )
    outbox.dispatch(
        "run",
        make_timestamping_transport(lambda request: request["key"] == "0"),
        pacing=DispatchPolicy(rate, 2, pause_seconds=0),
    )
    arrival_times = [float(call.body) for call in get_calls_by_arrival_time(outbox)]
    assert len(arrival_times) == hot + others + 1
    assert_within_rate_limit(arrival_times, rate)


def test_retries_back_off_and_only_last_response_is_final(spark, store):
    outbox = make_populated_outbox(spark, store, {"a": 3})
    policy = DispatchPolicy(
        tries=3,
        pause_seconds=0.1,
        backoff=3,
        pauses_before=lambda request: request["place"] == 2,
    )
    final_responses = outbox.dispatch(
        "run",
        make_timestamping_transport(lambda request: request["place"] == 0),
        pacing=policy,
    )
    assert bag(final_responses, "place", "attempt_no", "http_code") == Counter(
        [(0, 3, 503), (1, 1, 200), (2, 1, 200)]
    )
    delays = [
        float(later.body) - float(earlier.body)
        for earlier, later in pairwise(get_calls_by_arrival_time(outbox))
    ]
    assert all(
        delay >= min_delay
        for delay, min_delay in zip(delays, [0.1, 0.3, 0, 0.1], strict=True)
    )


def test_blocked_key_stays_pending_across_waves_while_other_keys_proceed(spark, store):
    outbox = make_populated_outbox(spark, store, {"held": 6, "free": 6}, wave_size=2)
    policy = DispatchPolicy(tries=2, pause_seconds=0, holds_keys=True)
    outbox.dispatch(
        "run",
        make_timestamping_transport(
            lambda request: (request["key"], request["place"]) == ("held", 1)
        ),
        pacing=policy,
    )
    assert outbox.count_waiting("run") == 5
    run_with_injected_failures(
        lambda: outbox.dispatch("run", make_timestamping_transport(), pacing=policy)
    )
    assert outbox.count_waiting("run") == 0

    calls = get_calls_by_arrival_time(outbox)
    assert [(call.place, call.dispatch_no) for call in calls if call.key == "free"] == [
        (position, 1) for position in range(6)
    ]
    blocked_key_calls = [
        (call.place, call.dispatch_no, call.http_code)
        for call in calls
        if call.key == "held"
    ]
    assert blocked_key_calls == [
        (0, 1, 200),
        (1, 1, 503),
        (1, 1, 503),
        *((position, 2, 200) for position in range(1, 6)),
    ]


def test_circuit_breaker_stops_each_task_during_outage(spark, store):
    def unreachable_transport(request):
        raise ConnectionRefusedError

    outbox = make_populated_outbox(spark, store, dict.fromkeys(map(str, range(100)), 3))
    policy = DispatchPolicy(tries=3, pause_seconds=0, breaks_after=3)
    assert outbox.dispatch(
        "run", unreachable_transport, senders=2, connections=1, pacing=policy
    ).isEmpty()
    assert bag(outbox.answers.read(), "error") == {("ConnectionRefusedError: ",): 6}
    assert outbox.count_waiting("run") == 300
    assert bag(
        outbox.dispatch("run", make_timestamping_transport(), pacing=policy),
        "http_code",
    ) == {(200,): 300}
