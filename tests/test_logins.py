"""Tests for login lockouts and sessions. Accounts and login attempts are synthetic."""

import random
from datetime import timedelta

import pytest

from tests.support import at, collect_column, table, collect_sorted_tuples
from tickloom.operators.logins import LockoutRule, label_attempts, build_sessions

ANN, BOB = "ann@desk.example", "bob@desk.example"


def make_login_attempt(
    seconds: float,
    password_ok: bool | None,
    email: str | None = ANN,
    route: str = "login",
) -> dict:
    return {
        "route": route,
        "user_email": email,
        "password_ok": password_ok,
        "received_at": at(seconds),
    }


@pytest.fixture(scope="module")
def accounts(spark):
    rows = [{"user_id": 1, "user_email": ANN}, {"user_id": 2, "user_email": BOB}]
    return table(spark, "accounts", rows).checkpoint()


def test_fifth_failure_locks_account_for_five_minutes(spark, accounts):
    cases = [
        *((make_login_attempt(10 * n, False), "FAILED") for n in range(4)),
        (make_login_attempt(40, True), "SUCCESS"),
        (make_login_attempt(40, None), "LOCKED"),
        (make_login_attempt(40, True), "REFUSED"),
        (make_login_attempt(100, True, BOB), "SUCCESS"),
        (make_login_attempt(100, True, ANN.upper()), "UNKNOWN_USER"),
        (make_login_attempt(100, True, None), "UNKNOWN_USER"),
        (make_login_attempt(339.999999, False), "REFUSED"),
        (make_login_attempt(340, True), "SUCCESS"),
    ]
    labelled_df = label_attempts(
        table(spark, "api_requests", [row for row, _ in cases]), accounts
    )
    assert collect_column(labelled_df, "outcome") == [outcome for _, outcome in cases]
    assert set(collect_column(labelled_df, "blocked_until")) == {None, at(340)}


def test_failure_counter_expiry_is_measured_from_first_failure(spark, accounts):
    requests_df = table(
        spark,
        "api_requests",
        [make_login_attempt(t, False) for t in (0, 297, 298, 299, 300, 301)],
    )
    assert collect_column(label_attempts(requests_df, accounts), "failure_no") == [
        1,
        2,
        3,
        4,
        1,
        2,
    ]


@pytest.mark.parametrize("segment_rows", [10_000, 150])
def test_sustained_attack_labels_match_sequential_reference(
    spark, accounts, cut_series, segment_rows
):
    rng = random.Random(5)
    times = [rng.randrange(6000) for _ in range(600)] + [3000] * 300
    requests = [make_login_attempt(seconds, rng.random() < 0.2) for seconds in times]
    expected, failure_times, blocked_until = {}, [], 0
    for seconds, seq in sorted(zip(times, range(1, len(requests) + 1), strict=True)):
        if seconds < blocked_until:
            expected[seq] = "REFUSED"
        elif requests[seq - 1]["password_ok"]:
            expected[seq] = "SUCCESS"
        else:
            failure_times = (
                [*failure_times, seconds]
                if failure_times and seconds < failure_times[0] + 40
                else [seconds]
            )
            expected[seq] = "FAILED"
            if len(failure_times) == 4:
                expected[seq], failure_times, blocked_until = "LOCKED", [], seconds + 25

    cut_series(segment_rows)
    rule = LockoutRule(4, window=timedelta(seconds=40), block=timedelta(seconds=25))
    labelled_df = label_attempts(
        table(spark, "api_requests", requests).checkpoint(), accounts, rule
    )
    assert collect_sorted_tuples(labelled_df, "seq", "outcome") == sorted(
        expected.items()
    )


def test_session_ends_on_next_login_logout_or_expiry(spark, accounts):
    requests = [
        make_login_attempt(0, True),
        make_login_attempt(5, False),
        make_login_attempt(10, True),
        make_login_attempt(20, None, route="logout"),
        make_login_attempt(30, True),
        make_login_attempt(40, None, BOB, route="logout"),
        make_login_attempt(1830, None, route="logout"),
    ]
    sessions_df = build_sessions(table(spark, "api_requests", requests), accounts)
    assert collect_sorted_tuples(
        sessions_df, "started_at", "ended_at", "end_reason"
    ) == [
        (at(0), at(10), "replaced"),
        (at(10), at(20), "logout"),
        (at(30), at(1830), "expired"),
    ]
