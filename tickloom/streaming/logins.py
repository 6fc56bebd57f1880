"""Streaming detection of account lockouts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import micros
from tickloom.operators.logins import (
    EMAIL,
    DEFAULT_LOCKOUT_RULE,
    FailureCounter,
    LockoutRule,
)
from tickloom.operators.requests import filter_by_route
from tickloom.schemas import to_ddl
from tickloom.sources.store import Table
from tickloom.streaming.folding import Columns, Fold
from tickloom.streaming.runner import NO_TRIGGER_DELAY

_TIME_COLUMNS = ("first_failure_at", "locked_at", "blocked_until")
_COLUMNS = ("seq", "user_id", EMAIL, *_TIME_COLUMNS)


def _schema(time_type: str) -> str:
    return f"seq BIGINT, user_id BIGINT, {EMAIL} STRING, {to_ddl(dict.fromkeys(_TIME_COLUMNS, time_type))}"


def lockout_log(spark: SparkSession, path: str) -> Table:
    """Return the log table of lockouts, each identified by the failed login that triggered it."""
    return Table(spark, path, _schema("TIMESTAMP"))


def start_lockouts(
    requests: DataFrame,
    accounts: DataFrame,
    log_path: str,
    state_dir: str,
    rule: LockoutRule = DEFAULT_LOCKOUT_RULE,
    lateness: timedelta = timedelta(minutes=1),
    every: timedelta | None = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Log each lockout when the failed login that triggers it arrives.

    A failure counter or lockout is evicted from state once event time is ``lateness`` past its expiry.
    """
    failures = (
        filter_by_route(requests, "login")
        .filter("password_ok IS NOT TRUE")
        .selectExpr("seq", EMAIL, "unix_micros(received_at) AS at")
        .join(accounts.select(EMAIL, "user_id"), EMAIL)
    )
    log_table = lockout_log(requests.sparkSession, log_path)

    def process_batch(lockouts: DataFrame, label: str) -> None:
        log_table.append(
            lockouts.withColumns(
                {name: F.timestamp_micros(name) for name in _TIME_COLUMNS}
            ),
            label,
        )

    def is_unexpired(batch: DataFrame) -> Column:
        expires_at = F.from_json("state", "ARRAY<BIGINT>")[
            FailureCounter._fields.index("ends")
        ]
        return expires_at > batch.agg(F.max("at")).first()[0] - micros(lateness)

    fold = Fold(
        [EMAIL],
        ["at", "seq"],
        partial(_detect_lockouts, rule),
        _schema("BIGINT"),
        is_unexpired,
    )
    return fold.start(failures, process_batch, state_dir, every)


def _detect_lockouts(
    rule: LockoutRule, failures: Columns, state: list | None
) -> tuple[Columns, FailureCounter]:
    counter = FailureCounter(*state) if state else None
    account = (failures["user_id"][0], failures[EMAIL][0])
    lockouts = []
    for failed_at, seq in zip(
        failures["at"].tolist(), failures["seq"].tolist(), strict=True
    ):
        updated_counter = rule.count(counter, failed_at)
        counter = updated_counter or counter
        if updated_counter and updated_counter.failures == rule.max_failures:
            lockouts.append(
                (
                    seq,
                    *account,
                    updated_counter.first_failure,
                    failed_at,
                    updated_counter.ends,
                )
            )
    return dict(zip(_COLUMNS, zip(*lockouts))), counter
