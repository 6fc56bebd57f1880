"""Reconstruct account lockouts and user sessions from the request log.

The only sequential step is finding which failures increment the counter. At most a handful do in
any five minutes, so once they are known, any number of attempts can be labelled with joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import micros, add_duration
from tickloom.operators import keyed
from tickloom.operators.requests import filter_by_route
from tickloom.operators.series import Series, asof_join_forward
from tickloom.workspace import checkpoint, materialize_for_join

EMAIL = "user_email"
SUCCESS = "SUCCESS"


class FailureCounter(NamedTuple):
    """Failed-login counter for one email address. Times are microseconds since the epoch."""

    failures: int
    first_failure: int
    # When the counter expires or, once it reaches the limit, when the lockout ends.
    ends: int


@dataclass(frozen=True)
class LockoutRule:
    """Lock an account for ``block`` after ``max_failures`` within ``window`` of the first failure.

    Successful logins do not reset the counter, and attempts during a lockout are not counted.
    """

    max_failures: int = 5
    window: timedelta = timedelta(minutes=5)
    block: timedelta = timedelta(minutes=5)

    @cached_property
    def window_micros(self) -> int:
        return micros(self.window)

    @cached_property
    def block_micros(self) -> int:
        return micros(self.block)

    def count(
        self, counter: FailureCounter | None, failed_at: int
    ) -> FailureCounter | None:
        """Return the counter after a failure at ``failed_at``, or ``None`` during a lockout."""
        if counter is None or failed_at >= counter.ends:
            counter = FailureCounter(0, failed_at, failed_at + self.window_micros)
        if counter.failures == self.max_failures:
            return None
        triggers_lockout = counter.failures + 1 == self.max_failures
        expires_at = failed_at + self.block_micros if triggers_lockout else counter.ends
        return FailureCounter(counter.failures + 1, counter.first_failure, expires_at)


DEFAULT_LOCKOUT_RULE = LockoutRule()


def label_attempts(
    requests: DataFrame, accounts: DataFrame, rule: LockoutRule = DEFAULT_LOCKOUT_RULE
) -> DataFrame:
    """Label each login with an ``outcome``: UNKNOWN_USER, SUCCESS, FAILED, LOCKED or REFUSED."""
    logins = filter_by_route(requests, "login").selectExpr(
        "seq", EMAIL, "received_at", "password_ok", "unix_micros(received_at) AS at"
    )
    logins = keyed.flag_key_exists(logins, accounts, EMAIL, "known")
    failures = logins.filter("known AND password_ok IS NOT TRUE").select(
        EMAIL, "at", "seq"
    )
    counted_failures = materialize_for_join(_number_failures(failures, rule))

    # A lockout spans at most two time buckets of its own length, so the lookup is an equi-join.
    bucket = f"(at - pmod(at, {rule.block_micros})) DIV {rule.block_micros}"
    lockouts = counted_failures.filter(
        F.col("failure_no") == rule.max_failures
    ).selectExpr(
        f"{EMAIL} AS blocked_email",
        "struct(at, seq) AS locked",
        f"at + {rule.block_micros} AS ends",
        f"explode(array({bucket}, {bucket} + 1)) AS block_slot",
    )
    in_lockout = F.expr(
        f"{EMAIL} = blocked_email AND {bucket} = block_slot "
        "AND struct(at, seq) >= locked AND at < ends"
    )
    outcome = (
        F.when(~F.col("known"), "UNKNOWN_USER")
        .when(F.col("failure_no") == rule.max_failures, "LOCKED")
        .when(F.isnotnull("failure_no"), "FAILED")
        .when(F.isnotnull("ends"), "REFUSED")
        .otherwise(SUCCESS)
    )
    return (
        logins.join(counted_failures.select("seq", "failure_no"), "seq", "left")
        .join(lockouts, in_lockout, "left")
        .select(
            "seq",
            EMAIL,
            "received_at",
            outcome.alias("outcome"),
            "failure_no",
            F.timestamp_micros("ends").alias("blocked_until"),
        )
    )


def _number_failures(failures: DataFrame, rule: LockoutRule) -> DataFrame:
    """Return the failures that increment a counter, with its new value as ``failure_no``."""
    series = Series.of(failures, [EMAIL], ["at", "seq"], descending=True)
    candidates = series.short
    if series.long is not None:
        skewed_series = replace(series, short=series.short.filter("false"))
        candidates = candidates.unionByName(
            _number_skewed_failures(skewed_series, rule)
        )
    return (
        candidates.repartition(EMAIL)
        .sortWithinPartitions(EMAIL, "at", "seq")
        .mapInArrow(
            partial(_count_failures_in_batches, rule),
            f"{EMAIL} STRING, at BIGINT, seq BIGINT, failure_no INT",
        )
        .filter("failure_no IS NOT NULL")
    )


def _count_failures_in_batches(
    rule: LockoutRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_email, counter = None, None
    for batch in batches:
        failure_numbers = []
        for email, failed_at in zip(
            batch[EMAIL].to_pylist(), batch["at"].to_pylist(), strict=True
        ):
            if email != current_email:
                current_email, counter = email, None
            updated_counter = rule.count(counter, failed_at)
            counter = updated_counter or counter
            failure_numbers.append(updated_counter and updated_counter.failures)
        yield batch.append_column("failure_no", pa.array(failure_numbers, pa.int32()))


def _number_skewed_failures(failures_desc: Series, rule: LockoutRule) -> DataFrame:
    """Return the counted failures for email addresses with too many to scan sequentially.

    For each failure, compute in parallel which failures a counter starting there would count and
    which failure would start the next counter. The actual counters are those reachable from the
    address's first failure, found by pointer jumping: doubling each jump until none remain.
    """

    def collect_failure_run(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - rule.max_failures, 0)
        return {"run": F.collect_list(F.struct("at", "seq")).over(frame)}

    runs = failures_desc.trailing(rule.max_failures, collect_failure_run).rows
    runs = runs.withColumn(
        "run", F.expr(f"filter(run, f -> f.at < at + {rule.window_micros})")
    )
    runs = checkpoint(keyed.earliest(runs, [EMAIL, "at"], "seq"))
    expires_at = F.expr(
        f"IF(size(run) = {rule.max_failures}, array_max(run).at + {rule.block_micros}, "
        f"at + {rule.window_micros})"
    )
    jumps = asof_join_forward(runs, runs.drop("run"), [EMAIL], expires_at, "at")
    jumps = checkpoint(
        jumps.filter("next IS NOT NULL").selectExpr(EMAIL, "at", "next.at AS lands")
    )

    run_starts = runs.groupBy(EMAIL).agg(F.min("at").alias("at"))
    while not jumps.isEmpty():
        new_starts = run_starts.join(jumps, [EMAIL, "at"]).selectExpr(
            EMAIL, "lands AS at"
        )
        run_starts = checkpoint(run_starts.union(new_starts).hint("rebalance"))
        next_jumps = jumps.selectExpr(EMAIL, "at AS lands", "lands AS further")
        doubled_jumps = jumps.join(next_jumps, [EMAIL, "lands"]).selectExpr(
            EMAIL, "at", "further AS lands"
        )
        jumps = checkpoint(doubled_jumps)
    return keyed.lookup(runs, run_starts, [EMAIL, "at"]).select(EMAIL, F.inline("run"))


def build_sessions(
    requests: DataFrame,
    accounts: DataFrame,
    lifetime: timedelta = timedelta(minutes=30),
    rule: LockoutRule = DEFAULT_LOCKOUT_RULE,
) -> DataFrame:
    """Build one session per successful login, ending at the next login, logout or expiry."""
    logins = label_attempts(requests, accounts, rule).filter(
        F.col("outcome") == SUCCESS
    )
    logouts = filter_by_route(requests, "logout").dropna(subset=[EMAIL])
    events = logins.selectExpr(
        "seq", EMAIL, "received_at", "'replaced' AS effect"
    ).union(logouts.selectExpr("seq", EMAIL, "received_at", "'logout' AS effect"))
    events_desc = Series.of(
        checkpoint(events), [EMAIL], ["received_at", "seq"], descending=True
    )
    events_with_next = events_desc.trailing(
        1,
        lambda window: {"next": F.lag(F.struct("received_at", "effect")).over(window)},
    )
    expiry = add_duration("received_at", lifetime)
    ends_before_expiry = F.col("next.received_at") < expiry
    return (
        events_with_next.rows.filter("effect = 'replaced'")
        .join(accounts, EMAIL)
        .select(
            "seq",
            "user_id",
            F.col("received_at").alias("started_at"),
            F.least("next.received_at", expiry).alias("ended_at"),
            F.when(ends_before_expiry, F.col("next.effect"))
            .otherwise("expired")
            .alias("end_reason"),
        )
    )
