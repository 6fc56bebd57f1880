"""User account jobs: registration, login auditing and holdings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.logins import (
    EMAIL,
    DEFAULT_LOCKOUT_RULE,
    SUCCESS,
    LockoutRule,
    label_attempts,
)
from tickloom.operators.portfolio import holdings
from tickloom.operators.requests import validate_registrations
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.store import Table
from tickloom.workspace import checkpoint


def account_table(spark: SparkSession, path: str) -> Table:
    """Return the table of registered users."""
    return Table(spark, path, TABLE_SCHEMAS["accounts"])


def register_users(request_log: DataFrame, table_path: str) -> DataFrame:
    """Append new accounts with a balance of 0 and return the outcome of each ``register`` request."""
    table = account_table(request_log.sparkSession, table_path)
    outcomes = checkpoint(validate_registrations(request_log, table.read()))
    new_accounts = outcomes.filter("outcome = 'CREATED'")
    table.append(
        new_accounts.withColumns(
            {"balance": F.lit(0), "created_at": F.col("received_at")}
        )
    )
    return outcomes.drop("received_at")


def audit_logins(
    request_log: DataFrame,
    accounts: DataFrame,
    login_log_path: str,
    rule: LockoutRule = DEFAULT_LOCKOUT_RULE,
) -> DataFrame:
    """Label each login attempt, and append the successful ones to the login log."""
    attempts = checkpoint(label_attempts(request_log, accounts, rule))
    logins = (
        attempts.filter(F.col("outcome") == SUCCESS)
        .join(accounts, EMAIL)
        .selectExpr("seq", EMAIL, "user_name", "received_at AS login_time")
    )
    Table.like(logins, login_log_path).append_new(logins, ["seq"])
    return attempts


def write_holdings(trades: DataFrame, table_path: str) -> DataFrame:
    """Compute holdings from the trades, overwrite the holdings table and return its contents."""
    holdings_df = holdings(trades)
    return Table.like(holdings_df, table_path).replace(holdings_df).read()
