"""User account queries: registration, logins and holdings."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import accounts
from tickloom.operators import logins, portfolio
from tickloom.sources.tables import read_table, read_tables
from tickloom.workspace import create_scratch_folder


def user_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the registration requests and return the outcome of each."""
    table_path = f"{create_scratch_folder(spark)}/accounts"
    api_requests, existing_accounts = read_tables(
        spark, data_dir, "api_requests", "accounts"
    )
    accounts.account_table(spark, table_path).replace(existing_accounts)
    return accounts.register_users(api_requests, table_path)


def login_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every login attempt, applying a lockout after five failures in five minutes."""
    api_requests, users = read_tables(spark, data_dir, "api_requests", "accounts")
    return accounts.audit_logins(
        api_requests, users, f"{create_scratch_folder(spark)}/logins"
    )


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build non-overlapping sessions per user, each lasting at most 30 minutes."""
    return logins.build_sessions(
        *read_tables(spark, data_dir, "api_requests", "accounts")
    )


def user_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holdings table: each user's net quantity and mean purchase price per stock."""
    trades = read_table(spark, data_dir, "trades")
    return accounts.write_holdings(trades, f"{create_scratch_folder(spark)}/holdings")


def account_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's cash, market value and equity after applying the trades."""
    return portfolio.valuations(*read_tables(spark, data_dir, "accounts", "trades"))


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position, average cost and realized gain per user, stock and market day."""
    return portfolio.realized_gains(read_table(spark, data_dir, "trades"))
