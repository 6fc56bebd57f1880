"""Queries that replay the command log through the order books."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.orders import match_command_log
from tickloom.operators import book_views, keyed, matching
from tickloom.operators.journal import ENTRY, FILL, NOTICE
from tickloom.schemas import COMMAND_TOPIC, SYMBOL
from tickloom.sources.messages import decode_commands, filter_by_topic
from tickloom.sources.tables import read_table
from tickloom.workspace import create_scratch_folder


def _read_valid_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    commands_df = read_table(spark, data_dir, "order_commands")
    return keyed.split_rejects(matching.normalize_commands(commands_df))[0]


def command_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON order commands into typed rows, flagging malformed messages."""
    messages_df = filter_by_topic(
        read_table(spark, data_dir, "topic_messages"), COMMAND_TOPIC
    )
    return decode_commands(messages_df).drop("payload")


def commands_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize order commands for matching, adding a reject reason to invalid commands."""
    return matching.normalize_commands(
        read_table(spark, data_dir, "order_commands")
    ).select(
        "seq",
        "order_id",
        "user_id",
        SYMBOL,
        "order_type",
        "action_type",
        "price",
        "quantity",
        "command_time",
        "reject_reason",
    )


def match_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the command log and return the resulting trades."""
    commands_df = read_table(spark, data_dir, "order_commands")
    return match_command_log(commands_df, f"{create_scratch_folder(spark)}/rejected")


def match_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order status events produced by matching."""
    journal_df = matching.match_orders(
        _read_valid_commands(spark, data_dir), [NOTICE, FILL]
    )
    return book_views.status_events(journal_df)


def open_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resting orders after the last command, ranked by execution priority."""
    journal_df = matching.match_orders(_read_valid_commands(spark, data_dir), [ENTRY])
    return book_views.open_orders(
        matching.book_changes(journal_df).filter("remaining_quantity > 0")
    )


def order_book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day resting quantity per price level for each order book."""
    return book_views.closing_depth(_read_valid_commands(spark, data_dir))


def best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid, best ask and spread after each command."""
    return book_views.quote_history(_read_valid_commands(spark, data_dir))
