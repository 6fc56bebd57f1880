"""Process web service requests for order placement, order cancellation and user registration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ids import stable_uuid
from tickloom.functions.numbers import parse_integer
from tickloom.functions.rules import first_failed_check
from tickloom.operators import keyed
from tickloom.operators.series import Series
from tickloom.schemas import (
    BUY,
    CANCEL,
    MONEY,
    NEW,
    OPEN_STATUSES,
    PENDING,
    SELL,
    SYMBOL,
)
from tickloom.workspace import checkpoint

# Column limits of the order table.
MAX_SYMBOL_LENGTH = 10
MAX_QUANTITY = 2**31 - 1

# Each run allocates user ids from a block of size 2**_ID_BLOCK_BITS.
_ID_BLOCK_BITS = 40

_WHOLE_CENTS_PATTERN = r"\A\d++(?:\.\d\d?0*+)?\z"

# No whitespace, a non-empty local part, exactly one @, and at least two non-empty domain labels.
_EMAIL_PATTERN = r"\A[^@\s]++@[^@\s.]++(?:\.[^@\s.]++)++\z"


def filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    """Return the requests for the given route."""
    return requests.filter(F.col("route") == route)


def validate_orders(
    requests: DataFrame, accounts: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Parse each ``place`` request and record its first failed check in ``reject_reason``.

    Whitespace is not trimmed. The raw field values are preserved in the ``sent`` struct.
    """
    price = F.col("price")
    parsed = filter_by_route(requests, "place").select(
        "seq",
        "received_at",
        F.struct("user_id", SYMBOL, "order_type", "price", "quantity").alias("sent"),
        parse_integer(F.col("user_id")).alias("user_id"),
        F.upper(SYMBOL).alias(SYMBOL),
        "order_type",
        F.when(price.rlike(_WHOLE_CENTS_PATTERN), price.try_cast(MONEY)).alias("price"),
        parse_integer(F.col("quantity")).alias("quantity"),
    )
    flagged = keyed.flag_key_exists(parsed, accounts, "user_id", "known_user")
    flagged = keyed.flag_key_exists(flagged, stocks, SYMBOL, "known_stock")
    reason = first_failed_check(
        user_id=F.isnotnull("user_id"),
        stock_symbol=F.length(f"sent.{SYMBOL}").between(1, MAX_SYMBOL_LENGTH),
        order_type=F.col("order_type").isin(BUY, SELL),
        price=price > 0,
        quantity=F.col("quantity").between(0, MAX_QUANTITY),
        unknown_user=F.col("known_user"),
        unknown_stock=F.col("known_stock"),
    )
    return flagged.withColumn("reject_reason", reason).drop("known_user", "known_stock")


def pending_orders(valid_requests: DataFrame) -> DataFrame:
    """Create an unfilled pending order for each valid request, with an id stable across reruns."""
    return valid_requests.select(
        "seq",
        stable_uuid(F.unix_micros("received_at"), "seq").alias("order_id"),
        "user_id",
        SYMBOL,
        "order_type",
        "price",
        "quantity",
        F.lit(0).cast("bigint").alias("filled_quantity"),
        F.lit(0).cast(MONEY).alias("filled_price_avg"),
        F.lit(PENDING).alias("status"),
        F.col("received_at").alias("created_timestamp"),
        F.col("received_at").alias("last_updated_timestamp"),
    )


def new_commands(orders: DataFrame) -> DataFrame:
    """Build a NEW command, ready for matching, for each open order's remaining quantity."""
    return orders.selectExpr(
        "seq",
        "order_id",
        "string(user_id) AS user_id",
        SYMBOL,
        "order_type",
        f"'{NEW}' AS action_type",
        "double(price) AS price",
        "quantity - filled_quantity AS quantity",
        "filled_quantity",
        "filled_quantity * double(filled_price_avg) AS filled_value",
        "created_timestamp AS command_time",
    )


def validate_cancellations(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Determine the ``outcome`` of each ``cancel`` request: CANCEL, NOT_CANCELLABLE or NOT_FOUND.

    Only open orders can be cancelled; the command fields are null for all other requests.
    """
    cancellations = filter_by_route(requests, "cancel").select(
        "seq",
        F.lower("order_id").alias("order_id"),
        F.col("received_at").alias("event_timestamp"),
    )
    is_open = F.col("status").isin(*OPEN_STATUSES)
    outcome = (
        F.when(F.isnull("status"), "NOT_FOUND")
        .when(is_open, CANCEL)
        .otherwise("NOT_CANCELLABLE")
    )
    command_columns = (
        "user_id",
        SYMBOL,
        "order_type",
        "price",
        "quantity",
        "event_timestamp",
    )
    return (
        cancellations.join(orders, "order_id", "left")
        .withColumn("user_id", F.col("user_id").cast("string"))
        .select(
            "seq",
            "order_id",
            outcome.alias("outcome"),
            "status",
            *(F.when(is_open, F.col(name)).alias(name) for name in command_columns),
        )
    )


def validate_registrations(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Determine the ``outcome`` of each ``register`` request: CREATED, DUPLICATE or INVALID.

    Email domains are lowercased. The first valid request for each unregistered email is accepted,
    and accepted requests are assigned consecutive user ids.
    """
    email = F.trim("user_email")
    normalized_email = F.concat_ws(
        "@",
        F.substring_index(email, "@", 1),
        F.lower(F.substring_index(email, "@", -1)),
    )
    is_valid = email.rlike(_EMAIL_PATTERN) & F.isnotnull("user_name")
    registrations = filter_by_route(requests, "register").select(
        "seq",
        "received_at",
        F.when(is_valid, normalized_email).alias("user_email"),
        "user_name",
    )
    first_per_email = (
        registrations.dropna(subset=["user_email"])
        .groupBy("user_email")
        .agg(F.min("seq").alias("seq"))
    )
    accepted = checkpoint(
        keyed.anti_join(first_per_email, accounts, ["user_email"]).select("seq")
    )
    id_offsets = Series.of(accepted, [], ["seq"]).numbered("user_id").rows
    outcome = (
        F.when(F.isnull("user_email"), "INVALID")
        .when(F.isnull("user_id"), "DUPLICATE")
        .otherwise("CREATED")
    )
    return registrations.join(id_offsets, "seq", "left").select(
        "seq",
        outcome.alias("outcome"),
        "user_email",
        "user_name",
        (F.col("user_id") + _start_of_free_ids(accounts)).alias("user_id"),
        "received_at",
    )


def _start_of_free_ids(accounts: DataFrame) -> int:
    """Return the highest user id, or the start of an unused block if new ids could overflow."""
    max_id = accounts.agg(F.max("user_id")).first()[0] or 0
    if max_id < 2**63 - 2**_ID_BLOCK_BITS:
        return max_id
    used_blocks = accounts.select(
        F.shiftright("user_id", _ID_BLOCK_BITS).alias("id")
    ).distinct()
    free_blocks = keyed.anti_join(
        accounts.sparkSession.range(2 ** (63 - _ID_BLOCK_BITS)), used_blocks, ["id"]
    )
    return free_blocks.agg(F.min("id")).first()[0] << _ID_BLOCK_BITS
