"""Naive reference matching engine that rescans a list of resting orders for every operation."""

from collections import defaultdict
from datetime import timedelta, timezone
from itertools import accumulate, count

MARKET_TIMEZONE = timezone(timedelta(hours=7))


class ReferenceExchange:
    """Compute the expected matching engine output for a list of accepted commands."""

    def __init__(self, commands: list[dict]):
        self.trades = []
        self.events = []
        self.quotes = []
        self.orders = {}
        self._resting = defaultdict(list)
        self._last_price = {}
        self._depth = {}
        for command in sorted(commands, key=lambda command: command["seq"]):
            self.take(command)

    def take(self, command: dict) -> None:
        """Process one command and record the resulting quote and market depth."""
        self._command, self._symbol = command, command["stock_symbol"]
        self._event_numbers = count(1)
        self._handle(command)
        self._observe(command)

    @property
    def depth(self) -> list[dict]:
        return [level for levels in self._depth.values() for level in levels]

    @property
    def open_orders(self) -> list[dict]:
        return [
            {"stock_symbol": symbol, "priority": priority}
            | {field: value for field, value in order.items() if field != "fills"}
            | {"filled_quantity": sum(size for size, _ in order["fills"])}
            for symbol in self._resting
            for side in ("BUY", "SELL")
            for priority, order in enumerate(self._queue(symbol, side), 1)
        ]

    def _queue(self, symbol: str, side: str) -> list[dict]:
        orders = [
            order for order in self._resting[symbol] if order["order_type"] == side
        ]
        return sorted(
            orders, key=lambda order: order["price"] * (-1 if side == "BUY" else 1)
        )

    def _handle(self, command: dict) -> None:
        book = self._resting[self._symbol]
        updates = {"price": command["price"], "remaining_quantity": command["quantity"]}
        if command["action_type"] == "NEW":
            order = {
                field: command[field] for field in ("order_id", "user_id", "order_type")
            }
            order["fills"] = []
            self.orders[command["seq"]] = order
            self._report(order, "PENDING", "Order received")
        else:
            targets = [
                order for order in book if order["order_id"] == command["order_id"]
            ]
            if not targets:
                return
            targets = [
                order for order in targets if order["order_type"] == "BUY"
            ] or targets
            book[:] = [order for order in book if order not in targets]
            order = targets[0]
            if command["action_type"] == "CANCEL":
                self._report(order, "CANCELLED", "Order cancelled")
                return
            self._report(order, "PENDING", "Order updated")
        order.update(
            {field: value for field, value in updates.items() if value is not None}
        )
        order["entry_seq"] = command["seq"]
        self._trade(order)
        book[:] = [order for order in (*book, order) if order["remaining_quantity"]]

    def _trade(self, taker: dict) -> None:
        is_buy = taker["order_type"] == "BUY"
        for fill_no, maker in enumerate(
            self._queue(self._symbol, "SELL" if is_buy else "BUY"), 1
        ):
            buy, sell = (taker, maker) if is_buy else (maker, taker)
            size = min(buy["remaining_quantity"], sell["remaining_quantity"])
            if not size or buy["price"] < sell["price"]:
                return
            for order, contra in ((maker, taker), (taker, maker)):
                order["remaining_quantity"] -= size
                order["fills"].append((size, maker["price"]))
                status = "PARTIALLY_FILLED" if order["remaining_quantity"] else "FILLED"
                self._report(
                    order, status, f"Matched {size} shares with {contra['order_id']}"
                )
            self.trades.append(
                {
                    "seq": self._command["seq"],
                    "fill_no": fill_no,
                    "trade_id": f"{self._symbol}-{self._command['seq']}-{fill_no}",
                    "stock_symbol": self._symbol,
                    "buy_order_id": buy["order_id"],
                    "sell_order_id": sell["order_id"],
                    "buy_user_id": buy["user_id"],
                    "sell_user_id": sell["user_id"],
                    "matched_price": maker["price"],
                    "matched_quantity": size,
                    "trade_timestamp": self._command["command_time"],
                }
            )

    def _report(self, order: dict, status: str, details: str) -> None:
        filled_qty, avg_price = fill_totals(order)
        self.events.append(
            {
                "seq": self._command["seq"],
                "event_no": next(self._event_numbers),
                "stock_symbol": self._symbol,
                "order_id": order["order_id"],
                "status_at_event": status,
                "filled_quantity_at_event": filled_qty,
                "filled_price_avg_at_event": avg_price,
                "event_timestamp": self._command["command_time"],
                "event_details": details,
            }
        )

    def _observe(self, command: dict) -> None:
        symbol = self._symbol
        day = command["received_at"].astimezone(MARKET_TIMEZONE).date()
        if self.trades and self.trades[-1]["seq"] == command["seq"]:
            self._last_price[symbol] = self.trades[-1]["matched_price"]
        quote = {"seq": command["seq"], "stock_symbol": symbol}
        self._depth[symbol, day] = []
        for side, quote_side in (("BUY", "bid"), ("SELL", "ask")):
            levels = defaultdict(list)
            for order in self._queue(symbol, side):
                levels[order["price"]].append(order["remaining_quantity"])
            cumulative_sizes = list(accumulate(map(sum, levels.values())))
            quote[f"best_{quote_side}"] = next(iter(levels), None)
            quote[f"{quote_side}_quantity"] = (
                cumulative_sizes[0] if cumulative_sizes else 0
            )
            self._depth[symbol, day] += [
                {
                    "stock_symbol": symbol,
                    "market_date": day,
                    "order_type": side,
                    "level": i + 1,
                }
                | {"price": price, "order_count": len(sizes), "quantity": sum(sizes)}
                | {"cumulative_quantity": cumulative_sizes[i]}
                for i, (price, sizes) in enumerate(levels.items())
            ]
        bid, ask = quote["best_bid"], quote["best_ask"]
        spread = ask - bid if bid and ask else None
        self.quotes.append(
            quote | {"spread": spread, "last_price": self._last_price.get(symbol)}
        )


def fill_totals(order: dict) -> tuple[int, float]:
    """Return an order's filled quantity and volume-weighted average fill price."""
    filled = sum(size for size, _ in order["fills"])
    return filled, (
        sum(size * price for size, price in order["fills"]) / filled if filled else 0.0
    )
