"""In-memory limit order book for a single symbol, used to match one command at a time."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

from tickloom.schemas import BUY, NEW, SELL, UPDATE

# Action that resumes matching a paused order.
RESUME = "RESUME"

_OPPOSITE = {BUY: SELL, SELL: BUY}

# Price multiplier that makes better prices sort first on both sides.
_SIGN = {BUY: -1, SELL: 1}


@dataclass(slots=True)
class Order:
    """An order's current book entry. An update replaces it with a new entry."""

    entry_seq: int
    order_id: str
    user_id: str | None
    order_type: str
    price: float
    remaining_quantity: int
    filled_quantity: int = 0
    filled_value: float = 0.0


class OrderBook:
    """Resting orders in price-time priority."""

    def __init__(self):
        # Lazy deletion: removed orders stay in the heaps at zero quantity until they reach the top.
        self._queues: dict[str, list[tuple[float, int, Order]]] = {BUY: [], SELL: []}
        self._by_id: dict[str, dict[int, Order]] = {}
        self.levels: dict[tuple[str, float], list[int]] = {}
        # The ``entry_seq`` of the last loaded order on each partially loaded side.
        self.last_loaded: set[int] = set()
        self.paused = False

    def __iter__(self) -> Iterator[Order]:
        return (order for entries in self._by_id.values() for order in entries.values())

    def best(self, side: str) -> Order | None:
        """Return the highest-priority order on a side, or ``None`` if the side is empty."""
        queue = self._queues[side]
        while queue and not queue[0][2].remaining_quantity:
            heapq.heappop(queue)
        return queue[0][2] if queue else None

    def quote(self, side: str) -> tuple[float | None, int]:
        """Return the best price on a side and the total quantity resting at that price."""
        order = self.best(side)
        return (order.price, self.levels[side, order.price][1]) if order else (None, 0)

    def resolve(self, action: str, requested: Order) -> Order | None:
        """Return the order to submit for a command, removing any entries it cancels or replaces.

        A cancelled order has zero remaining quantity. An updated order keeps its side, user and
        fills, as well as its price or quantity if the command omits them. An id present on both
        sides resolves to the BUY orders, and an unknown id returns ``None``.
        """
        if action in (NEW, RESUME):
            return requested
        entries = self._by_id.get(requested.order_id)
        if not entries:
            return None
        entries = {
            seq: o for seq, o in entries.items() if o.order_type == BUY
        } or entries
        oldest = entries[min(entries)]
        price = requested.price
        quantity = requested.remaining_quantity
        updated = replace(
            oldest,
            entry_seq=requested.entry_seq,
            price=oldest.price if price is None else price,
            remaining_quantity=(
                oldest.remaining_quantity if quantity is None else quantity
            ),
        )
        for order in list(entries.values()):
            self._reduce(order, order.remaining_quantity)
        return updated if action == UPDATE else oldest

    def submit(self, order: Order) -> Iterator[tuple[Order, int]]:
        """Match the order up to its limit price and add any remainder to the book.

        Yields the resting order and the quantity of each fill, after applying it to both orders.
        If matching reaches a ``last_loaded`` order, sets ``paused`` and does not add the remainder.
        """
        opposite_side = _OPPOSITE[order.order_type]
        signed_limit = _SIGN[opposite_side] * order.price
        while order.remaining_quantity:
            resting = self.best(opposite_side)
            if resting is None or _SIGN[opposite_side] * resting.price > signed_limit:
                self.rest(order)
                return
            if resting.entry_seq in self.last_loaded:
                self.paused = True
                return
            quantity = min(order.remaining_quantity, resting.remaining_quantity)
            for matched_order in (order, resting):
                matched_order.filled_quantity += quantity
                matched_order.filled_value += quantity * resting.price
            order.remaining_quantity -= quantity
            self._reduce(resting, quantity)
            yield resting, quantity

    def rest(self, order: Order) -> None:
        """Add an order to the book without matching it."""
        heap_entry = (_SIGN[order.order_type] * order.price, order.entry_seq, order)
        heapq.heappush(self._queues[order.order_type], heap_entry)
        self._by_id.setdefault(order.order_id, {})[order.entry_seq] = order
        self.adjust_level(order.order_type, order.price, 1, order.remaining_quantity)

    def adjust_level(
        self, side: str, price: float, count_delta: int, quantity_delta: int
    ) -> None:
        """Adjust a price level's order count and quantity, removing it if no orders remain."""
        level = self.levels.setdefault((side, price), [0, 0])
        level[0] += count_delta
        level[1] += quantity_delta
        if not level[0]:
            del self.levels[side, price]

    def _reduce(self, order: Order, quantity: int) -> None:
        order.remaining_quantity -= quantity
        is_depleted = not order.remaining_quantity
        self.adjust_level(order.order_type, order.price, -is_depleted, -quantity)
        if is_depleted:
            entries = self._by_id[order.order_id]
            del entries[order.entry_seq]
            if not entries:
                del self._by_id[order.order_id]
