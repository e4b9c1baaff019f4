"""Reference model that defines the semantics of cache commands by replaying them sequentially."""

from collections import defaultdict, deque
from datetime import datetime, timedelta

START_TIME = datetime(2026, 6, 9, 12)


def make_command(
    seq, key, op, payload=None, *, second=0, ttl=None, field=None
) -> tuple:
    """Build a command log row issued `second` seconds after `START_TIME`."""
    return seq, START_TIME + timedelta(seconds=second), key, op, field, payload, ttl


def simulate_queues(commands: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Replay the queue commands and return the dispatches and pending items, both sorted."""
    queues, dispatches = defaultdict(deque), []
    for seq, _, key, op, _, payload, _ in sorted(set(commands), key=lambda row: row[0]):
        queue = queues[key]
        if op == "RPUSH":
            queue.append((seq, payload))
        elif op == "DEL":
            queue.clear()
        elif op == "LPOP":
            item = queue.popleft() if queue else (None, None)
            dispatches.append((seq, key, *item, len(queue)))
    pending = [
        (key, position, *item, len(queue))
        for key, queue in sorted(queues.items())
        for position, item in enumerate(queue)
    ]
    return dispatches, pending
