"""Tables that a Python worker keeps between batches and tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable

#: What an entry takes besides the bytes of its key and value.
ENTRY_BYTES = 150


class RecentTable(dict):
    """Values of byte strings seen lately, within about ``most_bytes`` of memory.

    When half of that is full, the table starts anew and the full one serves as a second choice until the next time.
    Entries in use thus stay, and others go.
    """

    def __init__(self, most_bytes: int):
        super().__init__()
        self.half, self.size, self.older = most_bytes // 2, 0, {}

    def keep(self, key: bytes, value: bytes) -> bytes:
        if self.size >= self.half:
            self.older, self.size = dict(self), 0
            self.clear()
        self.size += len(key) + len(value) + ENTRY_BYTES
        self[key] = value
        return value

    def recall(self, key: bytes) -> bytes | None:
        """The value of a key that is not in the new table but may be in the one before."""
        value = self.older.get(key)
        return value if value is None else self.keep(key, value)


_held: dict[Hashable, object] = {}


def held(name: Hashable, make: Callable[[], object]) -> object:
    """The large object of that name; any other that this worker holds is dropped first, so stages don't pile up theirs."""
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def drop_held() -> None:
    """Free what earlier stages left in this worker."""
    _held.clear()
