"""A bounded memory for values that are costly to make and often asked for again."""

from __future__ import annotations

from collections.abc import Callable

#: Values that one memory keeps.
LIMIT = 400_000


class Memory(dict):
    """Remembers what ``make`` returned for the first ``LIMIT`` keys; later ones are made each time."""

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < LIMIT:
            self[key] = value
        return value
