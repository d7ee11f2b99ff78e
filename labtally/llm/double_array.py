"""Double-array trie of byte strings (Aoe, 1989), with NumPy traversal vectorized over start positions."""

from collections import defaultdict, deque
from collections.abc import Mapping

import numpy as np

_FREE_SLOT = -1
# Sentinel that terminates every traversal: UTF-8 never uses this byte, so no key contains it.
STOP_BYTE = b"\xff"


class DoubleArrayTrie:
    """Trie where state ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``. The root is 0."""

    def __init__(self, values: Mapping[bytes, int]):
        size = sum(map(len, values)) + 1024
        base, check, value = [1] * size, [_FREE_SLOT] * size, [_FREE_SLOT] * size
        queue, search_from, last_base = deque([(0, 0, sorted(values))]), 256, 1
        while queue:
            state, depth, keys = queue.popleft()
            children = defaultdict(list)
            for key in keys:
                if len(key) == depth:
                    value[state] = values[key]
                else:
                    children[key[depth]].append(key)
            if not children:
                continue
            # Skip free slots far behind the last allocation to keep construction time linear.
            search_from = check.index(_FREE_SLOT, max(search_from, last_base - 64))
            offset = search_from - min(children)
            while any(check[offset + byte] != _FREE_SLOT for byte in children):
                offset += 1
            base[state], last_base = offset, max(last_base, offset)
            if last_base + 1024 > len(check):
                base, check, value = (
                    base + [1] * 1024,
                    check + [_FREE_SLOT] * 1024,
                    value + [_FREE_SLOT] * 1024,
                )
            for byte, child_keys in children.items():
                check[offset + byte] = state
                queue.append((offset + byte, depth + 1, child_keys))
        self._base, self._check, self._value = (
            np.array(array[: last_base + 256]) for array in (base, check, value)
        )

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key match in ``data``, which must end with :data:`STOP_BYTE`."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        results, length = [(starts[:0],) * 3], 0
        while len(starts):
            next_states = self._base[states] + data[starts + length]
            active = np.flatnonzero(self._check[next_states] == states)
            starts = starts[active]
            states = next_states[active]
            length = length + 1
            values = self._value[states]
            terminal = np.flatnonzero(values != _FREE_SLOT)
            results.append(
                (starts[terminal], starts[terminal] + length, values[terminal])
            )
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))
