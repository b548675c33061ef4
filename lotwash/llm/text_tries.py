"""A compressed trie (radix tree) of full texts that tracks the minimum id of each text."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass, field

# Estimated memory overhead per node or row, excluding its text.
_OBJECT_OVERHEAD_BYTES = 400


@dataclass(slots=True)
class _Node:
    """A trie node with its incoming edge label and, if terminal, the text's minimum id and rows."""

    label: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    least_id: float | None = None
    rows: Counter | None = None


class TextTrie:
    """A trie that compares texts byte by byte and stores common prefixes once."""

    def __init__(self):
        self._root, self.n_bytes = _Node(b""), 0

    def insert(
        self, text: bytes, doc_id: float, row: Hashable, n_rows: int = 1
    ) -> Mapping:
        """Insert a row and return any rows newly identified as duplicates, with their counts.

        A row is a duplicate if the same text occurs with a smaller id. All other rows are retained.
        """
        terminal = self._terminal(text)
        if terminal.rows and doc_id > terminal.least_id:
            return {row: n_rows}
        duplicates = {}
        if doc_id != terminal.least_id:
            duplicates, terminal.least_id, terminal.rows = (
                terminal.rows or {},
                doc_id,
                Counter(),
            )
        self.n_bytes += _OBJECT_OVERHEAD_BYTES * (
            (row not in terminal.rows) - len(duplicates)
        )
        terminal.rows[row] += n_rows
        return duplicates

    def terminals(self) -> Iterator[tuple[bytes, Mapping]]:
        """Yield each distinct text and the rows that have its minimum id."""
        path, stack = [], [(0, self._root)]
        while stack:
            depth, node = stack.pop()
            path[depth:] = [node.label]
            if node.rows:
                yield b"".join(path), node.rows
            stack += [(depth + 1, child) for child in node.children.values()]

    def _terminal(self, text: bytes) -> _Node:
        node, offset = self._root, 0
        while offset < len(text):
            child = node.children.get(text[offset])
            if child is None:
                child = node.children[text[offset]] = _Node(text[offset:])
                self.n_bytes += _OBJECT_OVERHEAD_BYTES + len(child.label)
            elif not text.startswith(child.label, offset):
                prefix_length = _common_prefix_length(child.label, text, offset)
                split_node = _Node(
                    child.label[:prefix_length], {child.label[prefix_length]: child}
                )
                child.label = child.label[prefix_length:]
                child = node.children[text[offset]] = split_node
                self.n_bytes += _OBJECT_OVERHEAD_BYTES
            node, offset = child, offset + len(child.label)
        return node


def _common_prefix_length(label: bytes, text: bytes, offset: int) -> int:
    """Return the length of the longest common prefix of ``label`` and ``text[offset:]``."""
    view = memoryview(label)
    return bisect_left(
        range(len(label)),
        True,
        key=lambda n: not text.startswith(view[: n + 1], offset),
    )
