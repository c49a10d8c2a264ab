"""A compressed radix trie that deduplicates byte strings within a task, tracking each owner id."""

import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa

from jobmart.sources.storage import resolve_arrow_file_system

_NODE_BYTES = 400
_SPILL_SCHEMA = pa.schema(
    {
        "key": pa.large_binary(),
        "owner": pa.int64(),
        "n_rows": pa.int64(),
        "members": pa.list_(pa.int64()),
        "payload": pa.large_binary(),
    }
)


@dataclass
class Terminal:
    """Aggregated state for one key: its smallest id (``owner``), row count and inserted ids.

    ``payload`` holds the remaining data from the owner's row.
    """

    owner: int | None
    n_rows: int
    members: list[int | None]
    payload: bytes = b""

    def _rank(self) -> tuple:
        return self.owner is None, self.owner or 0, self.payload

    def absorb(self, other: "Terminal") -> None:
        if other._rank() < self._rank():
            self.owner, self.payload = other.owner, other.payload
        self.n_rows += other.n_rows
        self.members += other.members


@dataclass
class _Node:
    label: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    terminal: Terminal | None = None

    def entries(self) -> Iterator[tuple[bytes, Terminal]]:
        stack = [(b"", self)]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.terminal:
                yield key, node.terminal
            stack += ((key, child) for child in node.children.values())


class OwnerTrie:
    """A trie that stores full keys, so entries are merged only on an exact byte match.

    When it exceeds ``max_bytes``, the root's subtrees are spilled to a file in ``spill_dir``, one
    record batch each. Equal keys fall in the same subtree, so subtrees are then merged one at a
    time, each in a separate trie that may spill recursively.
    """

    def __init__(self, max_bytes: int, spill_dir: str):
        self._max_bytes = max_bytes
        self._spill_folder = spill_dir
        self._root = _Node(b"")
        self._n_bytes = 0
        self._spills: list[str] = []
        # Common prefix and batch locations of each spilled subtree, keyed by first byte.
        self._stems: dict[int, bytes] = {}
        self._parts: dict[int, list[tuple[str, int]]] = defaultdict(list)

    def insert(self, key: bytes, terminal: Terminal) -> None:
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self._n_bytes += len(child.label) + len(terminal.payload) + _NODE_BYTES
            elif not key.startswith(child.label, depth):
                prefix = commonprefix(
                    [child.label, key[depth : depth + len(child.label)]]
                )
                child.label = child.label[len(prefix) :]
                child = _Node(prefix, {child.label[0]: child})
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        if node.terminal:
            node.terminal.absorb(terminal)
        else:
            node.terminal = terminal
        if self._n_bytes > self._max_bytes:
            self._spill()

    def drain(self) -> Iterator[tuple[bytes, Terminal]]:
        """Yield each distinct key once with its terminal, then delete the spill files."""
        if self._spills and self._root.children:
            self._spill()
        yield from self._root.entries()
        for byte, prefix in self._stems.items():
            yield from self._merge(prefix, self._parts[byte])
        for spill_file in self._spills:
            fs, path = resolve_arrow_file_system(spill_file)
            fs.delete_file(path)

    def _spill(self) -> None:
        spill_file = f"{self._spill_folder}/{uuid.uuid4().hex}.arrow"
        fs, path = resolve_arrow_file_system(spill_file)
        with fs.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, _SPILL_SCHEMA
        ) as writer:
            for index, (byte, subtree) in enumerate(self._root.children.items()):
                rows = [
                    {"key": key, **vars(terminal)}
                    for key, terminal in subtree.entries()
                ]
                writer.write_batch(pa.RecordBatch.from_pylist(rows, _SPILL_SCHEMA))
                prefix = self._stems.get(byte, subtree.label)
                self._stems[byte] = commonprefix([prefix, subtree.label])
                self._parts[byte].append((spill_file, index))
        self._spills.append(spill_file)
        self._root.children, self._n_bytes = {}, 0

    def _merge(
        self, prefix: bytes, parts: list[tuple[str, int]]
    ) -> Iterator[tuple[bytes, Terminal]]:
        subtrie = OwnerTrie(self._max_bytes, self._spill_folder)
        for spill_file, index in parts:
            fs, path = resolve_arrow_file_system(spill_file)
            with fs.open_input_file(path) as source:
                for row in pa.ipc.open_file(source).get_batch(index).to_pylist():
                    subtrie.insert(row.pop("key")[len(prefix) :], Terminal(**row))
        for suffix, terminal in subtrie.drain():
            yield prefix + suffix, terminal
