"""A compressed radix (Patricia) trie that deduplicates byte strings and spills subtrees to disk."""

import pickle
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

from reelmill.llm.storage import resolve_filesystem

# A key is the full string prefixed with this many hex digits of its checksum. The prefix only balances the top of the
# trie, so that each subtree is about a sixteenth of its parent even when the strings share a common prefix.
PREFIX_LENGTH = 8
# Approximate Python object overhead per key and per group member.
_NODE_BYTES, _MEMBER_BYTES = 600, 40


@dataclass(slots=True)
class Owners:
    """The duplicate group stored at a terminal node. The first member is the one with the smallest id."""

    smallest: int | None
    copies: int
    members: list[int | None]

    def absorb(self, other: "Owners") -> None:
        """Merge another duplicate group into this one. Null ids rank last when choosing the smallest."""
        members = self.members
        other_start = len(self.members)
        members += other.members
        self.copies += other.copies
        if other.smallest is not None and (
            self.smallest is None or other.smallest < self.smallest
        ):
            self.smallest = other.smallest
            members[0], members[other_start] = members[other_start], members[0]


Entry = tuple[bytes, Owners]


@dataclass(slots=True)
class Node:
    """A trie node with its incoming edge label, and its children keyed by the first byte of their labels."""

    label: bytes = b""
    owners: Owners | None = None
    children: dict[int, "Node"] = field(default_factory=dict)

    def insert(self, key: bytes, owners: Owners) -> bool:
        """Insert a key below this node, comparing every byte. Return whether the key is new."""
        node, pos = self, 0
        while pos < len(key):
            child = node.children.get(key[pos])
            if child is None:
                child = node.children[key[pos]] = Node(key[pos:])
            elif not key.startswith(child.label, pos):
                common_length = _common_prefix_length(
                    child.label, memoryview(key)[pos:]
                )
                split_node = Node(
                    child.label[:common_length],
                    children={child.label[common_length]: child},
                )
                child.label = child.label[common_length:]
                child = node.children[key[pos]] = split_node
            node, pos = child, pos + len(child.label)
        if node.owners is None:
            node.owners = owners
            return True
        node.owners.absorb(owners)
        return False

    def drain(self) -> Iterator[Entry]:
        """Yield this subtree's entries, with keys starting at this node's label, freeing nodes as they are visited."""
        stack = [(b"", self)]
        while stack:
            path, node = stack.pop()
            path += node.label
            if node.owners is not None:
                yield path, node.owners
            stack += [(path, child) for child in node.children.values()]
            node.children.clear()


def _common_prefix_length(left: bytes, right: memoryview) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else length


def merge_duplicates(
    entries: Iterable[Entry], memory_budget: int, spill_dir: str
) -> Iterator[Entry]:
    """Yield each distinct string with its merged duplicate group, using about ``memory_budget`` bytes of memory."""
    keyed_entries = (
        (b"%08x" % zlib.crc32(text) + text, owners) for text, owners in entries
    )
    return _merge_with_spill(keyed_entries, PREFIX_LENGTH, memory_budget, spill_dir)


def _merge_with_spill(
    entries: Iterable[Entry], prefix_length: int, memory_budget: int, spill_dir: str
) -> Iterator[Entry]:
    """Merge entries in a trie, spilling the largest subtree to a file whenever the memory budget is exceeded.

    Later keys of a spilled subtree go directly to its file. Each file is then merged recursively, one digit deeper.
    """
    root = Node()
    subtree_bytes = Counter()
    used_bytes = 0
    spill_files = {}
    for key, owners in entries:
        branch = key[:1]
        if branch in spill_files:
            spill_files[branch].write([(key, owners)])
            continue
        entry_bytes = _MEMBER_BYTES * len(owners.members)
        if root.insert(key, owners):
            entry_bytes += len(key) + _NODE_BYTES
        subtree_bytes[branch] += entry_bytes
        used_bytes += entry_bytes
        while prefix_length and used_bytes > memory_budget:
            [(largest_branch, _)] = subtree_bytes.most_common(1)
            used_bytes -= subtree_bytes.pop(largest_branch)
            spill_files[largest_branch] = _SpillFile(spill_dir)
            spill_files[largest_branch].write(
                root.children.pop(largest_branch[0]).drain()
            )
    yield from ((key[prefix_length:], owners) for key, owners in root.drain())
    for file in spill_files.values():
        yield from _merge_with_spill(
            ((key[1:], owners) for key, owners in file.consume()),
            prefix_length - 1,
            memory_budget,
            spill_dir,
        )


class _SpillFile:
    """A spill file for one subtree's entries, private to this task attempt."""

    def __init__(self, spill_dir: str):
        self._store, path = resolve_filesystem(spill_dir)
        self._store.create_dir(path)
        self._path = f"{path}/{uuid.uuid4().hex}.spill"
        self._count = 0
        self._file = self._store.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )

    def write(self, entries: Iterable[Entry]) -> None:
        for key, owners in entries:
            pickle.dump(
                (key, owners.smallest, owners.copies, owners.members), self._file
            )
            self._count += 1

    def consume(self) -> Iterator[Entry]:
        self._file.close()
        with self._store.open_input_stream(
            self._path, compression=None, buffer_size=1 << 20
        ) as file:
            for _ in range(self._count):
                key, *owner_fields = pickle.load(file)
                yield key, Owners(*owner_fields)
        self._store.delete_file(self._path)
