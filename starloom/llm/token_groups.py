"""Shingle sets, and groups of similar sets stored as their union and a membership bit matrix.

A *token* is the hash of a shingle, and a set is a sorted array of distinct tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.links import Block
from starloom.llm.words import WHITESPACE_TABLE, hash_words, iter_ngram_hashes

GROUP_TYPE = "struct<nodes array<bigint>, copies array<bigint>, tokens array<bigint>, holds binary>"

# Limits on member count and bit matrix size for groups with more than one set.
_MAX_MEMBERS = 512
_MAX_CELLS = 4 << 20
# Limit on groups open at once. A group stays open while incoming sets share a lowest token with it.
_MAX_OPEN_GROUPS = 4
_NUM_LOWEST_TOKENS = 8


@dataclass(frozen=True)
class Similarity:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for linking texts."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 1 to 100"
            )

    def least_overlap[N: (int, np.ndarray)](self, size: N) -> N:
        """Return the minimum overlap a set of this size needs to meet the similarity threshold."""
        return (size * self.percent + 99) // 100

    def sets_of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's set. Texts shorter than a shingle get one token, or none if blank."""
        words = hash_words(
            texts.fill_null("").cast(pa.binary()).to_pylist(), WHITESPACE_TABLE
        )
        hashes_by_length = list(iter_ngram_hashes(words.hashes, self.words))
        for start, end in pairwise(words.bounds.tolist()):
            length = max(min(end - start, self.words), 1)
            yield _distinct(
                hashes_by_length[length - 1][start : end - length + 1].view(np.int64)
            )


class Member(NamedTuple):
    """A distinct token set with its node id and number of copies."""

    node: int
    copies: int
    tokens: np.ndarray


class Group(NamedTuple):
    """Similar sets and their union. ``holds[i, j]`` is true if member ``i`` has ``tokens[j]``."""

    members: Block
    tokens: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(cls, members: list[Member]) -> Group:
        """Build a group from its members."""
        nodes, copies, token_sets = zip(*members, strict=True)
        union = _distinct(np.concatenate(token_sets))
        membership = np.zeros((len(token_sets), len(union)), bool)
        for row, tokens in zip(membership, token_sets, strict=True):
            row[np.searchsorted(union, tokens)] = True
        return cls(Block(np.array(nodes), np.array(copies)), union, membership)

    @classmethod
    def read(cls, serialized: pa.StructScalar) -> Group:
        """Deserialize a group from a ``GROUP_TYPE`` struct."""
        nodes, copies, tokens = (
            serialized[name].values.to_numpy() for name in ("nodes", "copies", "tokens")
        )
        packed_bits = np.frombuffer(serialized["holds"].as_buffer(), np.uint8).reshape(
            len(nodes), -1
        )
        membership = np.unpackbits(packed_bits, axis=1, count=len(tokens)).view(bool)
        return cls(Block(nodes, copies), tokens, membership)

    def stored(self) -> dict:
        """Serialize the group to a dict matching ``GROUP_TYPE``."""
        packed_bits = np.packbits(self.holds, axis=1).tobytes()
        return {**self.members._asdict(), "tokens": self.tokens, "holds": packed_bits}

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each member."""
        return self.holds.sum(axis=1)

    def probes(
        self, shared_tokens: np.ndarray, signatures: np.ndarray, similarity: Similarity
    ) -> np.ndarray:
        """Select probe tokens by prefix filtering. A candidate group must contain at least one.

        ``shared_tokens`` lists the tokens that also occur in other groups, rarest first. Each
        member's suffix needs no lookup, since it is too short to reach the minimum overlap alone.
        Tokens with equal ``signatures`` occur in the same groups, so only one of them is needed.
        """
        membership = self.holds[:, np.searchsorted(self.tokens, shared_tokens)]
        suffix_counts = np.cumsum(membership[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]
        in_prefix = membership & (
            suffix_counts >= similarity.least_overlap(self.sizes)[:, None]
        )
        prefix_indices = np.flatnonzero(in_prefix.any(axis=0))
        return shared_tokens[
            prefix_indices[np.unique(signatures[prefix_indices], return_index=True)[1]]
        ]

    def links_to(self, target: Group, similarity: Similarity) -> np.ndarray:
        """Return the adjacency matrix between this group's members and the target's.

        A member's overlap with the target's union is an upper bound on its overlap with each target
        set, so exact overlaps are computed only for members whose bound meets the minimum overlap.
        """
        _, self_indices, target_indices = np.intersect1d(
            self.tokens, target.tokens, assume_unique=True, return_indices=True
        )
        queries = self.holds[:, self_indices]
        sizes = self.sizes
        is_candidate = queries.sum(axis=1) >= similarity.least_overlap(sizes)
        adjacency = np.zeros((len(self.holds), len(target.holds)), bool)
        if is_candidate.any():
            overlap = queries[is_candidate].astype(float) @ target.holds[
                :, target_indices
            ].T.astype(float)
            union = sizes[is_candidate, None] + target.sizes - overlap
            adjacency[is_candidate] = 100 * overlap >= similarity.percent * union
        return adjacency


def form_groups(members: Iterable[Member]) -> Iterator[Group]:
    """Partition sets into groups of bounded size. Expects sets sorted by their lowest tokens."""
    open_groups: list[_OpenGroup] = []
    for member in members:
        singleton = _OpenGroup(member)
        candidates = [
            group
            for group in open_groups
            if not group.lowest.isdisjoint(singleton.lowest)
        ]
        if not any(group.admit(member) for group in candidates):
            candidates = [
                *sorted(candidates, key=lambda g: -len(g.members))[
                    : _MAX_OPEN_GROUPS - 1
                ],
                singleton,
            ]
        yield from (
            Group.of(group.members) for group in open_groups if group not in candidates
        )
        open_groups = candidates
    yield from (Group.of(group.members) for group in open_groups)


class _OpenGroup:
    def __init__(self, first_member: Member):
        self.members = [first_member]
        self.lowest = set(first_member.tokens[:_NUM_LOWEST_TOKENS].tolist())
        self._union_bound = len(first_member.tokens)

    def admit(self, member: Member) -> bool:
        """Add a set if it overlaps the first member by at least half. Close the group if full."""
        first_tokens = self.members[0].tokens
        size = len(member.tokens)
        num_members = len(self.members) + 1
        overlap = len(np.intersect1d(first_tokens, member.tokens, assume_unique=True))
        union_bound = self._union_bound + size - overlap
        if 2 * overlap < max(size, len(first_tokens)):
            return False
        if num_members > _MAX_MEMBERS or num_members * union_bound > _MAX_CELLS:
            self.lowest.clear()
            return False
        self.members.append(member)
        self._union_bound = union_bound
        return True


def _distinct(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    is_first_occurrence = np.ones(len(tokens), bool)
    is_first_occurrence[1:] = tokens[1:] != tokens[:-1]
    return tokens[is_first_occurrence]
