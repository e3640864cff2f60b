"""Which conversations begin alike: the prefix trie of all conversations.

A node stands for the first d turns of one or more conversations, its members.
Conversations are dealt by id into shards of bounded size. A shard keeps vertical
bitmaps: for every (position, turn) the set of conversations that have this turn
there, as the bits of one integer. Depth first, the members of a node and the
bitmap of a next turn give the members of a child in one intersection, and the
bitmap of a length gives those that end.

A node can have members in many shards. It is known by a digest of its turns, by
which shards' counts are added. Totals over subtrees need every node once, so a
node belongs to the shard of its smallest member. That shard has all nodes above
it too and adds up its own; the sums of all shards are then added by node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import md5, sha256
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.tables import written

#: Rows in a batch that a task returns.
BATCH = 4096

#: A turn's digest and the bytes of its text.
Turn = tuple[bytes, int]
#: Depth, digest, number of members, smallest member, bytes of the last text, whether a turn follows, ids that end here.
Node = tuple[int, bytes, int, int, int, bool, bytes | None]


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def batches_of(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def below(digest: bytes, turn: bytes) -> bytes:
    """The digest of the node that ``turn`` leads to."""
    return md5(digest + turn).digest()


def shard_nodes(convs: list[tuple[int, list[Turn]]]) -> Iterator[Node]:
    """The nodes of some conversations, (id, turns) by ascending id, depth first."""
    postings: dict[tuple[int, bytes], int] = {}
    lengths: dict[int, int] = {}
    for i, (_, turns) in enumerate(convs):
        lengths[len(turns)] = lengths.get(len(turns), 0) | 1 << i
        for at, (turn, _) in enumerate(turns):
            postings[at, turn] = postings.get((at, turn), 0) | 1 << i
    lowest = lambda members: (members & -members).bit_length() - 1
    open_ = [((1 << len(convs)) - 1, 0, b"", 0)]
    while open_:
        members, depth, digest, n_bytes = open_.pop()
        ending = members & lengths.get(depth, 0)
        longer = members ^ ending
        ids = []
        while ending:
            ids.append(b"%d" % convs[lowest(ending)][0])
            ending &= ending - 1
        yield depth, digest, members.bit_count(), convs[lowest(members)][0], n_bytes, longer > 0, b",".join(ids) or None
        while longer:
            turn, size = convs[lowest(longer)][1][depth]
            child = longer & postings[depth, turn]
            longer ^= child
            open_.append((child, depth + 1, below(digest, turn), size))


def lone_nodes(conv: int, turns: Iterator[Turn]) -> Iterator[Node]:
    """The nodes of one conversation too long for a shard, whose turns are read one by one."""
    depth, digest, size = 0, b"", 0
    for turn, following in turns:
        yield depth, digest, 1, conv, size, True, None
        depth, digest, size = depth + 1, below(digest, turn), following
    yield depth, digest, 1, conv, size, False, b"%d" % conv


def index_shards(batches: Iterable[pa.RecordBatch], most_convs: int, most_turns: int) -> Iterator[tuple]:
    """(shard, place in it, node) from (id, turn, bytes) sorted by id and order; a null turn only names its conversation.

    A shard has at most so many conversations and turns.
    """
    convs: list[tuple[int, list[Turn]]] = []
    held = 0

    def flushed() -> Iterator[tuple]:
        if convs:
            yield from ((convs[0][0], place, *node) for place, node in enumerate(shard_nodes(convs)))

    for conv, rows in groupby(rows_of(batches), key=lambda row: row[0]):
        turns = ((turn, size) for _, turn, size in rows if turn is not None)
        head = list(islice(turns, most_turns))
        if held + len(head) > most_turns or len(head) == most_turns or len(convs) == most_convs:
            yield from flushed()
            convs, held = [], 0
        if len(head) == most_turns:
            yield from ((conv, place, *node) for place, node in enumerate(lone_nodes(conv, chain(head, turns))))
        else:
            convs.append((conv, head))
            held += len(head)
    yield from flushed()


def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """What each shard adds to its nodes: (digest, conv_id, depth, parent's conv_id, n_convs, children, leaves, saved).

    Rows are (shard, depth, digest, conv_id, n_convs, bytes, leaf, own) from a
    shard's last node to its first, so nodes come after all below them. Only a
    node's own shard counts it.
    """
    for _, rows in groupby(rows_of(batches), key=lambda row: row[0]):
        sums: dict[int, list[int]] = {}
        waiting: dict[int, list[tuple]] = {}
        for _, depth, digest, conv, members, size, leaf, own in rows:
            children, leaves, saved = sums.pop(depth + 1, (0, 0, 0))
            leaves += own and leaf
            saved += own * (members - 1) * size
            for child in waiting.pop(depth + 1, ()):
                yield *child[:3], conv, *child[3:]
            waiting.setdefault(depth, []).append((digest, conv, depth, members, children, leaves, saved))
            above = sums.setdefault(depth, [0, 0, 0])
            for i, x in enumerate((own, leaves, saved)):
                above[i] += x
        for root in waiting.pop(0):
            yield *root[:3], None, *root[3:]


def hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(digest, SHA-256 of all ids that end there) from (digest, ids of a shard) sorted by both; ids are hashed as they come."""
    for digest, rows in groupby(rows_of(batches), key=lambda row: row[0]):
        found = sha256(next(rows)[1])
        for _, ids in rows:
            found.update(b"," + ids)
        yield digest, found.hexdigest()


def _index(batches, most_convs, most_turns):
    return batches_of(
        index_shards(batches, most_convs, most_turns),
        ["shard", "place", "depth", "node", "members", "first", "n_bytes", "inner", "ends"],
        [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()],
    )


def _add_up(batches):
    return batches_of(
        add_up(batches),
        ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"],
        [pa.binary()] + [pa.int64()] * 7,
    )


def _hash_ends(batches):
    return batches_of(hash_ends(batches), ["node", "ends_sha256"], [pa.binary(), pa.string()])


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_convs: int = 4096,
    shard_turns: int = 2**16,
) -> DataFrame:
    """One row per node of the trie of all conversations.

    conv_id is the smallest member, which with the depth names the node;
    parent_conv_id that of the node above, null for the root. n_convs counts the
    members, n_children the nodes below it at once, n_leaves the childless nodes of
    its subtree. saved_tokens sums (members - 1) times the bytes of the last text
    over the subtree: what a cache of prefixes needn't read again. ends_sha256 is
    the digest of the ids that end at the node, ascending, joined by commas.

    Turns come in the order of ``turn_col``, null first, and equal numbers in that
    of a digest; repeated rows are turns of their own. Null roles and texts count
    as empty. ``conversations`` may name further ids, to include those without
    turns. Rows with a null id are left out. No conversations give no rows.

    A conversation's turns are read in order by one task, without holding more than
    a shard's worth of them.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary")))
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv")), allowMissingColumns=True)
    ordered = written(rows.where("conv is not null")).repartitionByRange("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "digest")
    nodes = written(
        ordered.select("conv", "digest", "n_bytes").mapInArrow(
            partial(_index, most_convs=shard_convs, most_turns=shard_turns),
            "shard long, place long, depth long, node binary, members long, first long, n_bytes long, inner boolean, ends binary",
        )
    )
    same = Window.partitionBy("node")
    totals = nodes.select(
        "shard", "place", "depth", "node",
        F.min("first").over(same).alias("conv_id"),
        F.sum("members").over(same).alias("n_convs"),
        "n_bytes",
        (~F.max("inner").over(same)).alias("leaf"),
        (F.col("first") == F.min("first").over(same)).alias("own"),
    )
    sums = (
        totals.repartition("shard")
        .sortWithinPartitions("shard", F.desc("place"))
        .select("shard", "depth", "node", "conv_id", "n_convs", "n_bytes", "leaf", "own")
        .mapInArrow(_add_up, "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
        .groupBy("node")
        .agg(*(F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    )
    ends = (
        nodes.where("ends is not null")
        .repartition("node")
        .sortWithinPartitions("node", "shard")
        .select("node", "ends")
        .mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    )
    none = F.lit(sha256(b"").hexdigest())
    return sums.join(ends, "node", "left").drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
