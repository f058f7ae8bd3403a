"""Shuffle large numbers of small records by batching them into compressed rows.

With one Spark row per word or shingle, the row costs several times as much as its data. Instead, a task
batches all records for one group of the next ``groupBy`` into a single row, called a message.

With very many groups, each message would again hold only a record or two. In that case a task emits one
bundle per range of destinations, and a relay stage regroups the bundles from a range of senders into one
message per destination. With ``n`` groups each task handles about ``sqrt(n)`` rows, at the cost of a
second shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtrail.llm.arrays import changes

# Message schema. A row holds either a topic's records in ``payload`` or a counter value in ``tally``.
# ``relay`` is set only for bundles.
PARCELS = pa.schema(
    {
        "to": pa.int64(),
        "sender": pa.int64(),
        "relay": pa.int64(),
        "payload": pa.binary(),
        "tally": pa.float64(),
        "topic": pa.string(),
    }
)

MOST_DIRECT_GROUPS = 4096

# Each relayed record carries an extra id: its destination before the relay, and its sender after it.
_PARTY = np.dtype(np.uint32)


@dataclass(frozen=True)
class Topic:
    """A message type, defined by an identifying name and a record dtype."""

    name: str
    dtype: np.dtype

    @classmethod
    def of(cls, name: str, /, **fields: type) -> Topic:
        """Create a topic with the given NumPy scalar type for each field."""
        return cls(name, np.dtype(list(fields.items())))

    def numbered(self, number: int) -> Topic:
        """Return a topic with the same fields and ``number`` appended to its name."""
        return Topic(f"{self.name}{number}", self.dtype)

    def records(self, *columns: np.ndarray) -> np.ndarray:
        """Build a structured array from one array per field."""
        return np.rec.fromarrays(columns, dtype=self.dtype).view(np.ndarray)

    def send(self, sender: int, to: np.ndarray, records: np.ndarray) -> pa.Table:
        """Batch records into messages by destination group, preserving their order within each group."""
        max_destination = int(to.max(initial=0))
        if max_destination < MOST_DIRECT_GROUPS:
            return _rows(
                self.name, sender, **_split_by_destination(_to_byte_planes(records), to)
            )
        shift = (max_destination.bit_length() + 1) // 2
        bundles = _split_by_destination(
            np.concatenate(
                [_to_byte_planes(records), _to_byte_planes(to.astype(_PARTY))]
            ),
            to >> shift << shift,
        )
        return _rows(
            self.name, sender, relay=bundles["to"] << 32 | sender >> shift, **bundles
        )

    def keep(self, group: int, *columns: np.ndarray) -> pa.Table:
        """Build a message from a group to itself, to carry state into a later stage."""
        return _rows(
            self.name,
            group,
            to=[group],
            payload=[_pack(_to_byte_planes(self.records(*columns)))],
        )

    def receive(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return this topic's records and their senders, sorted by sender regardless of arrival order."""
        record_size = self.dtype.itemsize
        planes = [np.empty((record_size, 0), np.uint8)]
        senders = [np.empty(0, np.int64)]
        for sender, part in _unpack_messages(
            messages.filter(pc.equal(messages["topic"], self.name))
        ):
            planes.append(part[:record_size])
            was_relayed = len(part) > record_size
            senders.append(
                _from_byte_planes(part[record_size:], _PARTY)
                if was_relayed
                else np.full(part.shape[1], sender)
            )
        senders = np.concatenate(senders)
        order = np.argsort(senders, kind="stable")
        return (
            _from_byte_planes(np.concatenate(planes, axis=1), self.dtype).take(order),
            senders[order],
        )

    def read(self, messages: pa.Table) -> np.ndarray:
        """Return this topic's records, sorted by sender."""
        return self.receive(messages)[0]

    def replies(self, messages: pa.Table, destinations: np.ndarray) -> np.ndarray:
        """Return one reply per request sent to ``destinations``, in the original request order."""
        replies = np.empty(len(destinations), self.dtype)
        replies[np.argsort(destinations, kind="stable")] = self.read(messages)
        return replies


def filter_by_topic(messages: DataFrame, *topics: Topic) -> DataFrame:
    """Return the messages that belong to any of the given topics."""
    return messages.where(F.col("topic").isin([topic.name for topic in topics]))


def route_messages(messages: DataFrame, groups: int) -> DataFrame:
    """Regroup bundles from ``Topic.send`` into per-group messages if the group count requires a relay."""
    if groups <= MOST_DIRECT_GROUPS:
        return messages

    def regroup_bundles(key, bundles):
        if not key[1].is_valid:
            return bundles.select(PARCELS.names)
        senders, parts = zip(*_unpack_messages(bundles))
        planes = np.concatenate(parts, axis=1)
        address_planes = planes[-_PARTY.itemsize :]
        to = _from_byte_planes(address_planes, _PARTY).astype(np.int64)
        address_planes[:] = _to_byte_planes(
            np.repeat(senders, [part.shape[1] for part in parts]).astype(_PARTY)
        )
        return _rows(key[0].as_py(), senders[0], **_split_by_destination(planes, to))

    keyed_messages = messages.withColumn(
        "direct_to", F.when(F.col("relay").isNull(), F.col("to"))
    )
    return keyed_messages.groupBy("topic", "relay", "direct_to").applyInArrow(
        regroup_bundles, from_arrow_schema(PARCELS)
    )


def process_messages(
    messages: DataFrame, handler: Callable[[int, pa.Table], Iterable[pa.Table]]
) -> DataFrame:
    """Group messages by destination. ``handler`` takes a group id and its messages, and yields new messages."""

    def process_group(key, group_messages):
        return pa.concat_tables(handler(key[0].as_py(), group_messages))

    return messages.groupBy("to").applyInArrow(
        process_group, from_arrow_schema(PARCELS)
    )


def tally(sender: int, values: Iterable[float]) -> pa.Table:
    """Build rows holding one group's contribution to each corpus-wide counter."""
    values = [float(value) for value in values]
    return _rows("tally", sender, to=range(len(values)), tally=values)


def sum_counters(messages: DataFrame, count: int) -> list[float]:
    """Sum each of the ``count`` counters across all groups."""
    totals = dict(
        messages.where(F.col("topic") == "tally").groupBy("to").sum("tally").collect()
    )
    return [totals.get(index, 0.0) for index in range(count)]


def _rows(topic: str, sender: int, **columns) -> pa.Table:
    constants = {"topic": topic, "sender": sender}
    default_columns = {
        name: [constants.get(name)] * len(columns["to"]) for name in PARCELS.names
    }
    return pa.table(default_columns | columns, schema=PARCELS)


def _to_byte_planes(records: np.ndarray) -> np.ndarray:
    """Transpose records into one plane per byte position, so that unused bytes compress well."""
    return records.view(np.uint8).reshape(len(records), records.itemsize).T


def _from_byte_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return planes.T.ravel().view(dtype)


def _split_by_destination(planes: np.ndarray, to: np.ndarray) -> dict:
    order = np.argsort(to, kind="stable")
    group_starts = np.flatnonzero(changes(to[order]))
    parts = np.split(planes.T.take(order, axis=0), group_starts)[1:]
    return {"to": to[order[group_starts]], "payload": [_pack(part.T) for part in parts]}


def _pack(planes: np.ndarray) -> bytes:
    return bytes([len(planes)]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def _unpack_messages(messages: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each message's sender and decompressed byte planes, sorted by sender."""
    sorted_messages = messages.sort_by("sender")
    for sender, payload in zip(
        sorted_messages["sender"].to_pylist(), sorted_messages["payload"].to_pylist()
    ):
        yield sender, np.frombuffer(
            zstandard.decompress(payload[1:]), np.uint8
        ).reshape(payload[0], -1)
