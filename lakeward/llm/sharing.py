"""Which of very many keys occur with more than one id, without a row for every key.

Tasks deal their keys to ranges of the key space as packed arrays, and the task of a range
keeps those that different ids share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Keys gathered by a task before it sends them on, and compared at once by the next.
_SEND, _COMPARE = 1 << 20, 1 << 22


def _packed(keys: np.ndarray, ids: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row for each range of the key space; runs of an id are stored once."""
    part = ((keys >> np.uint64(40)) % np.uint64(parts)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    keys, ids = keys[order], ids[order]
    rows: dict[str, list] = {"part": [], "keys": [], "ids": [], "sizes": []}
    for k in np.flatnonzero(np.diff(edges)).tolist():
        own = ids[edges[k] : edges[k + 1]]
        change = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        rows["part"].append(k)
        rows["keys"].append(keys[edges[k] : edges[k + 1]].tobytes())
        rows["ids"].append(own[change].tobytes())
        rows["sizes"].append(np.diff(np.append(change, len(own))).astype(np.uint32).tobytes())
    return pa.record_batch({"part": pa.array(rows["part"], pa.int32()),
                            **{k: pa.array(rows[k], pa.binary()) for k in ("keys", "ids", "sizes")}})


def _deal(found: Callable, parts: int):
    def run(batches):
        keys, ids, held = [], [], 0
        for some, own in found(batches):
            keys.append(some)
            ids.append(own)
            held += len(some)
            if held >= _SEND:
                yield _packed(np.concatenate(keys), np.concatenate(ids), parts)
                keys, ids, held = [], [], 0
        if keys:
            yield _packed(np.concatenate(keys), np.concatenate(ids), parts)

    return run


def _unpacked(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    keys, ids, held = [], [], 0
    for batch in batches:
        for some, own, sizes in zip(*(batch.column(k).to_pylist() for k in ("keys", "ids", "sizes")), strict=True):
            keys.append(np.frombuffer(some, np.uint64))
            ids.append(np.repeat(np.frombuffer(own, np.int64), np.frombuffer(sizes, np.uint32)))
            held += len(keys[-1])
            if held >= _COMPARE:
                yield np.concatenate(keys), np.concatenate(ids)
                keys, ids, held = [], [], 0
    if keys:
        yield np.concatenate(keys), np.concatenate(ids)


def _shared(batches):
    """Remembers each key once, with its first id, so that memory follows the distinct keys of
    the task's ranges and not how often a common key occurs."""
    seen, holder, told = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    for keys, ids in _unpacked(batches):
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(starts, len(keys)))
        distinct, lead = keys[starts], ids[starts]
        several = np.logical_or.reduceat(ids != np.repeat(lead, counts), starts)
        at = np.searchsorted(seen, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(seen)
        known[inside] = seen[at[inside]] == distinct[inside]
        old = at[known]
        share = several.copy()
        share[known] |= told[old] | (holder[old] != lead[known])
        late = old[share[known] & ~told[old]]
        rows = np.repeat(share, counts)
        yield pa.record_batch({"key": np.concatenate([keys[rows], seen[late]]).view(np.int64),
                               "id": np.concatenate([ids[rows], holder[late]])})
        told[old[share[known]]] = True
        new = ~known
        seen, holder, told = (np.concatenate(x) for x in (
            (seen, distinct[new]), (holder, lead[new]), (told, share[new])))
        order = np.argsort(seen, kind="stable")
        seen, holder, told = seen[order], holder[order], told[order]


def keys_of_several(rows: DataFrame, found: Callable) -> DataFrame:
    """``(key, id)`` for the keys that occur with more than one id; a pair may come repeatedly.

    ``found`` turns Arrow batches of ``rows`` into pairs of arrays: 64-bit hashes as keys, and
    the id of each.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.mapInArrow(_deal(found, min(8 * parts, 1 << 15)), "part int, keys binary, ids binary, sizes binary")
    return dealt.repartition(parts, "part").mapInArrow(_shared, "key long, id long")
