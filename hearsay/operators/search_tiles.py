"""Per-tile supersteps of a shortest-path search. `betweenness` partitions the graph into tiles and runs the steps.

A tile covers a `block` of nodes and a `batch` of sources, with one cell per (node, source) pair. It is a group of rows:
a state row with its cells and the `links` that end at its nodes, plus one message row from each sending tile.
Each step is an Arrow function over one group, and Spark shuffles the messages it returns to their destination tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# A tile's `level` is the last step in which one of its cells changed. Message rows have null `level` and `links`.
TILE_SCHEMA = (
    "batch int, block int, level int, cells binary, links binary, nodes binary"
)
SUMS_SCHEMA = "node bigint, total double, squares double"
_TILE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("batch", "block", "level"), pa.int32())
    | dict.fromkeys(("cells", "links", "nodes"), pa.binary())
)
_UNREACHED = np.iinfo(np.int32).max

Arrays = dict[str, np.ndarray]


def _serialise_arrays(**columns: np.ndarray) -> bytes:
    record_batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, record_batch.schema, options=options) as writer:
        writer.write_batch(record_batch)
    return sink.getvalue().to_pybytes()


def _deserialise_arrays(data: bytes) -> Arrays:
    record_batch = pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {
        name: record_batch[name].to_numpy().copy() for name in record_batch.column_names
    }


def _open(group: pa.Table) -> tuple[dict, list[Arrays]]:
    """Split a group into the tile's own state row and its deserialised incoming messages."""
    own, *messages = sorted(group.to_pylist(), key=lambda row: row["links"] is None)
    return own, [_deserialise_arrays(message["cells"]) for message in messages]


def _build_tile_table(own: dict, messages: Iterable[dict] = ()) -> pa.Table:
    return pa.Table.from_pylist([own, *messages], _TILE_ARROW_SCHEMA)


class _Routes:
    """Outgoing routes of the `active` cells. Each traverses a `link` in reverse from a `cell`, for that cell's `source`."""

    def __init__(self, own: dict, active: np.ndarray):
        self._batch = own["batch"]
        self._links = _deserialise_arrays(own["links"])
        self.width = len(active) // len(_deserialise_arrays(own["nodes"])["node"])
        self.link, self.source = np.nonzero(
            active.reshape(-1, self.width)[self._links["end"]]
        )
        self.cell = self._links["end"][self.link] * self.width + self.source
        self.length = self._links["length"][self.link]

    def keep(self, mask: np.ndarray) -> None:
        self.link, self.source, self.cell, self.length = (
            column[mask] for column in (self.link, self.source, self.cell, self.length)
        )

    def parcels(self, **values: np.ndarray) -> Iterator[dict]:
        """Yield the per-route `values` as one message row per destination block.

        Links are sorted by `block` and `place`, so the delta-encoded cell indices compress well.
        """
        blocks, first_links = np.unique(self._links["block"], return_index=True)
        offsets = [*np.searchsorted(self.link, first_links), len(self.link)]
        target_cells = (
            self._links["place"][self.link] * self.width + self.source
        ).astype(np.int32)
        for block, start, stop in zip(blocks.tolist(), offsets, offsets[1:]):
            if start < stop:
                block_values = {
                    name: column[start:stop] for name, column in values.items()
                }
                deltas = np.diff(target_cells[start:stop], prepend=np.int32(0))
                yield {
                    "batch": self._batch,
                    "block": block,
                    "cells": _serialise_arrays(gap=deltas, **block_values),
                }


def _hops_to_source(own: dict, routes: _Routes) -> np.ndarray:
    """Return each route's hop count from the link's end to its source, or 0 if the source is not inside the link."""
    links = _deserialise_arrays(own["links"])
    from_source = links["source"] >= 0
    hops = np.zeros((len(links["chain"]), routes.width), np.int32)
    hops[links["chain"][from_source], links["source"][from_source]] = links["length"][
        from_source
    ]
    hops = hops[links["chain"][routes.link], routes.source]
    return np.where(hops < routes.length, hops, 0)


def start(tile: pa.Table) -> pa.Table:
    """Initialise a tile (step 0) from a row with its `sources`, `nodes` and `links`, all of which must be sorted."""
    sources, nodes = (tile[name][0].values.to_numpy() for name in ("sources", "nodes"))
    link_structs = tile["links"][0].values
    links = {
        field.name: link_structs.field(field.name).to_numpy()
        for field in link_structs.type
    }
    start_nodes = links.pop("node")
    links["source"] = np.where(
        np.isin(start_nodes, sources), np.searchsorted(sources, start_nodes), -1
    )
    links["end"] = np.searchsorted(nodes, links.pop("target"))
    is_source = (nodes[:, None] == sources).ravel()
    distance = np.where(is_source, 0, _UNREACHED).astype(np.int32)
    own = {
        **tile.select(["batch", "block"]).to_pylist()[0],
        "level": 0,
        "cells": _serialise_arrays(
            distance=distance,
            paths=is_source.astype(float),
            level=np.zeros_like(distance),
        ),
        "links": _serialise_arrays(
            **{name: column.astype(np.int32) for name, column in links.items()}
        ),
        "nodes": _serialise_arrays(node=nodes),
    }
    # No link ends at a source inside a chain, so its initial messages are sent along the links that span it.
    routes = _Routes(own, np.ones_like(is_source))
    hops = _hops_to_source(own, routes)
    routes.keep(mask := is_source[routes.cell] | (hops > 0))
    return _build_tile_table(
        own,
        routes.parcels(
            distance=routes.length - hops[mask], paths=np.ones(len(routes.link))
        ),
    )


def count_paths(level: int, group: pa.Table) -> pa.Table:
    """Update each cell's minimum `distance` and shortest-path count (`paths`), and propagate newly found paths.

    A cell's final `level` is the maximum link count of its shortest paths, so levels strictly increase along them.
    """
    own, messages = _open(group)
    if not messages:
        return _build_tile_table(own)
    cells = _deserialise_arrays(own["cells"])
    distance = cells["distance"].copy()
    new_paths = np.zeros_like(cells["paths"])
    for message in messages:
        message["cell"] = np.cumsum(message["gap"])
        np.minimum.at(distance, message["cell"], message["distance"])
    for message in messages:
        shortest = np.flatnonzero(message["distance"] == distance[message["cell"]])
        np.add.at(new_paths, message["cell"][shortest], message["paths"][shortest])
    if not (changed := new_paths > 0).any():
        return _build_tile_table(own)
    paths = np.where(distance < cells["distance"], 0, cells["paths"]) + new_paths
    cells["level"][changed] = level
    own |= {
        "level": level,
        "cells": _serialise_arrays(
            distance=distance, paths=paths, level=cells["level"]
        ),
    }
    routes = _Routes(own, changed)
    return _build_tile_table(
        own,
        routes.parcels(
            distance=distance[routes.cell] + routes.length, paths=new_paths[routes.cell]
        ),
    )


def offer_far_ends(group: pa.Table) -> pa.Table:
    """For each link with interior nodes, send the `distance` and `paths` at its end to the opposite endpoint.

    A link that contains the source is treated as ending at the source.
    """
    own, _ = _open(group)
    cells = _deserialise_arrays(own["cells"])
    routes = _Routes(own, cells["distance"] < _UNREACHED)
    routes.keep(routes.length > 1)
    hops = _hops_to_source(own, routes)
    distance = np.where(hops, 0, cells["distance"][routes.cell])
    paths = np.where(hops, 1, cells["paths"][routes.cell])
    return _build_tile_table(
        own, routes.parcels(span=routes.length - hops, distance=distance, paths=paths)
    )


def _count_inner_nodes_reached(cells: Arrays, far_ends: Iterable[Arrays]) -> np.ndarray:
    """For each cell, count the interior nodes of its node's links that the source reaches through that node."""
    reached = np.zeros_like(cells["paths"])
    for far_end in far_ends:
        cell = np.cumsum(far_end["gap"])
        span = far_end["span"].astype(np.int64)
        # Twice the distance from the node to the point where shortest paths via the two endpoints meet.
        twice_meeting_distance = far_end["distance"] + span - cells["distance"][cell]
        has_tie = (
            (twice_meeting_distance % 2 == 0)
            & (twice_meeting_distance > 0)
            & (twice_meeting_distance < 2 * span)
        )
        paths = cells["paths"][cell]
        tie_fraction = np.where(has_tie, paths / (paths + far_end["paths"]), 0)
        np.add.at(
            reached,
            cell,
            np.maximum((twice_meeting_distance - 1) // 2, 0) + tie_fraction,
        )
    return reached


def _accumulate_dependencies(own: dict, messages: list[Arrays]) -> Arrays:
    """Return the cells with their accumulated `dependency`.

    The first round of messages comes from `offer_far_ends`; all later rounds carry dependency contributions.
    """
    cells = _deserialise_arrays(own["cells"])
    if "dependency" not in cells:
        return cells | {"dependency": _count_inner_nodes_reached(cells, messages)}
    for message in messages:
        cell = np.cumsum(message["gap"])
        on_path = np.flatnonzero(message["distance"] == cells["distance"][cell])
        np.add.at(
            cells["dependency"],
            cell[on_path],
            cells["paths"][cell[on_path]] * message["per_path"][on_path],
        )
    return cells


def hand_back(level: int, group: pa.Table) -> pa.Table:
    """Accumulate dependencies from higher levels, then back-propagate those of this level's cells, which are now final."""
    own, messages = _open(group)
    cells = _accumulate_dependencies(own, messages)
    own["cells"] = _serialise_arrays(**cells)
    routes = _Routes(own, cells["level"] == level)
    per_path = (1 + cells["dependency"][routes.cell]) / cells["paths"][routes.cell]
    return _build_tile_table(
        own,
        routes.parcels(
            distance=cells["distance"][routes.cell] - routes.length, per_path=per_path
        ),
    )


def add_up(group: pa.Table) -> pa.Table:
    """Return, per node, the sum (`total`) and sum of squares (`squares`) of the other sources' dependencies on it."""
    own, messages = _open(group)
    cells = _accumulate_dependencies(own, messages)
    nodes = _deserialise_arrays(own["nodes"])["node"]
    dependency = np.where(cells["distance"] > 0, cells["dependency"], 0).reshape(
        len(nodes), -1
    )
    return pa.table(
        {
            "node": nodes,
            "total": dependency.sum(axis=1),
            "squares": (dependency**2).sum(axis=1),
        }
    )
