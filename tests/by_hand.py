"""Simple single-machine reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from spokehouse.operators.transport import min_cost_flow
from spokehouse.sources.schemas import TripLayout, input_path
from tests.builders import distance_metres


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, name)).to_pylist()


def split_header_and_lines(body: str) -> tuple[str, list[str]]:
    header, *lines = re.split("\r?\n", body)
    return header, [line for line in lines if line]


def fields_of(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def parse_valid_records(body: str, layout: TripLayout) -> list[dict]:
    header, lines = split_header_and_lines(body)
    names = fields_of(header)
    valid_rows = [
        dict(zip(names, fields))
        for fields in map(fields_of, lines)
        if fields and len(fields) == len(names)
    ]
    return [
        {
            name: row.get(header_name) or None
            for name, header_name in zip(layout.columns, layout.header)
        }
        for row in valid_rows
    ]


def inspect_archive(payload: bytes) -> dict:
    empty_result = dict.fromkeys(
        ["status", "csv_members", "member_name", "system", "data_rows", "body"]
    )
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        members = [
            name
            for name in archive.namelist()
            if re.fullmatch(r"(?!__MACOSX).*\.csv", name)
        ]
        body = archive.read(members[0]).decode() if len(members) == 1 else ""
    except (zipfile.BadZipFile, zlib.error):
        return empty_result | {"status": "unreadable"}
    header, lines = split_header_and_lines(body)
    for system, marker_column in (("legacy", "tripduration"), ("current", "ride_id")):
        if marker_column in fields_of(header):
            return dict(
                zip(empty_result, ("ok", 1, members[0], system, len(lines), body))
            )
    status = {0: "no_csv", 1: "unknown_header"}.get(len(members), "many_csv")
    return empty_result | {"status": status, "csv_members": len(members)}


def exact_pagerank(edges: list[tuple[int, int, int]]) -> dict[int, float]:
    nodes, weights = _to_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def modularity(
    edges: list[tuple[int, int, int]], zone_by_node: dict[int, int]
) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    zone_degrees = Counter()
    for src, dst, weight in edges:
        zone_degrees[zone_by_node[src]] += weight
        zone_degrees[zone_by_node[dst]] += weight
    intra_zone_weight = sum(
        weight for src, dst, weight in edges if zone_by_node[src] == zone_by_node[dst]
    )
    return intra_zone_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in zone_degrees.values()
    )


def greedy_modularity(edges: list[tuple[int, int, int]]) -> float:
    """Return the modularity reached by repeatedly merging the pair of zones with the largest gain."""
    _, weights = _to_adjacency_matrix(edges)
    normalized_weights = (weights + weights.T) / (2 * weights.sum())
    modularity_matrix = normalized_weights - np.outer(
        normalized_weights.sum(axis=0), normalized_weights.sum(axis=0)
    )
    while (gains := np.triu(modularity_matrix, 1)).max() > 0:
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        modularity_matrix[i] += modularity_matrix[j]
        modularity_matrix[:, i] += modularity_matrix[:, j]
        modularity_matrix[j] = modularity_matrix[:, j] = 0
    return modularity_matrix.trace()


def optimal_bike_km(sites: list[tuple[int, int, float, float | None]]) -> float:
    """Return the minimum bike-kilometres to rebalance (site, net, lat, lng) rows, solved as a single problem."""
    sources = [site for site in sites if site[1] > 0]
    sinks = [site for site in sites if site[1] < 0]
    distances_m = [
        [
            0 if None in (*src, *dst) else distance_metres(*src[2:], *dst[2:])
            for dst in sinks
        ]
        for src in sources
    ]
    distances_km = np.array(distances_m) / 1000
    return (
        distances_km
        * min_cost_flow(
            distances_km,
            np.array([src[1] for src in sources]),
            np.array([-dst[1] for dst in sinks]),
        )
    ).sum()


def _to_adjacency_matrix(
    edges: list[tuple[int, int, int]],
) -> tuple[list[int], np.ndarray]:
    node_index = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge[:2]}))
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    return list(node_index), weights
