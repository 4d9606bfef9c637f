"""Tests for graph and similarity analyses against brute-force results and known synthetic graphs."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from coverlake.networks import queries
from coverlake.networks.components import connected_components
from tests.support import collect_sorted_rows

MOVE_COLUMNS = ("from_employer", "to_employer", "moves")


def make_df_from_tuples(spark, rows, columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), list(columns))
    )


def reference_pagerank(moves) -> list[tuple]:
    """Solve PageRank as a linear system and return (node, score, moves in, moves out) tuples."""
    nodes = sorted({node for move in moves for node in move[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, count in moves:
        adjacency[nodes.index(target), nodes.index(source)] = count
    moves_in = adjacency.sum(axis=1)
    moves_out = adjacency.sum(axis=0)
    transition_matrix = np.where(
        moves_out > 0, adjacency / np.maximum(moves_out, 1), 1 / len(nodes)
    )
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition_matrix, teleport)
    approx_scores = (pytest.approx(score, rel=0, abs=1e-8) for score in scores)
    return list(zip(nodes, approx_scores, moves_in, moves_out, strict=True))


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(400, 500)),
        (700, 700),
        (500, 400),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 400) for node in range(401, 501)),
    ]
    assert (
        collect_sorted_rows(
            connected_components(make_df_from_tuples(spark, edges, "ab"))
        )
        == expected
    )
