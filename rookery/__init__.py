"""Spark analytics for large follower graphs.

This package re-exports the core operators. See the README for the modules containing the rest.
"""

from rookery.jobs.rank_and_recommend import rank_and_recommend
from rookery.operators.profiles import profile_interests, topic_interests, vertex_topics
from rookery.operators.propagation import (
    select_best_follower_candidates,
    merge_candidates,
    propagate_topics,
)
from rookery.operators.ranking import (
    dangling_mass,
    pagerank,
    pagerank_step,
    received_rank,
    uniform_ranks,
)
from rookery.operators.structure import (
    adjacency,
    dangling_vertices,
    distinct_edges,
    follower_counts,
    graph_counts,
    top_followed,
    vertices,
)
from rookery.plans.checkpoints import scratch_scope
from rookery.plans.graph import open_graph
from rookery.sources.readers import read_edges, read_topics, read_typed_edges
from rookery.sources.sinks import (
    write_graph_counts,
    write_ranks,
    write_recommendations,
    write_top_parquet,
    write_top_tsv,
)

__all__ = [
    "adjacency",
    "dangling_mass",
    "dangling_vertices",
    "distinct_edges",
    "follower_counts",
    "graph_counts",
    "open_graph",
    "pagerank",
    "pagerank_step",
    "profile_interests",
    "rank_and_recommend",
    "read_edges",
    "read_topics",
    "read_typed_edges",
    "received_rank",
    "scratch_scope",
    "top_followed",
    "uniform_ranks",
    "vertices",
    "write_graph_counts",
    "write_ranks",
    "write_recommendations",
    "write_top_parquet",
    "write_top_tsv",
]
