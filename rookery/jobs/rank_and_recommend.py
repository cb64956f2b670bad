"""Main job: compute each user's PageRank and recommended account from a shared graph layout."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from rookery.model import ITERATIONS
from rookery.operators.profiles import profile_interests
from rookery.operators.propagation import Propagation, encode_candidates
from rookery.operators.ranking import (
    PackedPowerIteration,
    PowerIteration,
    pagerank,
    get_power_iteration_class,
)
from rookery.operators.recommendation import pick_recommendation, recommend
from rookery.plans.checkpoints import materialize, scratch_scope
from rookery.plans.graph import Graph, open_graph
from rookery.sources import sinks
from rookery.sources.files import Files
from rookery.sources.readers import read_topics, read_typed_edges
from rookery.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def rank_and_recommend(
    spark: SparkSession,
    graph_path: str,
    topics_path: str,
    ranks_path: str,
    recommendations_path: str,
    iterations: int = ITERATIONS,
    quarantine_path: str | None = None,
) -> None:
    """Compute each user's rank and recommendation from edge and topic files and write them as text.

    Malformed edge lines are written to `quarantine_path` if it is set. Otherwise they fail the job
    before any output is created. Outputs are staged and renamed to their final paths only once all
    are complete. If the job is interrupted between renames, a rerun completes the remaining ones.
    """
    fs = Files(spark)
    output_paths = [
        path for path in (ranks_path, recommendations_path, quarantine_path) if path
    ]
    if fs.finish_publishing(*output_paths):
        return
    fs.require_new(*output_paths)
    staging_paths = {path: fs.draft_of(path) for path in output_paths}
    profiles = read_topics(spark, topics_path)
    with scratch_scope():
        edges = materialize(
            read_typed_edges(spark, graph_path, staging_paths.get(quarantine_path))
        )
        with open_graph(edges) as graph:
            ranks, recommendations = graph.side_by_side(
                lambda: pagerank(graph, iterations),
                lambda: recommend(graph, profiles, iterations),
            )
        sinks.write_ranks(ranks, staging_paths[ranks_path])
        sinks.write_recommendations(
            recommendations, staging_paths[recommendations_path]
        )
    fs.publish_together(staging_paths)


def read_outputs(
    spark: SparkSession, ranks_path: str, recommendations_path: str
) -> DataFrame:
    """Read a run's ranks and recommendations and full outer join them on `user_id`."""
    recommendations = sinks.read_recommendations(spark, recommendations_path)
    return sinks.read_ranks(spark, ranks_path).join(recommendations, "user_id", "full")


def resumable_rank_and_recommend(
    edges: DataFrame,
    profiles: DataFrame,
    state_path: str,
    ranks_path: str,
    recommendations_path: str,
    iterations: int = ITERATIONS,
    stop_after: int | None = None,
) -> range:
    """Like `rank_and_recommend`, but checkpoint each iteration so an interrupted run can resume.

    Calling it again with the same `state_path` resumes from the last complete checkpoint. If
    `stop_after` is set, the run pauses after that iteration. Outputs are published only after the
    final iteration. Returns the range of iterations computed by this call.
    """
    spark = edges.sparkSession
    fs = Files(spark)
    checkpoint = _RunCheckpoint(spark, state_path)
    checkpoint.require_same_input(edges, profiles)
    n_completed = min(checkpoint.finished_rounds(), iterations)
    last_iteration = iterations if stop_after is None else min(stop_after, iterations)
    # After the final iteration, ranks may already exist if a run stopped between the two renames.
    fs.require_new(
        recommendations_path, None if 0 < n_completed == iterations else ranks_path
    )
    iterations_to_run = range(n_completed + 1, last_iteration + 1)
    logger.info("%d of %d rounds are saved already", n_completed, iterations)

    with scratch_scope(), open_graph(edges) as graph:
        ranking, propagation = checkpoint.resume(graph, profiles, n_completed)
        for iteration in iterations_to_run:
            ranks = ranking.step()
            propagation.step()
            checkpoint.save(iteration, ranks, propagation)
        if last_iteration < iterations:
            return iterations_to_run
        staging_paths = {
            path: fs.draft_of(path) for path in (ranks_path, recommendations_path)
        }
        sinks.write_ranks(ranking.ranks, staging_paths[ranks_path])
        recommendations = pick_recommendation(graph.users, propagation.candidates())
        sinks.write_recommendations(
            recommendations, staging_paths[recommendations_path]
        )
    for path, staging_path in staging_paths.items():
        if not fs.exists(path):
            fs.publish(staging_path, path)
    return iterations_to_run


class _RunCheckpoint:
    """Checkpoint of ranks and candidates, versioned by iteration number."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = Files(spark)
        self._fingerprint_path = f"{path}/input.json"
        self._numbers = VersionedTable(spark, f"{path}/candidate_numbers", ["number"])
        self._ranks = VersionedTable(spark, f"{path}/ranks", ["user_id"])
        self._candidates = VersionedTable(spark, f"{path}/candidates", ["user_id"])

    def require_same_input(self, *tables: DataFrame) -> None:
        checksums = (df.selectExpr("count(*)", "sum(hash(*))").first() for df in tables)
        fingerprint = json.dumps(list(checksums))
        if not self._files.exists(self._fingerprint_path):
            self._files.write_text(self._fingerprint_path, fingerprint)
        elif self._files.read_text(self._fingerprint_path) != fingerprint:
            raise ValueError(
                "the saved rounds were computed from other edges or profiles"
            )

    def finished_rounds(self) -> int:
        return min(
            table.latest_version() or 0 for table in (self._ranks, self._candidates)
        )

    def resume(
        self, graph: Graph, profiles: DataFrame, iteration: int
    ) -> tuple[PowerIteration | PackedPowerIteration, Propagation]:
        self._numbers.replace(
            encode_candidates(graph, profile_interests(profiles)), version=0
        )
        ranks = self._ranks.read(iteration) if iteration else None
        progress = self._candidates.read(iteration) if iteration else None
        ranking = get_power_iteration_class(graph)(graph, resume_from=ranks)
        return ranking, Propagation(graph, self._numbers.read(), resume_from=progress)

    def save(self, iteration: int, ranks: DataFrame, propagation: Propagation) -> None:
        self._ranks.replace(ranks, iteration)
        self._candidates.replace(propagation.progress, iteration)
