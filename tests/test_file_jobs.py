"""End-to-end tests for the file-based jobs, run through the CLI."""

import json

import pytest
from pyspark.errors import AnalysisException, PySparkException

from rookery.cli import main
from rookery.jobs.loading import validate_profiles
from rookery.sources import sinks
from rookery.sources.files import Files
from tests.support.frames import (
    frame,
    collect_sorted_rows,
    write_text_file,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark")

# A four-user example with its expected ranks after ten iterations and its recommendation lines.
EDGE_LINES = ["0\t2", "1\t0", "1\t2", "1\t3", "2\t3"]
TOPIC_LINES = [
    "user\tgames\tmovies\tmusic",
    "0\t0.200\t5.600\t4.200",
    "1\t5.300\t3.700\t1.000",
    "2\t4.500\t2.400\t3.100",
    "3\t2.500\t3.500\t4.000",
]
EXPECTED_RANKS = {
    "0": 0.16126908461,
    "1": 0.12564836379,
    "2": 0.29835420937,
    "3": 0.41472834221,
}
EXPECTED_RECOMMENDATIONS = ["0\t0\t5.6", "1\t1\t5.3", "2\t1\t5.3", "3\t0\t4.2"]


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_rank_and_recommend_matches_worked_example(tmp_path):
    inputs = write_text_file(tmp_path / "graph", *EDGE_LINES), write_text_file(
        tmp_path / "topics", *TOPIC_LINES
    )
    run("rank-and-recommend", *inputs, tmp_path / "ranks", tmp_path / "picks")
    ranks = (line.split("\t") for line in read_output_lines(tmp_path / "ranks"))
    assert {user: float(rank) for user, rank in ranks} == pytest.approx(
        EXPECTED_RANKS, abs=1e-10
    )
    assert sorted(read_output_lines(tmp_path / "picks")) == EXPECTED_RECOMMENDATIONS


def test_rank_and_recommend_fails_before_writing_if_an_output_exists(tmp_path):
    inputs = write_text_file(tmp_path / "graph", *EDGE_LINES), write_text_file(
        tmp_path / "topics", *TOPIC_LINES
    )
    (tmp_path / "picks").mkdir()
    with pytest.raises(FileExistsError):
        run("rank-and-recommend", *inputs, tmp_path / "ranks", tmp_path / "picks")
    assert not (tmp_path / "ranks").exists()


@pytest.mark.parametrize(
    ("command", "paths"),
    [
        ("rank-and-recommend", ["graph", "topics", "ranks", "picks"]),
        ("top-followed-text", ["graph", "top"]),
        ("load-edges", ["graph", "table"]),
    ],
)
def test_strict_job_fails_on_malformed_line_without_writing_output(
    tmp_path, command, paths
):
    write_text_file(tmp_path / "graph", *EDGE_LINES, "4")
    write_text_file(tmp_path / "topics", *TOPIC_LINES)
    with pytest.raises(PySparkException, match="bad edge line"):
        run(command, *(tmp_path / name for name in paths))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["graph", "topics"]


def test_rerun_overwrites_counts_report(tmp_path):
    report_path = tmp_path / "counts.txt"
    run(
        "count-graph",
        write_text_file(tmp_path / "a", "1 2", "1\t2", "2 1", "01 01", "9"),
        report_path,
    )
    assert report_path.read_text() == "num_vertices=3\nnum_edges=3"
    run("count-graph", write_text_file(tmp_path / "b", "9"), report_path)
    assert report_path.read_text() == "num_vertices=0\nnum_edges=0"


def test_counts_report_does_not_overwrite_directory(tmp_path):
    with pytest.raises(FileExistsError):
        run("count-graph", write_text_file(tmp_path / "graph", *EDGE_LINES), tmp_path)


def test_top_followed_text_is_sorted_and_breaks_ties_lexicographically(spark, tmp_path):
    graph_path = write_text_file(
        tmp_path / "graph", "1 9", "1 10", "1 5", "2 5", "short"
    )
    options = ["--k", 2, "--quarantine-path", tmp_path / "bad"]
    run("top-followed-text", graph_path, tmp_path / "top", *options)
    assert read_output_lines(tmp_path / "top") == ["5\t2", "10\t1"]
    quarantined_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "bad")))
    assert quarantined_rows == [(f"file:{graph_path}", "short", "short_line")]


@pytest.mark.parametrize(
    "command", ["top-followed-parquet", "top-followed-text", "load-edges"]
)
def test_job_fails_if_output_exists(tmp_path, command):
    with pytest.raises((FileExistsError, AnalysisException), match="exists"):
        run(command, write_text_file(tmp_path / "graph", *EDGE_LINES), tmp_path)


def test_small_ranks_are_written_with_full_precision(spark, tmp_path):
    ranks_df = frame(spark, "user_id bigint, rank double", [(1, 0.5), (2, 1 / 30_000)])
    sinks.write_ranks(ranks_df, str(tmp_path / "ranks"))
    assert read_output_lines(tmp_path / "ranks") == [
        "1\t0.5",
        "2\t3.3333333333333335E-5",
    ]


def test_validation_splits_profiles_into_valid_and_invalid_tables(spark, tmp_path):
    rows = [
        (1, 1.0, 2.0, 7.0),
        (2, 1.0, 1.0, 1.0),
        (2, 1.0, 2.0, 7.0),
        (None, 1.0, 2.0, 7.0),
    ]
    valid_path = str(tmp_path / "clean")
    invalid_path = str(tmp_path / "faulty")
    edges_df = frame(spark, "follow_edges", [(1, 2)])
    validate_profiles(
        frame(spark, "user_topics", rows), edges_df, valid_path, invalid_path
    )
    assert collect_sorted_rows(spark.read.parquet(valid_path)) == rows[:1]
    assert collect_sorted_rows(spark.read.parquet(invalid_path)) == [
        (*rows[3], ["null_id"]),
        (*rows[1], ["bad_sum", "repeated_id"]),
        (*rows[2], ["repeated_id"]),
    ]


def test_predefined_query_runs_by_name(spark, tmp_path, all_datasets):
    run(
        "query",
        "structure.graph_counts",
        all_datasets["empty"].folder,
        tmp_path / "out",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "result"))
    ) == [(0, 0)]
    with pytest.raises(SystemExit):
        run("query", "structure.no_such_query", tmp_path, tmp_path / "other")


def test_rerun_recovers_from_failure_between_output_renames(tmp_path, monkeypatch):
    inputs = write_text_file(tmp_path / "graph", *EDGE_LINES, "bad"), write_text_file(
        tmp_path / "topics", ""
    )
    outputs = [
        tmp_path / "ranks",
        tmp_path / "picks",
        "--quarantine-path",
        tmp_path / "bad",
    ]
    original_publish = Files.publish

    def failing_publish(fs, staging_path, path, *args):
        if path.endswith("picks"):
            raise OSError("lost the connection")
        original_publish(fs, staging_path, path, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Files, "publish", failing_publish)
        run("rank-and-recommend", *inputs, *outputs, "--iterations", 1)
    run("rank-and-recommend", *inputs, *outputs)
    assert (
        len(read_output_lines(tmp_path / "picks")) == 4 and (tmp_path / "bad").exists()
    )
    with pytest.raises(FileExistsError):
        run("rank-and-recommend", *inputs, *outputs)
