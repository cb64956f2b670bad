import pytest
from pyspark.errors import PySparkException

from rookery.sources.archive import restore_text_files
from rookery.sources.readers import (
    read_edges,
    read_lines,
    read_topics,
    read_typed_edges,
)
from tests.support.awkward import IRREGULAR_EDGE_LINES
from tests.support.frames import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    write_text_file,
)

VALID_LINES = {
    "1\t2\tx": ("1", "2"),
    "1  2": ("1", "2"),
    "007\t2": ("007", "2"),
    "a\tb": ("a", "b"),
    " 1\t2": ("", "1"),
}
SHORT_LINES = {"1": ("1", None), "": ("", None), "1\t": ("1", "")}


def test_short_lines_are_dropped_or_kept_by_policy(spark, tmp_path):
    path = write_text_file(tmp_path / "edges", *VALID_LINES, *SHORT_LINES)
    assert_same_rows(collect_sorted_rows(read_edges(spark, path)), VALID_LINES.values())
    assert_same_rows(
        collect_sorted_rows(read_edges(spark, path, "keep")),
        (VALID_LINES | SHORT_LINES).values(),
    )


def test_fail_policy_accepts_valid_lines(spark, tmp_path):
    path = write_text_file(tmp_path / "edges", *VALID_LINES)
    assert_same_rows(
        collect_sorted_rows(read_edges(spark, path, "fail")), VALID_LINES.values()
    )


@pytest.mark.parametrize("line", SHORT_LINES)
def test_fail_policy_reports_source_file_of_short_line(spark, tmp_path, line):
    edges = read_edges(
        spark, write_text_file(tmp_path / "crawl.txt", line, "1\t2"), "fail"
    )
    with pytest.raises(
        PySparkException, match="bad edge line .* in file:/.*/crawl.txt"
    ):
        edges.count()


def test_unknown_policy_is_rejected(spark):
    with pytest.raises(ValueError, match="drop, keep or fail"):
        read_edges(spark, "unused", "ignore")


@pytest.mark.parametrize(
    "line", ["1 2", "a\tb", " 1\t2", "1\t2.0", f"{2**63}\t1", *SHORT_LINES]
)
def test_typed_edges_raise_on_malformed_line_even_if_filtered_out(
    spark, tmp_path, line
):
    edges = read_typed_edges(spark, write_text_file(tmp_path / "edges", line, "5\t6"))
    with pytest.raises(PySparkException, match="bad edge line"):
        edges.filter("followee = 6").collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_typed_edges_quarantine_malformed_lines_unchanged(tiny_tasks, tmp_path, ansi):
    tiny_tasks.conf.set("spark.sql.ansi.enabled", ansi)
    reason_by_line = {
        " ": "blank_line",
        "1 2": "no_tab",
        f"{2**63}\t2": "bad_follower",
        "1\t2 ": "bad_followee",
    }
    path = write_text_file(tmp_path / "edges", *reason_by_line, "007\t+2\tx")
    assert collect_sorted_rows(
        read_typed_edges(tiny_tasks, path, str(tmp_path / "bad"))
    ) == [(7, 2)]
    quarantined = collect_sorted_rows(tiny_tasks.read.parquet(str(tmp_path / "bad")))
    assert_same_rows(
        quarantined,
        [(f"file:{tmp_path}/edges", *entry) for entry in reason_by_line.items()],
    )


@pytest.mark.parametrize("header", [[], ["user\tgames\tmovies\tmusic"]])
def test_topics_are_read_with_or_without_header(spark, tmp_path, header):
    path = write_text_file(
        tmp_path / "topics", *header, "0\t0.200\t5.600\t4.200", "1\tn/a\t1e1"
    )
    assert collect_sorted_rows(read_topics(spark, path)) == [
        (0, 0.2, 5.6, 4.2),
        (1, None, 10.0, None),
    ]


def test_archived_lines_round_trip_through_text_files(spark):
    lines = [(line,) for line in IRREGULAR_EDGE_LINES]
    archived = [(i, f"crawl/{i % 2}.txt", line) for i, (line,) in enumerate(lines)]
    restored_dir = restore_text_files(frame(spark, "edge_lines", archived))
    partition_dirs = {
        path.split("/")[-2]
        for path, _ in collect_sorted_rows(read_lines(spark, restored_dir))
    }
    assert partition_dirs == {"file=crawl_0.txt", "file=crawl_1.txt"}
    assert_same_rows(
        collect_sorted_rows(read_lines(spark, restored_dir).select("line")), lines
    )
