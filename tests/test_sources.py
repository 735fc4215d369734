"""Tests for input tables, folder sources, stored tables and the shared directory."""

import datetime
import os
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldbrief.plans import benchmarks, folders, pages
from fieldbrief.session import get_shared_dir
from fieldbrief.sources.files import list_tree, write_files
from fieldbrief.sources.folders import write_summary_folders
from fieldbrief.sources.store import KeyedTable, ScratchTable, StoredTable
from tests.builders import (
    make_config_files,
    build_dataframe,
    plot,
    record,
    make_saved_file,
)
from tests.compare import assert_rows_equal, collect_rows


def lay_out(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def test_reads_tables_from_catalog(spark):
    build_dataframe(
        "plots", [plot(1), plot(2, state="IA")]
    ).createOrReplaceGlobalTempView("plots")
    assert (
        benchmarks.export_cohort_benchmark(spark, "catalog:global_temp")
        .first()
        .plot_rows
        == 1
    )
    table_sources = {"plots": "catalog:global_temp.plots"}
    assert (
        benchmarks.export_cohort_benchmark(spark, table_sources, state="IA")
        .first()
        .plot_rows
        == 1
    )


@pytest.mark.parametrize(
    "source", [{"plot": "x"}, {"trials": "x"}, {"plots": "folder:x"}]
)
def test_invalid_source_raises_value_error(spark, source):
    with pytest.raises(ValueError):
        benchmarks.regional_benchmarks(spark, source)


def test_jobs_accept_folder_sources_in_place_of_tables(spark, source_of, tmp_path):
    configs = {file["file_path"]: file["content"] for file in make_config_files(1)}
    summary_dir = lay_out(tmp_path / "saved", {"7/page/page1_page_summary.txt": "old"})
    os.utime(f"{summary_dir}/7/page/page1_page_summary.txt", (0, 86_400))
    source = {
        "*": source_of(page_records=[record(7, 1, {})]),
        "config_files": "folder:" + lay_out(tmp_path / "configs", configs),
        "summary_files": "folder:" + summary_dir,
    }
    assert collect_rows(pages.summarize_pages(spark, source), "status") == [("ok",)]
    assert_rows_equal(
        pages.stale_summaries(spark, source).select("kind", "saved_at", "reason"),
        [
            ("page", datetime.datetime(1970, 1, 2), "stale"),
            ("comparison", None, "missing"),
        ],
    )


def test_summary_scan_includes_hidden_and_empty_files(spark, tmp_path, output):
    files = {
        "7/page/page10_page_summary.txt": " ten\r\nlines\rhere ",
        "7/page/old_page03_page_summary.txt": "three",
        "7/page/_é %20.txt": "",
        "7/page/.swap.txt": b"not UTF-8: \xff",
        "7/page/deeper/page1_page_summary.txt": "too deep",
        "7/comparison/notes.TXT": "not a text file",
        "misc/page/notes.txt": "no trial",
    }
    root = lay_out(tmp_path / "saved texts", files)
    Path(root, "8/page").mkdir(parents=True)
    assert_rows_equal(
        folders.scan_summary_files(spark, root, output).select(
            "slot_no", "page", "summary"
        ),
        [
            (1, 3, "three"),
            (2, 10, "ten\nlines\nhere"),
            (3, 9999, "not UTF-8: �"),
            (4, 9999, ""),
        ],
    )
    empty_folders_df = StoredTable(spark, f"{output}/empty_folders").read()
    assert_rows_equal(empty_folders_df, [(7, "comparison"), (8, "page")])
    assert Path(output, "summaries/version=1/kind=page").is_dir()


def test_known_trials_are_listed_in_parallel_without_listing_root(
    spark, tmp_path, monkeypatch
):
    summary_files = {
        f"{n}/page/page1_page_summary.txt": f"trial {n}" for n in range(40)
    }
    root = lay_out(
        tmp_path, {**summary_files, "41": "a file where a folder is looked for"}
    )

    def fake_connect(uri: str):
        """Simulate a remote file system whose root directory cannot be listed."""
        remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())

        def get_file_info(target):
            if isinstance(target, fs.FileSelector) and target.base_dir == root[1:]:
                raise OSError("too many names")
            return remote_fs.get_file_info(target)

        methods = {
            "get_file_info": get_file_info,
            "open_input_stream": remote_fs.open_input_stream,
        }
        return SimpleNamespace(**methods), root[1:]

    monkeypatch.setattr("fieldbrief.sources.files._connect", fake_connect)
    trials_df = spark.range(2, 100).selectExpr("id div 2 AS trial_id")
    scanned_df = folders.scan_summary_files(spark, root, trials=trials_df)
    assert_rows_equal(
        scanned_df.select("trial_id", "summary"),
        [(n, f"trial {n}") for n in range(1, 40)],
    )
    assert (
        list_tree(spark, root, trials_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    with pytest.raises(PySparkException, match="too many names"):
        folders.scan_summary_files(spark, root)


def test_write_summary_folders_preserves_file_names_and_content(output):
    files_df = build_dataframe("summary_files", [make_saved_file(7, "a.gz", "é\r\n")])
    assert write_summary_folders(files_df, output) == 1
    assert Path(output, "7/page/a.gz").read_bytes() == "é\r\n".encode()


def test_write_files_rejects_path_traversal(spark, output):
    traversal_df = spark.createDataFrame(
        [("a/../../b", "")], "file_path string, content string"
    )
    with pytest.raises(PySparkException, match="Not a plain relative path"):
        write_files(traversal_df, output)


def test_invalid_benchmark_files_are_written_to_rejects(spark, tmp_path, output):
    files = {
        "MN /100%25/page3_comparative_metrics.json": '{"a": 1, "b": "n/a", "a": " 2"}',
        "MN/Corn/page4_comparative_metrics.json": "{}",
        "MN/Corn/page5_comparative_metrics.json": "",
        "MN/Corn/page6_comparative_metrics.json.old": '{"a": 1}',
    }
    loaded_df = folders.load_benchmarks(
        spark, lay_out(tmp_path / "cohorts", files), output
    )
    assert_rows_equal(
        loaded_df, [("MN ", "100%25", 3, "a", 2), ("MN ", "100%25", 3, "b", None)]
    )
    rejects_df = StoredTable(spark, f"{output}/rejects").read()
    assert_rows_equal(
        rejects_df.select("page", "reason"), [(4, "empty"), (5, "bad_json")]
    )


def test_loads_page_configs_from_folders(spark, tmp_path):
    files = {
        file["file_path"]: file["content"]
        for file in make_config_files(1, metrics={"pH": 6})
    }
    root = lay_out(tmp_path, {**files, "page2/notes.txt": "", "readme.txt": ""})
    assert_rows_equal(
        folders.load_page_configs(spark, root).select(
            "page", "status", "thresholds_path"
        ),
        [(1, "ok", "page1/page1_metrics.json"), (2, "missing_file", None)],
    )


def test_failed_write_preserves_previous_version(spark, output):
    table = StoredTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert table.read().count() == 3
    assert table.write(spark.range(5)).count() == table.read().count() == 5


def test_empty_partitioned_table_preserves_schema(spark, output):
    empty_df = spark.createDataFrame([], "kind string, text string")
    StoredTable(spark, output, partition_by=["kind"]).write(empty_df)
    assert StoredTable(spark, output).read().dtypes == empty_df.dtypes


def test_merge_upserts_by_key_across_compactions(spark, output):
    table = KeyedTable(spark, output, ["id"], fold_at=2)
    for step in range(4):
        table.merge(
            spark.range(step, step + 2).withColumn(
                "step", F.nullif(F.lit(step), F.lit(2))
            )
        )
    assert_rows_equal(table.read(), [(0, 0), (1, 1), (2, None), (3, 3), (4, 3)])
    assert_rows_equal(table.look_up(spark.range(2, 4)), [(2, None), (3, 3)])


def test_rows_written_scale_with_changes_not_table_size(spark, output):
    table = KeyedTable(spark, output, ["id"])
    table.merge(spark.range(200_000).withColumn("step", F.lit(0)))
    for step in range(1, 41):
        table.merge(
            spark.range(step, step + 5, numPartitions=1).withColumn("step", F.lit(step))
        )
    rows_written = sum(
        pq.read_metadata(part).num_rows for part in Path(output).rglob("part-*.parquet")
    )
    assert rows_written - 200_000 <= 3 * 40 * 5
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 10
    assert collect_rows(table.read().agg(F.count("*"), F.sum("step"))) == [
        (200_000, 820 + 4 * 40)
    ]


def test_bytes_read_scale_with_lookup_keys_not_table_size(spark, tmp_path):
    def get_input_bytes(df) -> int:
        return sum(
            Path(name.removeprefix("file:")).stat().st_size for name in df.inputFiles()
        )

    for size in (10_000, 40_000):
        table = KeyedTable(spark, f"{tmp_path}/{size}", ["id"], bucket_bytes=50_000)
        table.merge(
            spark.range(size)
            .repartition(4)
            .selectExpr("id", "sha2(string(id), 0) AS x")
        )
        keys_df = spark.range(0, size, size // 3 + 1).selectExpr("int(id) AS id")
        matched_df = table.look_up(keys_df)
        assert_rows_equal(matched_df.select("id"), collect_rows(keys_df))
        assert (
            get_input_bytes(matched_df) < 3 * 55_000
            and get_input_bytes(table.read()) > 60 * size
        )


def test_unbucketed_table_merges_and_compacts_without_partitioning(spark, output):
    table = KeyedTable(spark, output, ["id"], fold_at=2, bucket_bytes=None)
    for step, size in enumerate([2, 2_000, 1]):
        table.merge(spark.range(size).withColumn("step", F.lit(step)))
    assert table.latest_version() == 4 and not list(Path(output).rglob("key_bucket=*"))
    assert_rows_equal(table.look_up(spark.range(2)), [(0, 2), (1, 1)])


def test_versions_with_different_bucket_counts_read_as_one_table(spark, output):
    table, expected = (
        KeyedTable(spark, output, ["id"], fold_at=3, bucket_bytes=20_000),
        {},
    )
    for step, stride in enumerate([1, 4, 3_000, 5, 2, 7_000]):
        changes_df = spark.range(0, 30_000, stride, 1).withColumn("step", F.lit(step))
        assert table.merge(changes_df, {"step": step}).count() == changes_df.count()
        expected |= dict.fromkeys(range(0, 30_000, stride), step)
        if step in (2, 5):
            expected_matches = [(key, expected[key]) for key in range(0, 30_000, 4_999)]
            assert_rows_equal(
                table.look_up(spark.range(0, 35_000, 4_999)), expected_matches
            )
    assert dict(collect_rows(table.read())) == expected and table.notes() == {"step": 5}
    assert table.look_up(spark.range(0)).isEmpty()


@pytest.mark.parametrize("bucket_bytes", [1 << 25, 400_000])
def test_read_after_small_merges_avoids_shuffle(spark, output, bucket_bytes):
    def build_df(start: int, end: int, step: int):
        exprs = [
            "nullif(id, 1) AS id",
            "sha2(string(id), 0) AS text",
            f"{step} AS step",
        ]
        return spark.range(start, end, numPartitions=1).selectExpr(*exprs)

    table = KeyedTable(spark, output, ["id"], bucket_bytes=bucket_bytes)
    table.merge(build_df(0, 20_000, 0))
    table.merge(build_df(0, 3, 1))
    assert (
        "Exchange hash"
        not in table.read()._jdf.queryExecution().executedPlan().toString()
    )

    previous_version = table.latest_version()
    table.merge(build_df(2, 4, 2).union(build_df(20_000, 20_001, 2)))
    changed_rows = [(0, 1), (None, 1), (2, 2), (3, 2), (20_000, 2)]
    assert_rows_equal(
        table.read().filter("step > 0").select("id", "step"), changed_rows
    )
    assert (table.read().count(), table.read(previous_version).count()) == (
        20_001,
        20_000,
    )


def test_releasing_scratch_table_deletes_only_its_own_files(spark):
    retained = ScratchTable(spark.range(3))
    released = ScratchTable(spark.range(4))
    files = [Path(name.removeprefix("file:")) for name in released.rows.inputFiles()]
    released.release()
    assert (
        retained.rows.count() == 3
        and files
        and not any(file.exists() for file in files)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.conf.get.return_value = "hdfs:///scratch/"
    assert get_shared_dir(session) == "hdfs:///scratch"
