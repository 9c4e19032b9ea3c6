"""Tests for cluster-specific conditions: executors without the package installed, and executor loss."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scenelake.llm import queries
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, read_sample_column


def test_cli_requires_package_only_on_driver(data_root, tmp_path):
    script = f"import sys; sys.path.append({str(Path(__file__).parents[2])!r}); from scenelake.llm.__main__ import main"
    command = [
        sys.executable,
        "-c",
        f"{script}; main()",
        "packing",
        "--data",
        f"{data_root}/sf0.001",
        "--out",
        "out",
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": "", "TMPDIR": str(tmp_path)},
        check=True,
    )
    packed_ids = set(pq.read_table(tmp_path / "out")["doc_id"].to_pylist())
    assert packed_ids == set(
        read_sample_column(f"{data_root}/sf0.001", "documents", "doc_id")
    )


@pytest.mark.usefixtures("losing_shuffle_output")
def test_near_duplicate_clusters_are_unchanged_after_shuffle_output_loss(
    spark, data_root
):
    expected = brute_force.find_similarity_clusters(
        read_sample_column(f"{data_root}/sf0.001", "documents", "text")
    )
    assert (
        collect_sorted_by_id(
            queries.near_duplicate_classes(spark, f"{data_root}/sf0.001"),
            "class_id",
            "n_links",
        )
        == expected
    )


@pytest.mark.usefixtures("losing_shuffle_output")
def test_repeated_substrings_are_unchanged_after_shuffle_output_loss(spark, data_root):
    span_counts = collect_sorted_by_id(
        queries.repeated_substrings(spark, f"{data_root}/sf0.001"), "n_spans"
    )
    expected = brute_force.without_repeats(
        read_sample_column(f"{data_root}/sf0.001", "documents", "text"), 400
    )
    assert span_counts == [len(spans) for spans, _ in expected]
