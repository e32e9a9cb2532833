"""Helpers for inspecting the checkpoint and shuffle files of a local Spark session."""

import os
import time
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

from tidegraph.plans import lineage


def stored_files(spark) -> set[Path]:
    return {
        path
        for path in Path(urlparse(lineage.get_checkpoint_dir(spark)).path).rglob("*")
        if path.is_file()
    }


def shuffles_on_disk(spark) -> set[str]:
    local_dirs = [
        local_dir.getPath()
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]
    filenames = (
        name
        for local_dir in local_dirs
        for _, _, files in os.walk(local_dir)
        for name in files
    )
    return {name.split("_")[1] for name in filenames if name.startswith("shuffle_")}


def track_shuffles(spark, monkeypatch) -> Callable[[], int]:
    """Return a function that counts the shuffles created after this call that are still on disk.

    References to written DataFrames are retained so that they are not garbage collected.
    """
    existing_shuffles = shuffles_on_disk(spark)
    retained_dfs = []
    original_measuring = lineage._measuring

    def retain_and_measure(write, df, aggregates):
        return original_measuring(
            lambda observed_df: retained_dfs.append(observed_df) or write(observed_df),
            df,
            aggregates,
        )

    def count_remaining_shuffles() -> int:
        # Spark deletes shuffle files asynchronously.
        time.sleep(1)
        return len(shuffles_on_disk(spark) - existing_shuffles)

    monkeypatch.setattr(lineage, "_measuring", retain_and_measure)
    return count_remaining_shuffles
