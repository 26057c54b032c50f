"""Streaming jobs over the posts table of a table folder.

Each function takes a SparkSession and the folder holding the stored tables,
streams that folder's posts file(s) to the end of the input, and returns the
final result. State (staging, stream checkpoint, commit log) lives in a
fresh folder under the shared checkpoint root; calling the library function
again with the same state folder resumes the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import new_work_dir
from rollcall.sources.files import is_folder
from rollcall.sources.tables import TableSet, table_path
from rollcall.streaming import posts_stream as S

POSTS_GLOB = "posts.parquet"


def _posts(spark: SparkSession, base: str) -> dict[str, str]:
    """Where the files of the posts table arrive: its own folder, or ``base`` if it is a single file."""
    path = table_path(base, "posts")
    return {"posts_dir": path} if is_folder(spark, path) else {"posts_dir": base, "glob": POSTS_GLOB}


def stream_attendance_import(spark: SparkSession, base: str) -> DataFrame:
    """Import posts files as they arrive, each file all or nothing."""
    state = new_work_dir(spark, "stream-import")
    return S.stream_attendance_import(TableSet(spark, base), state=state, **_posts(spark, base))


def stream_post_validation(spark: SparkSession, base: str) -> DataFrame:
    """Keep clean and quarantined posts records current as files arrive."""
    state = new_work_dir(spark, "stream-validation")
    return S.stream_post_validation(TableSet(spark, base), state=state, **_posts(spark, base))
