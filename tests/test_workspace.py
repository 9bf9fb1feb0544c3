from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from tests.support import assert_same_rows, rows
from tillroll.operators.ranking import with_rank
from tillroll.operators.upsert import UpsertTable, sum_by_key
from tillroll.session import clone_session_with_defaults, session_defaults
from tillroll.workspace import materialize, create_scratch_folder, get_shared_folder


def mock_session_without_folder(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_scratch_storage_is_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for uri in [
        create_scratch_folder(spark, "test"),
        *materialize(spark.range(3)).inputFiles(),
    ]:
        assert Path(urlparse(uri).path).is_relative_to(checkpoint_dir)


def test_only_local_session_falls_back_to_temp_folder():
    assert Path(get_shared_folder(mock_session_without_folder("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_folder("yarn"))


def test_session_defaults_do_not_override_explicit_config_or_leak(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with session_defaults(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "5"]
    assert [
        clone_session_with_defaults(spark, defaults).conf.get(key) for key in defaults
    ] == ["8", "5"]
    assert [spark.conf.get(key, None) for key in defaults] == ["8", None]


def test_ranks_are_correct_after_task_retries(spark, no_shortcuts):
    ranked_df = with_rank(
        fail_first_attempt(spark.range(0, 500, 1, 2)), [], ["id"], "rank"
    )
    assert_same_rows(ranked_df, [(i, i + 1) for i in range(500)])


def test_upsert_is_correct_after_task_retries(spark, tmp_path):
    totals_table = UpsertTable(spark, str(tmp_path), "n bigint, part string", "part")
    updates_df = spark.range(0, 10, 1, 2).selectExpr("id AS n", "'007' AS part")
    for _ in range(2):
        totals_table.upsert(
            fail_first_attempt(updates_df),
            lambda existing_df, new_df: sum_by_key("part")(
                existing_df, fail_first_attempt(new_df)
            ),
        )
    assert rows(totals_table.read()) == [(90, "007")]
