"""Micro-batch overhead must not grow with the number of processed or pending files."""

from tests.support import write_files
from tillroll.sources.csv_folder import stream_sales
from tillroll.streaming.runner import start


def write_backlog(landing_dir, n_files):
    return write_files(landing_dir, {f"{n}.csv": "" for n in range(n_files)})


def test_source_log_does_not_rewrite_processed_file_names(spark, tmp_path):
    stream_df = stream_sales(spark, write_backlog(tmp_path / "landing", 11), 1)
    start(
        lambda sales_df: sales_df.writeStream.foreachBatch(lambda *_: None),
        stream_df,
        str(tmp_path),
    ).awaitTermination()
    assert [
        log.read_text().count(".csv") for log in tmp_path.glob("sources/0/[0-9]*")
    ] == [1] * 11


def test_processing_time_stream_relists_directory_only_after_draining_backlog(
    spark, tmp_path
):
    def write_late_file(_, batch_id):
        if batch_id == 0:
            write_files(tmp_path / "landing", {"late.csv": ""})

    stream_df = stream_sales(spark, write_backlog(tmp_path / "landing", 11_500), 1000)
    query = start(
        lambda sales_df: sales_df.writeStream.foreachBatch(write_late_file),
        stream_df,
        str(tmp_path),
        0.01,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    source_logs = {
        log.name: log.read_text() for log in tmp_path.glob("sources/0/[0-9]*")
    }
    assert source_logs["11"].count(".csv") == 500 and "late.csv" in source_logs["12"]
