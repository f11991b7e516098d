"""A new query must not write into another one's output, where its batches would be skipped."""

from __future__ import annotations

import pytest

from shopstream.streaming import queries as Q
from shopstream.streaming import sinks as S


def test_new_checkpoint_over_old_output_is_refused(spark, work_dir):
    spark.range(3).write.parquet(f"{work_dir}/in")
    read = lambda: spark.readStream.schema("id long").parquet(f"{work_dir}/in")
    Q.run(read(), f"{work_dir}/first", sink=S.BatchFolderSink(f"{work_dir}/out"))
    spark.range(3, 5).write.mode("append").parquet(f"{work_dir}/in")
    with pytest.raises(ValueError, match="another query"):
        Q.run(read(), f"{work_dir}/second", sink=S.BatchFolderSink(f"{work_dir}/out"))
    Q.run(read(), f"{work_dir}/first", sink=S.BatchFolderSink(f"{work_dir}/out"))
    assert S.read_batches(spark, f"{work_dir}/out").count() == 5


def test_file_sink_refuses_new_and_foreign_checkpoints(spark, work_dir):
    spark.range(3).write.parquet(f"{work_dir}/in")
    read = lambda: spark.readStream.schema("id long").parquet(f"{work_dir}/in")
    Q.run(read(), f"{work_dir}/first", path=f"{work_dir}/out")
    Q.run(read(), f"{work_dir}/other", path=f"{work_dir}/elsewhere")
    spark.range(3, 5).write.mode("append").parquet(f"{work_dir}/in")
    for checkpoint in ("second", "other"):
        with pytest.raises(ValueError, match="another query"):
            Q.run(read(), f"{work_dir}/{checkpoint}", path=f"{work_dir}/out")
    Q.run(read(), f"{work_dir}/first", path=f"{work_dir}/out")
    assert Q.read_sink(spark, f"{work_dir}/out", "id long").count() == 5
