import glob
import os

from pyspark.sql import functions as F

from pluvio.model import RainModel
from pluvio.sources.tables import read_table
from pluvio.streaming.score_stream import read_stream_output, start_scoring_stream


def test_stream_scores_each_request_once_across_restarts(spark, small_dir, tmp_path):
    req = read_table(spark, small_dir, "score_requests")
    src = str(tmp_path / "incoming")
    # Two deliveries; the second repeats some requests of the first.
    first = req.where(F.col("request_id") % 2 == 0)
    second = req.where(F.col("request_id") % 3 == 0)
    first.write.parquet(os.path.join(src, "a"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    model = RainModel.from_tables(spark, small_dir)
    glob_src = os.path.join(src, "*")

    start_scoring_stream(spark, glob_src, model, out, ckpt).awaitTermination()
    n_first = read_stream_output(spark, out).count()
    # The ids lie in RocksDB snapshots, also after a restart.
    assert glob.glob(f"{ckpt}/state/0/*/*.zip") or glob.glob(f"{ckpt}/state/0/*/*.changelog")
    start_scoring_stream(spark, glob_src, model, out, ckpt).awaitTermination()
    assert read_stream_output(spark, out).count() == n_first

    second.write.parquet(os.path.join(src, "b"))
    start_scoring_stream(spark, glob_src, model, out, ckpt).awaitTermination()
    got = read_stream_output(spark, out)
    want = first.select("request_id").union(second.select("request_id")).distinct().count()
    assert got.count() == want
    assert got.select("request_id").distinct().count() == want
