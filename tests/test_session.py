import os
import subprocess
import sys
import textwrap


def test_local_session_without_checkpoint_folder_gets_one(tmp_path):
    conf = tmp_path / "conf"
    conf.mkdir()
    (conf / "spark-defaults.conf").write_text("spark.ui.enabled false\n")
    script = textwrap.dedent("""
        from pyspark.sql import SparkSession
        from eventide.session import work_root
        spark = SparkSession.builder.master("local[1]").getOrCreate()
        first = work_root(spark)
        assert first == work_root(spark), "work root must stay the same"
        assert "eventide-" in first
        print("OK")
    """)
    env = dict(os.environ, SPARK_CONF_DIR=str(conf),
               PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert "OK" in out.stdout, out.stderr[-2000:]
