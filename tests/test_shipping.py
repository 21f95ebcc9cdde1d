"""What a job ships is all that an executor needs to run its callbacks."""

import subprocess
import sys

from pyspark import cloudpickle

from orderly.session import package_archive, ship_package

LOAD = "import pickle, sys; f = pickle.load(open(sys.argv[1], 'rb')); import orderly; print(orderly.__file__)"


def loads_alone(tmp_path, function) -> bool:
    """Whether a process that has the shipped archive, and not this folder, can unpickle a function."""
    (tmp_path / "shipped.zip").write_bytes(package_archive())
    (tmp_path / "function").write_bytes(cloudpickle.dumps(function))
    done = subprocess.run([sys.executable, "-c", LOAD, "function"], cwd=tmp_path, env={"PYTHONPATH": "shipped.zip"}, capture_output=True, text=True)
    return done.returncode == 0 and "shipped.zip" in done.stdout


def test_workers_have_the_shipped_archive_on_their_path(spark):
    ship_package(spark)

    def paths(batches):
        import sys

        import pandas as pd

        for _ in batches:
            yield pd.DataFrame({"path": sys.path})

    assert any(r["path"].endswith("orderly.zip") for r in spark.range(1).mapInPandas(paths, "path string").collect())
