"""A table kept as numbered versions in one folder, for merges without a table format.

Each merge writes ``<path>/v=<n>`` in full, always into a version folder
that does not exist yet, and readers take the highest complete version (one
holding ``_SUCCESS``), so a failed write never replaces the table, nothing
is ever deleted, and a retried merge is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p, jvm

    def versions(self, complete_only: bool = True) -> list[int]:
        fs, p, jvm = self._fs()
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                if not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def read(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(f"{self.path}/v={v[-1]}") if v else None

    def write(self, df: DataFrame) -> DataFrame:
        # Past every folder, complete or not, so no earlier attempt is touched.
        v = self.versions(complete_only=False)
        nxt = (v[-1] + 1) if v else 1
        df.write.mode("errorifexists").parquet(f"{self.path}/v={nxt}")
        return self.spark.read.parquet(f"{self.path}/v={nxt}")
