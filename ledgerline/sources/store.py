"""A versioned table: every change writes a new folder, never in place.

Parquet cannot be updated in place, and overwriting a path that the same
plan reads destroys it.  A ``VersionedTable`` therefore keeps
``<root>/v=<n>`` folders; readers take the highest version whose write
finished (``_SUCCESS`` present).  Each version carries a small JSON record of
what produced it (for example the snapshot file applied and the sync counts),
which also lets a replayed stream batch recognise work already done.

Only one writer may change a table at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import fs

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, initial: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial
        self._latest: int | None = None
        self._info: dict[int, dict] = {}

    def versions(self) -> list[int]:
        out = []
        for name in fs.list_names(self.spark, self.root):
            if name.startswith(_PREFIX) and fs.exists(
                self.spark, f"{self.root}/{name}/_SUCCESS"
            ):
                out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:06d}"

    def latest_version(self) -> int:
        """Highest finished version; listed once, then tracked through ``write``."""
        if self._latest is None:
            v = self.versions()
            self._latest = v[-1] if v else 0
        return self._latest

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v == 0:
            if self.initial is None:
                raise FileNotFoundError(f"no version under {self.root}")
            return self.initial
        return self.spark.read.parquet(self.path(v))

    def info(self, version: int | None = None) -> dict:
        v = self.latest_version() if version is None else version
        if v == 0:
            return {}
        if v not in self._info:
            self._info[v] = json.loads(fs.read_text(self.spark, f"{self.path(v)}.json"))
        return self._info[v]

    def history(self) -> list[dict]:
        self._latest = None
        return [dict(self.info(v), version=v) for v in self.versions()]

    def _free_version(self) -> int:
        """The next number that no version has, finished or not."""
        taken = [
            int(n[len(_PREFIX):]) for n in fs.list_names(self.spark, self.root)
            if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()
        ]
        return max(taken + [self.latest_version()]) + 1

    def write(self, df: DataFrame, info: dict | None = None) -> int:
        """Write ``df`` as the next version and return its number."""
        v = self._free_version()
        fs.write_text(self.spark, f"{self.path(v)}.json", json.dumps(info or {}, default=str))
        df.write.mode("errorifexists").parquet(self.path(v))
        self._latest = v
        return v

    def write_many(self, df: DataFrame, step_col: str, infos: dict[int, dict]) -> list[int]:
        """Write one version per value of ``step_col`` (1, 2, ...) in a single job.

        The rows are written partitioned by step into a staging folder; each
        step's folder is then moved into place as the next version, in step
        order, and marked finished.  A step without rows gets an empty version.
        """
        staging = f"{self.root}/_steps-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(step_col).parquet(staging)
        schema = self.spark.read.parquet(staging).drop(step_col).schema
        out = []
        first = self._free_version()
        for v, step in enumerate(sorted(infos), first):
            target = self.path(v)
            fs.write_text(self.spark, f"{target}.json", json.dumps(infos[step], default=str))
            src = f"{staging}/{step_col}={step}"
            if fs.exists(self.spark, src):
                fs.rename(self.spark, src, target)
                fs.write_text(self.spark, f"{target}/_SUCCESS", "")
            else:
                self.spark.createDataFrame([], schema).write.parquet(target)
            self._latest = v
            out.append(v)
        fs.delete(self.spark, staging)
        return out

    def annotate(self, version: int, extra: dict) -> None:
        """Add facts learnt while writing (such as counts) to a version's record."""
        info = dict(self.info(version), **extra)
        fs.write_text(self.spark, f"{self.path(version)}.json", json.dumps(info, default=str))
        self._info[version] = info

    def applied(self, marker_key: str, marker) -> bool:
        """Whether some version records ``marker`` under ``marker_key``."""
        return any(h.get(marker_key) == marker for h in self.history())


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a staging or report table in full."""
    df.write.mode("overwrite").parquet(path)
