"""Committed snapshots of a table, for outputs that must survive a stop at any point.

Each write goes to a folder of its own; only after the data is complete is a small marker file
published under ``_commits`` (written to a temporary name, then renamed). Readers see only
committed snapshots, so a stopped write is invisible, and nothing is ever deleted or overwritten
in place: replacing a table means committing a newer snapshot.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _publish(self, name: str, payload: dict) -> None:
        folder = self._Path(f"{self.root}/_commits")
        self._fs.mkdirs(folder)
        tmp = self._Path(f"{self.root}/_commits/.{name}.tmp")
        out = self._fs.create(tmp, True)
        out.write(bytearray(json.dumps(payload).encode()))
        out.close()
        if not self._fs.rename(tmp, self._Path(f"{self.root}/_commits/{name}.json")):
            raise OSError(f"the commit {name} could not be published under {self.root}")

    def _read_json(self, path) -> dict:
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(path)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def commit_names(self) -> list[str]:
        """Marker names in commit order (names start with the zero-padded version)."""
        folder = self._Path(f"{self.root}/_commits")
        if not self._fs.exists(folder):
            return []
        names = [st.getPath().getName() for st in self._fs.listStatus(folder)]
        return sorted(n[:-5] for n in names if n.endswith(".json") and not n.startswith("."))

    def commits(self) -> list[dict]:
        return [self._read_json(self._Path(f"{self.root}/_commits/{n}.json")) for n in self.commit_names()]

    def begin(self, version: int) -> str:
        """A fresh snapshot tag; parts written under it stay invisible until ``commit``."""
        return f"{version:010d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write_part(self, tag: str, name: str, df: DataFrame) -> str:
        path = f"{self.root}/data/{tag}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, tag: str, version: int, paths: dict[str, str], **meta) -> None:
        self._publish(tag, {"version": version, "paths": paths, "committed_at": time.time(), **meta})

    def write_tables(self, tables: dict[str, DataFrame], version: int, **meta) -> dict[str, str]:
        """Write every table of a snapshot, then commit them together under ``version``."""
        tag = self.begin(version)
        paths = {name: self.write_part(tag, name, df) for name, df in tables.items()}
        self.commit(tag, version, paths, **meta)
        return paths

    def latest(self) -> dict | None:
        names = self.commit_names()
        return self._read_json(self._Path(f"{self.root}/_commits/{names[-1]}.json")) if names else None

    def read_latest(self, name: str, like: DataFrame | None = None) -> DataFrame | None:
        """Table ``name`` of the newest committed snapshot, or None before the first commit."""
        c = self.latest()
        if c is None:
            return None
        reader = self.spark.read
        if like is not None:
            reader = reader.schema(like.schema)
        df = reader.parquet(c["paths"][name])
        return df.select(*like.columns) if like is not None else df
