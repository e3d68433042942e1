"""Result tables that change together, and reruns that leave no half-written state.

Jobs write new files beside the old ones and then one small record that names the files of every table of the
result. Readers follow the latest record, so all tables of a run appear at once. A run that stops earlier leaves files that
no record names; it is simply run again. A table may be divided into numbered parts by a function of its key; an
update then writes only the parts that it touches. One job at a time may write to a result. Old files stay until they are cleared by
whoever owns the folder, and with them every earlier state.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.sources.writers import write_table

WHOLE = -1
_RECORD = "version long, batch long, name string, part int, path string"


@dataclass
class Result:
    """The committed files of a result: ``files`` maps a table's name and part number to a folder."""

    spark: SparkSession
    root: str
    version: int = 0
    batch: int = -1  # the last streaming batch that it holds
    files: dict[tuple[str, int], str] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Result:
        """The state that the latest record names; an empty one if there is none."""
        try:
            records = spark.read.schema(_RECORD).parquet(f"{root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return cls(spark, root)
        last = records.groupBy().max("version").first()[0]
        if last is None:
            return cls(spark, root)
        rows = records.filter(records["version"] == last).collect()
        return cls(spark, root, last, rows[0]["batch"], {(r["name"], r["part"]): r["path"] for r in rows if r["name"]})

    def read(self, name: str, schema: T.StructType | str, parts: list[int] | None = None) -> DataFrame:
        """A table, or only those of its ``parts``, in the order of ``schema``'s columns."""
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [path for (table, part), path in sorted(self.files.items()) if table == name and (parts is None or part in parts)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def write(self, name: str, table: DataFrame, partition_by: list[str] | None = None, cluster_by: list[str] | None = None) -> None:
        """Write a whole table, to be named by the next record in place of its present files."""
        path = write_table(table, self._folder(name), partition_by, cluster_by)
        self.files = {key: old for key, old in self.files.items() if key[0] != name} | {(name, WHOLE): path}

    def write_parts(self, name: str, table: DataFrame, parts: list[int], cluster_by: list[str]) -> None:
        """Write the rows of all touched ``parts`` anew; ``table`` has its part number in column ``part``."""
        path = write_table(table, self._folder(name), ["part"], cluster_by)
        held = self.spark.read.schema("part int").parquet(path).distinct().collect()
        self.files = {key: old for key, old in self.files.items() if key[0] != name or key[1] not in parts}
        self.files |= {(name, r["part"]): f"{path}/part={r['part']}" for r in held}

    def add(self, name: str, rows: DataFrame) -> None:
        """Write rows beside those that the table has."""
        part = 1 + max((number for table, number in self.files if table == name), default=WHOLE)
        self.files[name, part] = write_table(rows, self._folder(name))

    def commit(self, batch: int = -1) -> None:
        """Make everything written since the last record visible at once."""
        self.version, self.batch = self.version + 1, batch
        rows = [(self.version, batch, name, part, path) for (name, part), path in self.files.items()] or [(self.version, batch, None, None, None)]
        # One task writes one file, which Spark moves into place when it is complete.
        self.spark.createDataFrame(rows, _RECORD).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}/run-{uuid.uuid4().hex}"
