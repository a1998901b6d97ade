"""Reading input tables and storing the warehouse's own tables.

Stored tables are Parquet folders under a lake root, laid out as
``<root>/<namespace>/<table>/<build>``, and published in the session catalog
(``<namespace>.<table>``) so SQL users can query them by name.
"""

from __future__ import annotations

import json
import os
import threading
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tripmart.session import ensure_checkpoint_dir, ensure_session_settings, fresh_name, lake_root

RAW_NAMESPACE = "bronze"
SILVER_NAMESPACE = "silver"
GOLD_NAMESPACE = "gold"

VERSIONS = "_versions"
# Local file systems rename over existing files, so threads of one process take turns.
_COMMITTING = threading.Lock()


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Input table ``name`` stored as ``<root>/<name>.parquet``."""
    ensure_session_settings(spark)
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def raw_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The legacy and current raw trip tables."""
    return read_input(spark, root, "trips_raw_legacy"), read_input(spark, root, "trips_raw_current")


class Lakehouse:
    """Where the warehouse keeps its tables.

    A stored table is a set of named parts, each in a folder of its own that is never
    changed once written. A small text file per version lists the parts and the columns;
    adding the next version's file is the one step that switches the table. Results read
    before stay readable, and jobs that write the same table side by side do not disturb
    each other. Folders that no version needs any more stay until the operator deletes them:
    :meth:`unused_folders` names them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or lake_root(spark)

    def path(self, namespace: str, name: str) -> str:
        return os.path.join(self.root, namespace, name)

    # ------------------------------------------------------------ versions

    def _fs(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _latest(self, namespace: str, name: str) -> tuple[int, dict]:
        """The number and the content of a table's latest version; 0 if there is none."""
        fs, place = self._fs(os.path.join(self.path(namespace, name), VERSIONS))
        if not fs.exists(place):
            return 0, {"schema": None, "parts": {}}
        names = [s.getPath().getName() for s in fs.listStatus(place)]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {"schema": None, "parts": {}}
        stream = fs.open(self._fs(os.path.join(place.toString(), f"{number:010d}"))[1])
        try:
            return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, namespace: str, name: str, change: Callable[[dict], dict], schema: StructType) -> None:
        """Make ``change(parts)`` the table's next version, after any that came in between."""
        folder = os.path.join(self.path(namespace, name), VERSIONS)
        with _COMMITTING:
            while True:
                number, latest = self._latest(namespace, name)
                known = StructType.fromJson(latest["schema"]) if latest["schema"] else StructType()
                parts = change(latest["parts"])
                kept = [f for f in known if any(f.name in p["columns"] for p in parts.values())]
                fields = list(schema) + [f for f in kept if f.name not in schema.names]
                text = json.dumps({"schema": StructType(fields).jsonValue(), "parts": parts})
                fs, draft = self._fs(os.path.join(folder, fresh_name("draft")))
                stream = fs.create(draft, False)
                stream.write(bytearray(text.encode()))
                stream.close()
                final = self._fs(os.path.join(folder, f"{number + 1:010d}"))[1]
                # Renaming fails where another writer has taken the number.
                if not fs.exists(final) and fs.rename(draft, final):
                    break
            self._publish(namespace, name)

    def exists(self, namespace: str, name: str) -> bool:
        return self._latest(namespace, name)[0] > 0

    def parts(self, namespace: str, name: str) -> dict[str, str]:
        """The folder of each part of a table's latest version."""
        return {key: part["folder"] for key, part in self._latest(namespace, name)[1]["parts"].items()}

    def unused_folders(self, namespace: str, name: str) -> list[str]:
        """Folders of earlier builds; delete them when no job reads their results any more."""
        fs, place = self._fs(self.path(namespace, name))
        used = {os.path.basename(f) for f in self.parts(namespace, name).values()}
        return [s.getPath().toString() for s in (fs.listStatus(place) if fs.exists(place) else ())
                if s.getPath().getName() not in used | {VERSIONS}]

    def _publish(self, namespace: str, name: str) -> None:
        """Let ``<namespace>.<name>`` show the latest version to SQL users."""
        latest = self._latest(namespace, name)[1]
        alike: dict[tuple, list[str]] = {}
        for part in latest["parts"].values():
            if part["format"] == "parquet":
                parent, folder = os.path.split(part["folder"])
                alike.setdefault((parent, *part["columns"]), []).append(folder)
        if not alike:
            return
        fields = StructType.fromJson(latest["schema"])
        selects = []
        for (parent, *columns), folders in alike.items():
            shown = ", ".join(_quoted(f.name) if f.name in columns else
                              f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quoted(f.name)}" for f in fields)
            files = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
            selects.append(f"SELECT {shown} FROM parquet.{_quoted(f'{parent}/{files}')}")
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quoted(namespace)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {_quoted(namespace)}.{_quoted(name)} AS {' UNION ALL '.join(selects)}")

    # ------------------------------------------------------------ writing

    def overwrite(self, df: DataFrame, namespace: str, name: str) -> DataFrame:
        """Fully replace a stored table; returns the rows of this build."""
        folder = self._write(df, namespace, name)
        self._commit(namespace, name, lambda _: {"all": _part(folder, df)}, _nullable(df.schema))
        return self.spark.read.schema(df.schema).parquet(folder)

    def append(self, df: DataFrame, namespace: str, name: str) -> DataFrame:
        """Append to a stored table, creating it when absent; returns the whole table."""
        self.put_load(df, namespace, name, fresh_name("load"))
        return self.read(namespace, name)

    def put_load(self, df: DataFrame, namespace: str, name: str, load: str, drop: Iterable[str] = ()) -> DataFrame:
        """Append one load to a table; writing the same load again replaces it.

        Columns that the table lacks are added to it. Loads to ``drop`` leave the table in
        the same step. Returns the load's rows.
        """
        folder = self._write(df, namespace, name)
        self.put_parts(namespace, name, {load: folder}, df.schema, drop=drop)
        return self.spark.read.schema(df.schema).parquet(folder)

    def put_parts(self, namespace: str, name: str, folders: dict[str, str], schema: StructType,
                  file_format: str = "parquet", drop: Iterable[str] = ()) -> None:
        """Add or replace parts that lie in ``folders``, and leave out those to ``drop``."""
        new = {k: {"folder": f, "columns": schema.names, "format": file_format} for k, f in folders.items()}
        gone = set(drop)

        def change(parts: dict) -> dict:
            return {k: v for k, v in parts.items() if k not in gone} | new

        _, latest = self._latest(namespace, name)
        known = StructType.fromJson(latest["schema"]) if latest["schema"] else StructType()
        more = [f for f in _nullable(schema) if f.name not in known.names]
        self._commit(namespace, name, change, StructType(list(known) + more))

    def new_folder(self, namespace: str, name: str) -> str:
        return os.path.join(self.path(namespace, name), fresh_name("build"))

    def _write(self, df: DataFrame, namespace: str, name: str) -> str:
        folder = self.new_folder(namespace, name)
        df.write.parquet(folder)
        return folder

    # ------------------------------------------------------------ reading

    def read(self, namespace: str, name: str, loads: Iterable[str] | None = None) -> DataFrame:
        """The latest version of a table, or some loads of it."""
        latest = self._latest(namespace, name)[1]
        schema = StructType.fromJson(latest["schema"]) if latest["schema"] else StructType()
        folders = [p["folder"] for k, p in latest["parts"].items() if loads is None or k in loads]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _part(folder: str, df: DataFrame) -> dict:
    return {"folder": folder, "columns": df.columns, "format": "parquet"}


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    What follows starts from the files, whose size Spark knows, and a lost executor never
    repeats the work before them.
    """
    folder = os.path.join(ensure_checkpoint_dir(df.sparkSession), fresh_name(name))
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
