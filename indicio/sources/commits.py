"""Versioned outputs: numbered states of a folder, of which the last is current.

A state is one small JSON file that names the folders of every table. Writers put their data in new folders
first and then add the next state; readers open only the last one. A state is never replaced: if
another writer was faster, adding it fails and nothing of the slower writer is visible. Nothing is deleted either,
so a failed or stopped run leaves folders that no state names.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from indicio.session import new_run_id

STATES = "_states"


class StaleBase(RuntimeError):
    """Another writer has committed since the state that this work is based on."""


@dataclass(frozen=True)
class State:
    """`tables` maps names to folders that together hold the table; `info` is what else writers keep."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    info: dict = field(default_factory=dict)

    def next(self, tables: dict[str, list[str]], **info) -> State:
        """The following state, with some tables and facts replaced."""
        return State(self.number + 1, {**self.tables, **tables}, {**self.info, **info})


def new_folder(base: str) -> str:
    """A fresh folder for one run's files."""
    return f"{base.rstrip('/')}/v={new_run_id()}"


def _folder(spark: SparkSession, base: str):
    """(JVM, states' folder, its file system)."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{STATES}")
    return jvm, folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current(spark: SparkSession, base: str) -> State:
    """The last committed state; an empty one before the first."""
    jvm, folder, files = _folder(spark, base)
    if not files.exists(folder):
        return State()
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    last = max((n for n in names if n.endswith(".json")), default=None)
    if last is None:
        return State()
    stream = files.open(jvm.org.apache.hadoop.fs.Path(folder, last))
    try:
        return State(**json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def commit(spark: SparkSession, base: str, state: State) -> State:
    """Make `state` current if it follows the current one; raises StaleBase otherwise.

    The file is written under another name and renamed, which file systems refuse where a file exists.
    """
    jvm, folder, files = _folder(spark, base)
    path = lambda name: jvm.org.apache.hadoop.fs.Path(folder, name)
    name = f"{state.number:012d}.json"
    draft = path(f".{name}-{new_run_id()}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(asdict(state)).encode()))
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(path(name)), how)
    except Py4JJavaError as error:
        files.delete(draft, False)
        if files.exists(path(name)):
            raise StaleBase(f"State {state.number} of {base} was committed by another writer") from error
        raise
    return state
