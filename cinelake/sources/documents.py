"""One JSON document per file, in the crawler's legacy lake layout.

Spark's JSON writer names its own files, so documents with given names
(`batch_<b>/movie_<n>.json`) are written by a small per-partition sink through
Arrow's file-system layer (local, HDFS or object stores). A retried task
rewrites the same names, so the sink is idempotent. Spark's file reader would list
every file on the driver and open a few per task, so tasks also list the folders and
read the files; Spark itself renders the texts and parses them under a fixed schema.
"""

from __future__ import annotations

import functools
import json
import posixpath
import re
import sys

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.schemas import RAW_DOCUMENT, RECORD_FIELDS
from cinelake.session import materialize

FILES_AT_ONCE = 500
# Numbers that a JSON parser would write anew when read as text.
_NUMBER = r"(:\s*)(-?\d+(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)|NaN|-?Infinity)"
_STRING_OR_NUMBER = re.compile(r'("(?:[^"\\]|\\.)*")|' + _NUMBER)
_NUMBER = re.compile(_NUMBER)

# Executors run the sink below without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_filesystem(root: str):
    from pyarrow import fs as pafs
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub(r"^file:(//)?", "", root)
    if "://" in root:
        filesystem, base = pafs.FileSystem.from_uri(root)
    else:
        filesystem, base = pafs.LocalFileSystem(), posixpath.abspath(root)
    return filesystem, base


def _writer(root: str):
    def write(batches):
        filesystem, base = open_filesystem(root)
        made = set()
        for batch in batches:
            files, sizes = batch.column("file"), []
            for file, text in zip(files.to_pylist(), batch.column("text")):
                target = posixpath.join(base, file)
                parent = posixpath.dirname(target)
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                data = text.as_buffer()
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(data.size)
            yield pa.RecordBatch.from_arrays([files, pa.array(sizes, pa.int64())], ["file", "bytes"])
    return write


def _rendered(docs: DataFrame) -> Column:
    """Each row as an indented JSON object with all thirteen fields, and metadata unless null."""
    options = {"pretty": "true", "ignoreNullFields": "false"}
    fields = [F.col(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in RECORD_FIELDS]
    body = F.to_json(F.struct(*fields), options)
    if "metadata" in docs.columns:
        body = F.when(F.col("metadata").isNull(), body).otherwise(F.to_json(F.struct(*fields, "metadata"), options))
    return body


def write_documents(docs: DataFrame, root: str) -> DataFrame:
    """Write each row as one indented JSON document at ``root``/``file``.

    ``docs`` has a relative ``file`` name, ``id``, the text fields and a
    ``metadata`` struct; an optional ``text`` column overrides the rendered
    document. Returns (file, bytes) once the files are written.
    """
    text = _rendered(docs)
    if "text" in docs.columns:
        text = F.coalesce("text", text)
    return docs.select("file", text.alias("text")).mapInArrow(_writer(root), "file string, bytes bigint")


def _lister(root: str):
    def entries(batches):
        from pyarrow import fs as pafs
        filesystem, base = open_filesystem(root)
        for batch in batches:
            found = [(posixpath.join(folder, e.base_name), e.type == pafs.FileType.Directory) for folder in batch["path"]
                     for e in filesystem.get_file_info(pafs.FileSelector(posixpath.join(base, folder))) if e.base_name[0] not in "._"]
            yield pd.DataFrame(found, columns=["path", "folder"]).astype({"folder": bool})
    return entries


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of every file below ``root``, relative to it, hidden ones left out.
    Folders are listed by tasks, one level after the other."""
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        levels.append(materialize(folders.repartition(spark.sparkContext.defaultParallelism).mapInPandas(_lister(root), "path string, folder boolean")))
        folders = levels[-1].where("folder").select("path")
    return functools.reduce(DataFrame.union, levels).where("not folder").select("path")


def _text(data: bytes) -> str | None:
    """A document's text, with such numbers quoted; null if undecodable."""
    try:
        text = data.decode(json.detect_encoding(data))
    except UnicodeDecodeError:
        return None
    if _NUMBER.search(text):
        text = _STRING_OR_NUMBER.sub(lambda m: m[1] or f'{m[2]}"{m[3]}"', text)
    return text


def _reader(root: str):
    def read(batches):
        filesystem, base = open_filesystem(root)
        for batch in batches:
            for start in range(0, len(batch), FILES_AT_ONCE):
                found = []
                for path in batch["path"][start:start + FILES_AT_ONCE]:
                    with filesystem.open_input_stream(posixpath.join(base, path)) as file:
                        data = file.read()
                    if data.strip():
                        found.append(("/" + path, _text(data)))
                yield pd.DataFrame(found, columns=["path", "text"], dtype=object)
    return read


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read whole-file JSON documents under ``root`` with the fixed all-string schema.

    A corrupt file gives a row whose fields are all null. ``path`` is the file's
    location relative to ``root``, with a leading `/`.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = list_files(spark, root).repartition(tasks).mapInPandas(_reader(root), "path string, text string")
    # A list of documents is read too, one row each.
    return texts.select("path", F.explode_outer(F.from_json("text", T.ArrayType(RAW_DOCUMENT))).alias("d")).select("path", "d.*")
