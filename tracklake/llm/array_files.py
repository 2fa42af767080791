"""Arrow IPC files of named arrays in a shared folder, written and memory-mapped by tasks."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tracklake.sources import storage


@dataclass(frozen=True)
class ArrayFolder:
    """A folder on a file system supported by Arrow: a local mount, HDFS, S3 or GCS."""

    uri: str

    def save(self, name: str, arrays: Mapping[str, np.ndarray]) -> None:
        """Write ``arrays`` to a temporary file and move it into place, so task retries are safe."""
        fs, folder = FileSystem.from_uri(self.uri)
        columns = [
            pa.LargeListArray.from_arrays([0, len(array)], array)
            for array in arrays.values()
        ]
        batch = pa.record_batch(columns, list(arrays))
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, f"{folder}/{name}.arrow")

    def open(self, name: str) -> dict[str, np.ndarray]:
        """Return read-only views of stored arrays, memory-mapped if local and otherwise fetched."""
        fs, folder = FileSystem.from_uri(self.uri)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        with open_file(f"{folder}/{name}.arrow") as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return {key: batch[key].values.to_numpy() for key in batch.schema.names}


def array_folder(spark: SparkSession, path: str) -> ArrayFolder:
    """Resolve ``path`` as ``spark`` would and return it as an ``ArrayFolder``."""
    fs, hadoop_path = storage.resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()
    return ArrayFolder(uri.replace("s3a://", "s3://", 1))
