"""Decoding many binary grid files in parallel into tile rows.

Files are listed and read by Spark's ``binaryFile`` source and decoded on
executors by a caller-supplied decoder (one call per file), so the driver
never touches file contents.  A file that fails to decode yields one row
with its path and the error instead of failing the job.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import ship_package

TILE_SCHEMA = ("path string, product_id string, variable string, time timestamp_ntz, "
               "lat array<double>, lon array<double>, `values` array<array<double>>, "
               "seq_base bigint, error string")

Decoder = Callable[[str, bytes], list[dict]]


def npz_decoder(path: str, content: bytes) -> list[dict]:
    """Decode a NumPy ``.npz`` grid file of k tiles: ``product_id``,
    ``variable`` (k strings), ``time`` (k datetime64), ``lat`` (k x nlat),
    ``lon`` (k x nlon), ``values`` (k x nlat x nlon) and ``seq_base`` (k)."""
    with np.load(io.BytesIO(content), allow_pickle=False) as z:
        product, variable = z["product_id"], z["variable"]
        times = z["time"].astype("datetime64[us]")
        lat, lon, values, seq = z["lat"], z["lon"], z["values"], z["seq_base"]
        k = len(times)
        if values.shape != (k, lat.shape[1], lon.shape[1]):
            raise ValueError(f"values shape {values.shape} does not match coordinates")
        return [{"product_id": str(product[t]), "variable": str(variable[t]),
                 "time": pd.Timestamp(times[t]).to_pydatetime(),
                 "lat": lat[t].tolist(), "lon": lon[t].tolist(), "values": values[t].tolist(),
                 "seq_base": int(seq[t])} for t in range(k)]


def _decode_partitions(decoder: Decoder):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for path, content in zip(b["path"], b["content"]):
                try:
                    for tile in decoder(path, bytes(content)):
                        out.append({"path": path, **tile, "error": None})
                except Exception as exc:  # record the file, keep the job going
                    out.append({"path": path, "product_id": None, "variable": None, "time": None,
                                "lat": None, "lon": None, "values": None, "seq_base": None,
                                "error": f"{type(exc).__name__}: {exc}"})
            if out:
                yield pd.DataFrame(out)
    return run


def scan_grid_files(spark: SparkSession, path: str, decoder: Decoder = npz_decoder,
                    glob: str = "*.npz") -> DataFrame:
    """Tile rows decoded from every file under ``path`` matching ``glob``;
    failures appear as rows with ``error`` set.  Each file is read whole by
    one task (the ``binaryFile`` source does not split files)."""
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_decode_partitions(decoder), TILE_SCHEMA)
