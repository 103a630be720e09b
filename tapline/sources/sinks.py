"""Writing job outputs to folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_outputs(outputs: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each DataFrame to ``<out_dir>/<name>``, replacing what a previous
    run left there, and return the paths.  Writes are whole-folder overwrites,
    so a rerun after a failure leaves exactly one copy of each output."""
    paths = {}
    for name, df in outputs.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").format(fmt).save(path)
        paths[name] = path
    return paths
