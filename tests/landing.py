"""Land small test rows as separate Parquet files, one per portion, in order."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
import time


def land_portion(df, folder: str, index: int, mtime: float | None = None) -> str:
    """Write ``df`` as one Parquet file ``portion-<index>.parquet`` in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    staging = tempfile.mkdtemp(prefix="staging-", dir=os.path.dirname(folder.rstrip("/")))
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    part = glob.glob(os.path.join(staging, "out", "part-*.parquet"))[0]
    target = os.path.join(folder, f"portion-{index:05d}.parquet")
    shutil.move(part, target)
    stamp = mtime if mtime is not None else time.time() + index
    os.utime(target, (stamp, stamp))
    return target
