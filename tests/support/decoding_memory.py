"""Decode one workbook as a task would, and print its rows and the memory that this took."""

import re
import sys
from pathlib import Path

import pyarrow as pa

from tieout.sources.workbooks import decode_batches


def resident_bytes(measure: str) -> int:
    return 1024 * int(
        re.search(rf"{measure}:\s*(\d+)", Path("/proc/self/status").read_text())[1]
    )


if __name__ == "__main__":
    batch = pa.record_batch({"file_id": [1], "with_data": [True]})
    before = resident_bytes("VmRSS")
    batch = batch.append_column(
        "file_bytes", pa.array([Path(sys.argv[1]).read_bytes()])
    )
    print(sum(map(len, decode_batches([batch]))), resident_bytes("VmHWM") - before)
