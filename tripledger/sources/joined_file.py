"""Parallel file concatenation on a shared file system mounted on every executor."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from tripledger.storage import Location

# Bytes written per task. Blocks are aligned to this size, so no two machines write to the same page of the file.
_BLOCK_BYTES = 32 * 2**20


def concatenate_files(part_files: Sequence[Location], destination: Location) -> None:
    """Concatenate the part files into a new file. Each task writes one block and is safe to retry."""
    paths = [part.mounted_path for part in part_files]
    output_path = destination.mounted_path
    block_size = _BLOCK_BYTES
    offsets = list(accumulate((path.stat().st_size for path in paths), initial=0))
    with output_path.open("xb") as file:
        file.truncate(offsets[-1])

    def write_block(block_start: int) -> None:
        with output_path.open("r+b") as output:
            output.seek(block_start)
            for path, (part_start, part_end) in zip(
                paths, pairwise(offsets), strict=True
            ):
                copy_start, copy_end = max(block_start, part_start), min(
                    block_start + block_size, part_end
                )
                if copy_start < copy_end:
                    with path.open("rb") as part:
                        part.seek(copy_start - part_start)
                        if (
                            output.write(part.read(copy_end - copy_start))
                            != copy_end - copy_start
                        ):
                            raise OSError(f"{path} is shorter than it was")

    block_starts = range(0, offsets[-1], block_size)
    destination.spark.sparkContext.parallelize(
        block_starts, max(len(block_starts), 1)
    ).foreach(write_block)
