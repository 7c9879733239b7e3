"""Store token shards in a directory and read them in training order from any slot. Does not require Spark.

A shard is a concatenation of fixed-length sequences of little-endian unsigned token ids. A slot's offset can
therefore be computed directly, and a training job only needs to checkpoint its next slot number.
"""

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from urllib.parse import urlparse

import numpy as np
from pyarrow.fs import FileSystem

MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """Shard metadata stored in the manifest. The manifest is written last, so a directory without one is incomplete."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    tokenizer: str
    seed: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.sequences // self.sequences_per_shard)


@dataclass(frozen=True)
class TokenFolder:
    """A token shard directory, given as a path or URI on any filesystem that PyArrow supports."""

    location: str

    def layout(self) -> ShardLayout:
        """Read the manifest."""
        fs, path = self._resolve(MANIFEST)
        with fs.open_input_stream(path) as manifest:
            return ShardLayout(**json.loads(manifest.read()))

    def sequences(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield each sequence's token ids from ``first_slot`` onward, seeking to it and then reading sequentially."""
        layout = self.layout()
        for shard in range(first_slot // layout.sequences_per_shard, layout.shards):
            start = shard * layout.sequences_per_shard
            slots = range(
                max(start, first_slot),
                min(start + layout.sequences_per_shard, layout.sequences),
            )
            fs, path = self._resolve(shard_name(shard))
            with fs.open_input_file(path) as shard_file:
                shard_file.seek((min(slots.start, slots.stop) - start) * layout.stride)
                for _ in slots:
                    yield np.frombuffer(
                        shard_file.read(layout.stride),
                        layout.dtype,
                        layout.sequence_length,
                    )

    def write_manifest(self, layout: ShardLayout) -> None:
        """Write the manifest, marking the directory as complete."""
        self.write(MANIFEST, [json.dumps(asdict(layout), indent=2).encode()])

    def write(self, name: str, chunks: Iterable[bytes]) -> int:
        """Write a file and return its size in bytes.

        Data is written to a temporary path and then renamed, so failed or duplicate task attempts are safe.
        """
        fs, path = self._resolve(name)
        _, temp_path = self._resolve(f"_{name}.{uuid.uuid4().hex}")
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            size = sum(map(stream.write, chunks))
        fs.move(temp_path, path)
        return size

    def _resolve(self, name: str) -> tuple[FileSystem, str]:
        is_uri = urlparse(self.location).scheme
        fs, base_path = FileSystem.from_uri(
            self.location if is_uri else os.path.abspath(self.location)
        )
        return fs, f"{base_path}/{name}"


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:07d}.bin"
