import gzip

from renewcast.runtime import configured
from renewcast.sources import snapshots
from renewcast.sources.tables import Tables


def test_snapshot_compression_reduces_size_and_preserves_content(
    spark, awkward_folder, tmp_path
):
    tables = Tables.from_parquet(spark, awkward_folder)

    def write_and_read_snapshot(name: str) -> list[bytes]:
        snapshots.write_snapshot(tables, str(tmp_path / name))
        return [
            path.read_bytes() for path in sorted((tmp_path / name).glob("*/part-*"))
        ]

    compressed = write_and_read_snapshot("packed")
    with configured(spark, {"spark.renewcast.snapshotCompression": "none"}):
        uncompressed = write_and_read_snapshot("plain")
    assert sum(map(len, compressed)) < sum(map(len, uncompressed)) / 3
    assert [gzip.decompress(content) for content in compressed] == uncompressed
