import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest

from tallyworks.llm import warc, warc_records
from tests.llm.corpora import generate_edge_case_rows, generate_text

SMALL_SIZE_LIMITS = {"shard_bytes": 40_000, "max_file_bytes": 8_000}


def generate_page_rows() -> list[tuple]:
    rng = random.Random(13)
    bodies = [
        "é" * 50,
        "x" * 99,
        generate_text(rng, 90),
        "a\r\n\r\nWARC/1.1\r\n\r\n" * 9,
    ]
    bodies = [
        rng.choice(bodies) if n % 2 else generate_text(rng, 80) for n in range(150)
    ]
    # Synthetic URLs, including a CRLF header injection attempt.
    urls = [
        "http://example.com/a b/é\r\nWARC-Type: x",
        None,
        "",
        "https://example.org/?q=%20",
    ]
    rows = [
        *zip(rng.sample(range(-99, 999), 150), bodies),
        *generate_edge_case_rows(),
        (0, bodies[1]),
    ]
    return [(n, rng.choice(urls), html) for n, html in [*rows, (None, "é" * 50)]]


def read_archive_files(path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(Path(path).glob("*.warc.gz"))
    }


def test_failed_task_leaves_only_completed_files(tmp_path):
    def yield_members_then_fail():
        yield from [gzip.compress(b"record")] * 2
        raise RuntimeError("the input broke off")

    with pytest.raises(RuntimeError, match="broke off"):
        list(
            warc._write_shard(
                yield_members_then_fail(),
                tmp_path.as_uri(),
                0,
                "date",
                max_file_bytes=1,
            )
        )
    assert [file.name for file in tmp_path.iterdir()] == ["pages-00000-00000.warc.gz"]


def test_read_records_rejects_corrupt_record(tmp_path):
    # Deliberately corrupt the record.
    (tmp_path / "file").write_bytes(
        warc_records.build_warcinfo_record("f", "d").replace(b"format", b"f0rmat")
    )
    with open(tmp_path / "file", "rb") as file, pytest.raises(
        ValueError, match="damaged"
    ):
        list(warc_records.read_records(file))
