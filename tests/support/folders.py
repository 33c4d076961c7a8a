"""Helpers for writing and reading local folders without Spark."""

from pathlib import Path

from tests.support.brute_force import parse_archive, decompress_bz2


def write_files(folder: Path, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def read_records_by_file(folder: Path) -> dict[str, list[bytes]]:
    """Return each file's records, ordered by file name. The folder must contain only valid archives."""
    records_by_file = {}
    for file in sorted(folder.iterdir()):
        raw = file.read_bytes()
        status, records_by_file[file.name] = parse_archive(
            decompress_bz2(raw) if file.suffix == ".bz2" else raw
        )
        assert status == "ok"
    return records_by_file
